"""Time series feature engineering: repair, resampling, lag and network features, training sequences and diagnostics."""
