"""Data quality checks for the dispatch tables: validation, gaps, stuck values, outliers, delays and revisions."""
