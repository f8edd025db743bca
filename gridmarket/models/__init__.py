"""Forecasting models (baselines, linear regression, pooled models, recurrent networks) and load shape clustering."""
