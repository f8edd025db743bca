"""Forecast evaluation against actuals: accuracy, model comparison, ensembles, prediction intervals and drift."""
