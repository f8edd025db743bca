"""Descriptive analytics: energy aggregates, batch energy requests, price statistics, and demand peaks and profiles."""
