"""Entry points that train and apply each model on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.models import (
    day_ahead,
    hour_ahead,
    load_shapes,
    naive,
    price_bands,
    smoothing,
    spikes,
)
from gridmarket.sources.folders import new_scratch_path
from gridmarket.sources.market import MarketData


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 24 hours after each series ends by repeating its latest daily pattern."""
    return naive.seasonal_naive(MarketData(spark, data_dir).readings())


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand one step ahead using exponential smoothing with daily seasonality."""
    return smoothing.seasonal_smoothing(MarketData(spark, data_dir).demand())


def tune_price_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's price forecast error for ten smoothing factors and flag the best one."""
    return smoothing.tune_smoothing(MarketData(spark, data_dir).prices())


def demand_hour_ahead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand one hour ahead with a model pooled across all regions."""
    return hour_ahead.forecast(
        MarketData(spark, data_dir).demand(), new_scratch_path(spark, "hour-ahead")
    )


def demand_day_ahead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's demand at each midnight with one model per region."""
    return day_ahead.forecast(
        MarketData(spark, data_dir).demand(), new_scratch_path(spark, "day-ahead")
    )


def price_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the price one hour ahead with an 80 percent prediction interval."""
    return price_bands.forecast(
        MarketData(spark, data_dir).paired_readings(),
        new_scratch_path(spark, "price-bands"),
    )


def price_spike_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price spike within the next hour."""
    return spikes.forecast(
        MarketData(spark, data_dir).paired_readings(), new_scratch_path(spark, "spikes")
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the daily demand of all regions into six typical load shapes."""
    return load_shapes.cluster_shapes(MarketData(spark, data_dir).demand())
