"""Entry points that run the feature jobs on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.features import diagnostics, grid, inputs
from gridmarket.operators.readings import (
    REGION_KEYS,
    SERIES_KEYS,
    filter_complete_pairs,
)
from gridmarket.sources.catalog import FORECAST_LOG
from gridmarket.sources.folders import new_scratch_path
from gridmarket.sources.market import MarketData


def regularize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each region's merged price and demand onto a complete five-minute grid."""
    observed_df = filter_complete_pairs(MarketData(spark, data_dir).paired_readings())
    return grid.regularize(observed_df, REGION_KEYS, ["rrp", "totaldemand"])


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate demand gaps of up to an hour."""
    return grid.interpolate(
        MarketData(spark, data_dir).demand(), REGION_KEYS
    ).withColumnRenamed("reading", "totaldemand")


def resample_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample price and demand to half-hourly means."""
    return grid.resample(MarketData(spark, data_dir).paired_readings())


def wide_price_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot price and demand for the default regions to wide format, with one row per interval."""
    return grid.pivot_by_region(MarketData(spark, data_dir).paired_readings())


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, rolling and calendar features for every price and demand series."""
    return inputs.build_lag_features(
        MarketData(spark, data_dir).readings(), SERIES_KEYS
    )


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each regional reading with aggregates over the other regions in its network."""
    market = MarketData(spark, data_dir)
    return inputs.build_peer_features(market.paired_readings(), market.networks())


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published value as of each forecast's issue time."""
    market = MarketData(spark, data_dir)
    return inputs.get_values_as_of_issue(
        market.table(FORECAST_LOG), market.price_rows(), market.demand_rows()
    )


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into trend, daily seasonality and residual."""
    return diagnostics.decompose(MarketData(spark, data_dir).demand())


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of every price and demand series at lags of up to a week."""
    return diagnostics.compute_autocorrelation(
        MarketData(spark, data_dir).readings(), SERIES_KEYS
    )
