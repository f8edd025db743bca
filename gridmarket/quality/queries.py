"""Data quality jobs that run on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.operators.readings import SERIES_KEYS
from gridmarket.quality import anomalies, coverage, publication, validation
from gridmarket.sources.catalog import (
    DISPATCH_PRICE,
    DISPATCH_REGIONSUM,
    RECOVERY_SPLIT,
)
from gridmarket.sources.folders import new_scratch_path
from gridmarket.sources.market import MarketData


def validate_dispatch_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split both dispatch tables into clean and quarantined rows, and return row counts per validation status."""
    market = MarketData(spark, data_dir)
    prices = market.table(DISPATCH_PRICE)
    demand = market.table(DISPATCH_REGIONSUM)
    networks = market.networks()
    output_dir = output_dir or new_scratch_path(spark, "validation")
    price_counts = validation.validate_table(
        prices, DISPATCH_PRICE, "rrp", networks, output_dir
    )
    demand_counts = validation.validate_table(
        demand, DISPATCH_REGIONSUM, "totaldemand", networks, output_dir
    )
    return price_counts.union(demand_counts)


def unmatched_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals that the price and demand join drops or fans out."""
    market = MarketData(spark, data_dir)
    return coverage.unmatched_intervals(market.price_rows(), market.demand_rows())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each region's price and demand series."""
    return coverage.find_gaps(MarketData(spark, data_dir).readings(), SERIES_KEYS)


def intervention_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervention periods that the extraction filters out."""
    return coverage.find_intervention_episodes(MarketData(spark, data_dir).price_rows())


def stuck_demand_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a demand feed was stuck at a constant value."""
    return anomalies.stuck_runs(MarketData(spark, data_dir).demand())


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand outliers and suggest a replacement value for each."""
    return anomalies.detect_outliers(MarketData(spark, data_dir).demand())


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publication and revision delays per table and market day."""
    market = MarketData(spark, data_dir)
    return publication.compute_publication_delay(
        market.price_rows(), market.demand_rows()
    )


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price versions and their validity periods for every revised interval."""
    return publication.build_price_revision_history(
        MarketData(spark, data_dir).price_rows()
    )


def recovery_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of the cost recovery shares."""
    return publication.build_recovery_split_periods(
        MarketData(spark, data_dir).table(RECOVERY_SPLIT)
    )
