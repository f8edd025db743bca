"""Report jobs with default parameters, run against the archive tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.reports import loading, reconciliation
from gridmarket.sources.catalog import REPORT_FILES, REPORT_LINES
from gridmarket.sources.folders import new_scratch_path
from gridmarket.sources.market import MarketData


def read_recovery_split_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cost recovery splits found in the reports."""
    return loading.load_recovery_split(
        MarketData(spark, data_dir).report_lines(),
        new_scratch_path(spark, "recovery-split"),
    )


def quarantine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cannot be loaded, each with its rejection reason."""
    return loading.quarantine_lines(
        MarketData(spark, data_dir).report_lines(),
        new_scratch_path(spark, "quarantine"),
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp strings in the reports, flagging empty or malformed values."""
    return loading.parse_time_fields(MarketData(spark, data_dir).report_lines())


def reconcile_reports_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per report, how many of its prices were loaded into the price table."""
    market = MarketData(spark, data_dir)
    return reconciliation.reconcile_prices(market.report_lines(), market.price_rows())
