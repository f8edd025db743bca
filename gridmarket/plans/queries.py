"""Pipeline jobs with default parameters. Each reads a data directory, writes to a new one and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.plans import backfill, dashboard, extraction, schedule
from gridmarket.sources.catalog import FORECAST_LOG
from gridmarket.sources.folders import new_scratch_path
from gridmarket.sources.market import MarketData


def price_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price and demand CSV for the default period and regions, and return its rows."""
    return extraction.extract(
        spark, data_dir, new_scratch_path(spark, "extraction")
    ).read(spark)


def price_demand_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly price and demand CSVs for the full history, and return their rows."""
    output_dir = new_scratch_path(spark, "backfill")
    backfill.backfill(spark, data_dir, output_dir)
    return backfill.read_backfill(spark, output_dir)


def scheduled_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly day-ahead forecasts over the full history, and return them joined to actuals."""
    market = MarketData(spark, data_dir)
    store_dir = new_scratch_path(spark, "nightly")
    schedule.run_nightly(market, store_dir)
    return schedule.with_actuals(schedule.read_forecast_log(spark, store_dir), market)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard CSV and return its rows."""
    market = MarketData(spark, data_dir)
    forecast_log = market.table(FORECAST_LOG)
    output_dir = new_scratch_path(spark, "dashboard")
    return dashboard.export_dashboard(
        market.readings(), forecast_log, market.networks(), output_dir
    ).read(spark)
