"""Analytics queries that run against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.analytics import energy, prices, requests
from gridmarket.defaults import ENERGY_END, ENERGY_START
from gridmarket.sources.catalog import ENERGY_REQUESTS
from gridmarket.sources.folders import new_scratch_path
from gridmarket.sources.market import MarketData


def energy_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy in MWh per region for the default one-day period."""
    return energy.aggregate_energy_by_interval(
        MarketData(spark, data_dir).around(ENERGY_START, ENERGY_END).demand()
    )


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy by region, network and market, and by day, month and year."""
    market = MarketData(spark, data_dir)
    return energy.build_energy_rollup(market.demand(), market.networks())


def energy_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the results of all valid energy requests."""
    market = MarketData(spark, data_dir)
    output_dir = new_scratch_path(spark, "requests")
    return requests.compute_requested_energy(
        market.table(ENERGY_REQUESTS), market.demand(), market.networks(), output_dir
    )


def request_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requested intervals that still need downloading, per region and month."""
    market = MarketData(spark, data_dir)
    return requests.build_fetch_plan(
        market.table(ENERGY_REQUESTS), market.demand_rows(), market.networks()
    )


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low, close and average prices per region."""
    return prices.compute_daily_summary(MarketData(spark, data_dir).paired_readings())


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact price duration curve for each region."""
    return prices.compute_duration_curve(MarketData(spark, data_dir).prices())


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-day volatility and one-week mean price at each interval."""
    return prices.compute_rolling_volatility(MarketData(spark, data_dir).prices())


def regional_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price spreads between the regions of each network."""
    market = MarketData(spark, data_dir)
    return prices.compute_regional_spread(market.prices(), market.networks())


def price_by_demand_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices and spike counts by region and demand decile."""
    return prices.summarize_by_demand_decile(
        MarketData(spark, data_dir).paired_readings()
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per month and over the full history."""
    return prices.compute_approx_quantiles(MarketData(spark, data_dir).prices())
