"""Entry points that run each streaming job on all available data in a data directory and return its result table.

Given the ``store_dir`` of an earlier run, a job resumes from its checkpoint and reads only the files added since.
"""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.sources.catalog import (
    DISPATCH_PRICE,
    DISPATCH_REGIONSUM,
    FORECAST_LOG,
    read_table_stream,
)
from gridmarket.sources.folders import exists, new_scratch_path
from gridmarket.sources.market import MarketData
from gridmarket.streaming import (
    hourly_energy,
    live_forecast,
    price_demand,
    region_board,
    spike_episodes,
)
from gridmarket.streaming.sink import table_path


def stream_price_demand(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return price and demand per region and interval, with late and revised rows applied."""
    store_dir = store_dir or new_scratch_path(spark, "price-demand-stream")
    prices = read_table_stream(spark, data_dir, DISPATCH_PRICE)
    demand = read_table_stream(spark, data_dir, DISPATCH_REGIONSUM)
    price_demand.start(prices, demand, store_dir).awaitTermination()
    return price_demand.read(spark, store_dir)


def stream_hourly_energy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return hourly energy per network."""
    store_dir = store_dir or new_scratch_path(spark, "energy-stream")
    networks = MarketData(spark, data_dir).networks()
    hourly_energy.start(
        read_table_stream(spark, data_dir, DISPATCH_REGIONSUM), networks, store_dir
    ).awaitTermination()
    return hourly_energy.read(spark, store_dir)


def stream_region_board(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest and previous price for each region."""
    store_dir = store_dir or new_scratch_path(spark, "board-stream")
    region_board.start(
        read_table_stream(spark, data_dir, DISPATCH_PRICE), store_dir
    ).awaitTermination()
    return region_board.read(spark, store_dir)


def stream_spike_episodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return price spikes grouped into episodes."""
    store_dir = store_dir or new_scratch_path(spark, "spike-stream")
    spike_episodes.start(
        read_table_stream(spark, data_dir, DISPATCH_PRICE), store_dir
    ).awaitTermination()
    return spike_episodes.read(spark, store_dir)


def stream_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the forecast issued for each demand value after the training cutoff."""
    store_dir = store_dir or new_scratch_path(spark, "forecast-stream")
    model_dir = f"{store_dir}/model"
    # Train only on the first run, so that a resumed stream uses the same model.
    if not exists(spark, table_path(store_dir)):
        live_forecast.train(MarketData(spark, data_dir).demand(), model_dir)
    live_forecast.start(
        read_table_stream(spark, data_dir, DISPATCH_REGIONSUM), model_dir, store_dir
    ).awaitTermination()
    return live_forecast.read(spark, store_dir)
