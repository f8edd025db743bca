"""Streaming forecast of the next interval's demand from each incoming reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmarket.defaults import TRAINING_CUTOFF
from gridmarket.functions.clock import STEP, TimestampLike, timestamp_literal
from gridmarket.operators.blocks import with_lags
from gridmarket.operators.joins import join_per_series
from gridmarket.operators.readings import REGION_KEYS, filter_valid_versions
from gridmarket.operators.regression import fit_lines, on_line
from gridmarket.sources.folders import write_table
from gridmarket.streaming.sink import read_committed_rows, start_append_stream

_FORECAST_SCHEMA = "regionid string, based_on timestamp_ntz, totaldemand double, forecast_time timestamp_ntz, predicted double"


def train(
    demand: DataFrame, model_dir: str, cutoff: TimestampLike = TRAINING_CUTOFF
) -> None:
    """Regress each region's demand on its value exactly five minutes earlier and save the models to ``model_dir``."""
    training_df = with_lags(
        demand.filter(F.col("settlementdate") <= timestamp_literal(cutoff)),
        REGION_KEYS,
        [1],
    )
    write_table(
        fit_lines(training_df, REGION_KEYS, "lag_1", "reading"), f"{model_dir}/lines"
    )


def start(
    demand_feed: DataFrame,
    model_dir: str,
    store_dir: str,
    every: str | None = None,
    after: TimestampLike = TRAINING_CUTOFF,
) -> StreamingQuery:
    """Start a stream that appends one forecast per distinct value published for an interval.

    Regions without a fitted model use the input value as the forecast.
    """
    coefficients = demand_feed.sparkSession.read.parquet(f"{model_dir}/lines")
    versions = filter_valid_versions(demand_feed, "totaldemand").filter(
        F.col("settlementdate") > timestamp_literal(after)
    )
    # State keys are compared bytewise, so add zero to normalize -0.0 to 0.0 before deduplicating.
    demand = (F.col("reading") + 0.0).alias("totaldemand")
    readings = versions.select(
        *REGION_KEYS, F.col("settlementdate").alias("based_on"), demand
    )
    forecasts = join_per_series(
        readings.dropDuplicates(),
        coefficients,
        REGION_KEYS,
        "left",
        spread_by="based_on",
    ).select(
        *readings.columns,
        (F.col("based_on") + F.lit(STEP)).alias("forecast_time"),
        on_line("totaldemand").alias("predicted"),
    )
    return start_append_stream(forecasts, store_dir, every)


def read(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all forecasts issued so far."""
    return read_committed_rows(spark, store_dir, _FORECAST_SCHEMA)
