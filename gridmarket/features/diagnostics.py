"""Time series diagnostics: seasonal decomposition and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY
from gridmarket.functions.columns import unpivot_values
from gridmarket.functions.numeric import correlation
from gridmarket.operators.blocks import with_lags
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.operators.sliding import with_sliding_statistics

# Autocorrelation lags in steps, from five minutes to one week.
LAGS = (1, 2, 3, 6, 12, 24, 48, 144, 288, 576, 2016)


def decompose(demand: DataFrame, min_readings: int = 260) -> DataFrame:
    """Apply classical additive decomposition with a daily period, adding ``trend``, ``seasonal`` and ``remainder``.

    The trend is a centered 24-hour moving average, and is null if the window has fewer than ``min_readings`` readings.
    """
    centered_stats = with_sliding_statistics(
        demand, REGION_KEYS, "day", STEPS_PER_DAY, ahead=STEPS_PER_DAY // 2
    )
    with_trend = centered_stats.withColumn(
        "trend", F.when(F.col("day_n") >= min_readings, F.col("day_mean"))
    )
    detrended = F.col("reading") - F.col("trend")
    # Window partitions stay small: one row per day for each region and time of day.
    seasonal = F.avg(detrended).over(
        Window.partitionBy(F.col("step") % STEPS_PER_DAY, *REGION_KEYS)
    )
    return with_trend.withColumn("seasonal", seasonal).select(
        *REGION_KEYS,
        "settlementdate",
        F.col("reading").alias("totaldemand"),
        "trend",
        "seasonal",
        (detrended - F.col("seasonal")).alias("remainder"),
    )


def compute_autocorrelation(
    series: DataFrame, keys: Sequence[str], lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute autocorrelation per series and lag from readings exactly that many steps apart. Gaps are not filled."""
    unpivoted_lags = unpivot_values({lag: F.col(f"lag_{lag}") for lag in lags})
    pairs = with_lags(series, keys, lags).select(
        *keys, "reading", unpivoted_lags.alias("lag_steps", "earlier")
    )
    return pairs.groupBy(*keys, "lag_steps").agg(
        F.count("earlier").alias("n_pairs"),
        correlation("earlier", "reading").alias("correlation"),
    )
