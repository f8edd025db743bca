"""Anomaly detection for demand readings: stuck values and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import step_to_timestamp
from gridmarket.functions.columns import with_pushdown_barrier
from gridmarket.functions.numeric import array_median
from gridmarket.operators.blocks import (
    block_window,
    add_block_overlap,
    drop_block_overlap,
)
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.operators.runs import find_consecutive_runs
from gridmarket.sources.sizing import materialize_bounded

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def stuck_runs(demand: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings with an identical value."""
    runs = find_consecutive_runs(
        demand, REGION_KEYS, min_length=min_length, same="reading"
    ).select(
        *REGION_KEYS,
        step_to_timestamp("first").alias("run_start"),
        step_to_timestamp("last").alias("run_end"),
        F.col("length").alias("n_intervals"),
        F.col("reading").alias("totaldemand"),
    )
    return materialize_bounded(runs, "stuck-runs")


def detect_outliers(
    demand: DataFrame, radius: int = 6, n_sigmas: float = 5.0
) -> DataFrame:
    """Detect outliers with a Hampel filter over a centred window of ``radius`` steps on each side.

    The window median is the suggested replacement. A reading is evaluated only if more than half of its window is
    populated and the window's median absolute deviation (MAD) is non-zero.
    """
    reading = F.col("reading")
    median = F.col("local_median")
    mad = F.col("local_mad")
    window_values = F.collect_list(reading).over(
        block_window(REGION_KEYS).rangeBetween(-radius, radius)
    )
    deviations = F.transform("neighbours", lambda value: F.abs(value - median))
    return (
        drop_block_overlap(
            add_block_overlap(demand, radius, radius).withColumn(
                "neighbours", window_values
            )
        )
        .filter(F.size("neighbours") > radius)
        .withColumn("neighbours", F.sort_array("neighbours"))
        .withColumn("local_median", array_median("neighbours"))
        .select("*", with_pushdown_barrier({"deviations": F.sort_array(deviations)}))
        .withColumn("local_mad", array_median("deviations"))
        .filter((mad > 0) & (F.abs(reading - median) > n_sigmas * _MAD_TO_SIGMA * mad))
        .select(
            *REGION_KEYS, "settlementdate", reading.alias("totaldemand"), median, mad
        )
    )
