"""Regular time grid transformations: forward fill, interpolation, resampling and pivoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.defaults import REGIONS
from gridmarket.functions.clock import STEPS_PER_HOUR, bucket_start, step_to_timestamp
from gridmarket.operators.blocks import (
    forward_fill_blocks,
    block_window,
    add_block_overlap,
    drop_block_overlap,
)
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.operators.selection import filter_values


def regularize(
    series_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per five minutes between each series' first and last row, forward-filling gaps of any length."""
    return drop_block_overlap(forward_fill_blocks(series_df, keys, value_cols)).select(
        *keys, "settlementdate", *value_cols, "is_filled"
    )


def interpolate(
    series_df: DataFrame, keys: Sequence[str], max_missing: int = STEPS_PER_HOUR
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_missing`` steps, flagging the added rows with ``is_interpolated``.

    Longer gaps are left unfilled.
    """
    step = F.col("step")
    reading = F.col("reading")
    steps_since_prev = F.col("since")
    steps_back = F.col("back")
    window = block_window(keys)
    lagged_df = add_block_overlap(series_df, before=max_missing + 1).withColumns(
        {
            "since": step - F.lag(step).over(window),
            "previous": F.lag(reading).over(window),
        }
    )
    n_added = F.when(
        steps_since_prev <= max_missing + 1, steps_since_prev - 1
    ).otherwise(0)
    interpolated_value = (
        reading + (F.col("previous") - reading) * steps_back / steps_since_prev
    )
    exploded_df = drop_block_overlap(lagged_df).withColumn(
        "back", F.explode(F.sequence(F.lit(0), n_added))
    )
    return exploded_df.select(
        *keys,
        step_to_timestamp(step - steps_back).alias("settlementdate"),
        F.when(steps_back > 0, interpolated_value).otherwise(reading).alias("reading"),
        (steps_back > 0).alias("is_interpolated"),
    )


def resample(paired_df: DataFrame, width: int = STEPS_PER_HOUR // 2) -> DataFrame:
    """Compute mean price and demand per region and period of ``width`` steps, labelled by the period end."""
    return paired_df.groupBy(
        *REGION_KEYS,
        step_to_timestamp(bucket_start("step", width) + width).alias("period_end"),
    ).agg(
        F.avg("rrp").alias("mean_rrp"),
        F.avg("totaldemand").alias("mean_demand"),
        F.count("rrp").alias("n_price"),
        F.count("totaldemand").alias("n_demand"),
    )


def pivot_by_region(
    paired_df: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Pivot to one row per interval, with ``rrp_<region>`` and ``demand_<region>`` columns for each listed region."""
    pivot_exprs = [
        F.max(F.when(F.col("regionid") == region, F.col(value_col))).alias(
            f"{prefix}_{region.lower()}"
        )
        for prefix, value_col in (("rrp", "rrp"), ("demand", "totaldemand"))
        for region in regions
    ]
    return (
        filter_values(paired_df, {"regionid": regions})
        .groupBy("settlementdate")
        .agg(*pivot_exprs)
    )
