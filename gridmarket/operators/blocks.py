"""Window operations on series DataFrames, partitioned by time block.

A window over a whole series runs in one task. These operators split time into blocks, which limits a window partition
to ``block_steps`` rows plus overlap, and replicate into each block the few rows it needs from other blocks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_WEEK, step_to_timestamp
from gridmarket.functions.numeric import int_div

BLOCK_STEPS = 4 * STEPS_PER_WEEK


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and block, ordered by step."""
    # Keys are listed from coarse to fine. Reversing them lets most sort comparisons finish on the first column.
    return Window.partitionBy(*reversed(keys), "block").orderBy("step")


def value_at_offset(value: Column | str, offset: int, keys: Sequence[str]) -> Column:
    """Return the value exactly ``offset`` steps later (earlier if negative), or null if that step has no row."""
    return F.first(value).over(block_window(keys).rangeBetween(offset, offset))


def add_block_overlap(
    series_df: DataFrame,
    before: int = 0,
    after: int = 0,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Assign rows to blocks, replicating them so windows can look ``before`` steps back and ``after`` steps ahead.

    Apply ``block_window`` windows to the result, then call ``drop_block_overlap``.
    """
    step = F.col("step")
    block_ids = F.sequence(
        int_div(step - after, block_steps), int_div(step + before, block_steps)
    )
    return _flag_owned_rows(
        series_df.withColumn("block", F.explode(block_ids)), block_steps
    )


def drop_block_overlap(blocked_df: DataFrame) -> DataFrame:
    """Drop the overlap rows added by ``add_block_overlap`` or ``forward_fill_blocks``."""
    return blocked_df.filter("is_own").drop("block", "is_own")


def with_lags(
    series_df: DataFrame,
    keys: Sequence[str],
    lags: Iterable[int],
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Add ``lag_<n>``, the reading exactly n steps earlier, or null if that step is missing."""
    lags = list(lags)
    blocked_df = add_block_overlap(series_df, before=max(lags), block_steps=block_steps)
    return drop_block_overlap(
        blocked_df.withColumns(
            {f"lag_{lag}": value_at_offset("reading", -lag, keys) for lag in lags}
        )
    )


def with_previous_row(
    series_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = ("reading",),
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Add ``previous_step`` and ``previous_<value>`` from the preceding row of the series, regardless of gaps.

    The last row of each block is carried over to the next non-empty block. Of the input columns, only the keys, step
    and values are kept.
    """
    df = series_df.select(
        *keys, "step", *values, int_div("step", block_steps).alias("block")
    )
    carryover_df = (
        _get_last_row_per_block(df, keys, values)
        .withColumn("block", F.col("next_block"))
        .drop("next_block")
    )
    blocked_df = _flag_owned_rows(
        df.unionByName(carryover_df.filter(F.col("block").isNotNull())), block_steps
    )
    previous_cols = {
        f"previous_{name}": F.lag(name).over(block_window(keys))
        for name in ("step", *values)
    }
    return drop_block_overlap(blocked_df.withColumns(previous_cols))


def forward_fill_blocks(
    series_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    before: int = 0,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Forward-fill every missing step between the first and last step of each series, flagged by ``is_filled``.

    The result is in blocks that overlap by ``before`` steps, as from ``add_block_overlap``, and ``block_window``
    windows over it need no further shuffle. Filled rows are generated after the shuffle, and a long gap is distributed
    across the blocks it covers.
    """
    step, block = F.col("step"), F.col("block")
    df = series_df.select(*keys, "step", *values)

    # Seed every later block, even an empty one, with the last row before its overlap. The final row of a series is
    # followed by a stop sentinel instead, so that filling ends there rather than at the end of the block.
    last_rows_df = _get_last_row_per_block(
        df.withColumn("block", int_div(step + before, block_steps)), keys, values
    )
    is_stop = F.col("next_block").isNull()
    stop_blocks = F.when(is_stop, F.sequence(int_div(step, block_steps), block))
    seeds_df = last_rows_df.select(
        *keys,
        *values,
        F.when(is_stop, step + 1).otherwise(step).alias("step"),
        is_stop.alias("is_stop"),
        F.explode(stop_blocks.otherwise(F.sequence(block + 1, "next_block"))).alias(
            "block"
        ),
    )
    blocked_df = (
        add_block_overlap(df, before, block_steps=block_steps)
        .drop("is_own")
        .withColumn("is_stop", F.lit(False))
    )

    fill_start = F.greatest(step, block * block_steps - before)
    fill_end = (
        F.least(F.lead(step).over(block_window(keys)), (block + 1) * block_steps) - 1
    )
    spans_df = blocked_df.unionByName(seeds_df).withColumns(
        {"first": fill_start, "last": fill_end, "source_step": step}
    )
    spans_df = spans_df.filter(~F.col("is_stop") & (F.col("first") <= F.col("last")))
    grid_df = spans_df.select(
        *keys,
        "block",
        *values,
        "source_step",
        F.explode(F.sequence("first", "last")).alias("step"),
    )
    grid_df = grid_df.withColumns(
        {
            "settlementdate": step_to_timestamp(step),
            "is_filled": step != F.col("source_step"),
        }
    )
    return _flag_owned_rows(grid_df.drop("source_step"), block_steps)


def _flag_owned_rows(blocked_df: DataFrame, block_steps: int) -> DataFrame:
    return blocked_df.withColumn(
        "is_own", F.col("block") == int_div("step", block_steps)
    )


def _get_last_row_per_block(
    blocked_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the last row of each block with the series' ``next_block``. The window runs on one row per block."""
    last_values = [F.max_by(name, "step").alias(name) for name in values]
    last_rows_df = blocked_df.groupBy(*keys, "block").agg(
        F.max("step").alias("step"), *last_values
    )
    return last_rows_df.withColumn(
        "next_block", F.lead("block").over(Window.partitionBy(*keys).orderBy("block"))
    )
