"""Find maximal runs of consecutive rows (gaps and islands) within blocks, then merge them across block boundaries.

A *span* is a row with integer positions ``first`` and ``last``. ``aggregations`` maps each additional column to the
aggregate function applied when spans merge, such as ``F.sum`` or ``F.max``. Spans that differ in the column named by
``same`` are never merged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.numeric import int_div
from gridmarket.operators.blocks import BLOCK_STEPS

Aggregations = Mapping[str, Callable[[str], Column]]


def find_consecutive_runs(
    series_df: DataFrame,
    keys: Sequence[str],
    aggregations: Aggregations | None = None,
    min_length: int = 1,
    block_steps: int = BLOCK_STEPS,
    same: str | None = None,
) -> DataFrame:
    """Return one span, with its ``length``, for each maximal run of consecutive steps."""
    aggregations = aggregations or {}
    step = F.col("step")
    spans_df = series_df.withColumns(
        {"first": step, "last": step, "block": int_div(step, block_steps)}
    )
    length = F.col("last") - F.col("first") + 1
    block_runs_df = _merge_adjacent_spans(
        spans_df, [*keys, "block"], aggregations, reach=1, same=same
    )
    block_runs_df = block_runs_df.filter(
        (length >= min_length) | _is_near_block_boundary(1, block_steps)
    )
    runs_df = merge_spans_across_blocks(
        block_runs_df, keys, aggregations, reach=1, block_size=block_steps, same=same
    )
    return runs_df.withColumn("length", length).filter(F.col("length") >= min_length)


def merge_spans_across_blocks(
    spans_df: DataFrame,
    keys: Sequence[str],
    aggregations: Aggregations,
    reach: int,
    block_size: int,
    same: str | None = None,
) -> DataFrame:
    """Merge spans that are at most ``reach`` apart. Each span must already be maximal within its block.

    Only the first and last span of a block can be near a boundary, so the task that merges across blocks receives at
    most two spans per block.
    """
    inner_block = F.when(
        ~_is_near_block_boundary(reach, block_size), int_div("first", block_size)
    )
    tagged_df = spans_df.withColumn("inner_block", inner_block)
    return _merge_adjacent_spans(
        tagged_df, [*keys, "inner_block"], aggregations, reach, same
    ).drop("inner_block")


def _is_near_block_boundary(reach: int, block_size: int) -> Column:
    return (F.col("first") % block_size < reach) | (
        F.col("last") % block_size >= block_size - reach
    )


def _merge_adjacent_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    aggregations: Aggregations,
    reach: int,
    same: str | None,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first")
    is_break = F.col("first") - F.lag("last").over(window) > reach
    aggregations = {"first": F.min, "last": F.max, **aggregations}
    if same:
        is_break |= F.col(same) != F.lag(same).over(window)
        aggregations[same] = F.min
    numbered_df = spans_df.withColumn("is_break", is_break).withColumn(
        "run", F.count_if("is_break").over(window)
    )
    return (
        numbered_df.groupBy(*keys, "run")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .drop("run")
    )
