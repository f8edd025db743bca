"""Statistics over wide sliding windows at a cost that does not depend on the window width.

Spark recomputes a sliding frame for every row, which costs 2,016 updates per row for a weekly window. This module
splits time at *pivots* one window width apart, so every window contains exactly one. The part from the pivot onwards is
a forward running aggregate, the part before it is a backward running aggregate, and the two are merged (van Herk, 1992;
Gil and Werman, 1993). Values are never subtracted from a running total, so an extreme outlier cannot corrupt windows
that do not contain it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.numeric import int_div

_PARTIAL_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "n": F.count,
    "sum": F.sum,
    "variance": F.var_pop,
    "min": F.min,
    "max": F.max,
}


def with_sliding_statistics(
    series_df: DataFrame, keys: Sequence[str], prefix: str, width: int, ahead: int = 0
) -> DataFrame:
    """Add ``<prefix>_n``, ``_mean``, ``_std``, ``_min`` and ``_max`` of ``reading`` over a window of ``width`` steps.

    The window ends ``ahead`` steps after the row, inclusive. It is time-based, so gaps reduce its row count. ``_std``
    is the sample standard deviation. Spark prunes any statistics that are not selected.
    """
    if not 0 <= ahead < width:
        raise ValueError("The window must hold the row itself")
    step, pivot = F.col("step"), F.col("pivot")
    previous_pivot = int_div(step, width)
    replicated_df = series_df.withColumn(
        "pivot", F.explode(F.array(previous_pivot, previous_pivot + 1))
    )

    pivot_window = Window.partitionBy("pivot", *keys)
    forward_window = pivot_window.orderBy(step).rangeBetween(
        Window.unboundedPreceding, ahead
    )
    backward_window = pivot_window.orderBy(step.desc()).rangeBetween(
        Window.unboundedPreceding, width - 1 - ahead
    )
    is_late = step >= pivot * width
    partial_cols = {
        f"{part}_{statistic}": agg_fn(F.when(is_in_part, F.col("reading"))).over(window)
        for part, is_in_part, window in (
            ("early", ~is_late, backward_window),
            ("late", is_late, forward_window),
        )
        for statistic, agg_fn in _PARTIAL_AGGREGATES.items()
    }
    partials_df = replicated_df.withColumns(partial_cols).filter(
        pivot == int_div(step + ahead, width)
    )
    merged_cols = {
        f"{prefix}_{statistic}": value
        for statistic, value in _merge_partial_aggregates().items()
    }
    return partials_df.withColumns(merged_cols).drop("pivot", *partial_cols)


def _merge_partial_aggregates() -> dict[str, Column]:
    early_n = F.col("early_n")
    late_n = F.col("late_n")
    n = early_n + late_n
    min_value = F.least("early_min", "late_min")
    max_value = F.greatest("early_max", "late_max")
    mean_diff = F.try_divide("early_sum", early_n) - F.try_divide("late_sum", late_n)
    squared_deviations = (
        F.zeroifnull(early_n * F.col("early_variance"))
        + F.zeroifnull(late_n * F.col("late_variance"))
        + F.zeroifnull(mean_diff * mean_diff * early_n * late_n / n)
    )
    return {
        "n": n,
        "mean": (F.zeroifnull("early_sum") + F.zeroifnull("late_sum")) / n,
        "std": F.when(min_value < max_value, F.sqrt(squared_deviations / (n - 1))).when(
            n > 1, 0.0
        ),
        "min": min_value,
        "max": max_value,
    }
