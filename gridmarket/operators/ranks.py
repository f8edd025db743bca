"""Exact ranks and quantiles without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.numeric import ceil_div, int_div
from gridmarket.operators.joins import join_per_series
from gridmarket.sources.folders import materialize

_BANDS_PER_DOUBLING = 32
# Lower bound on the base-2 logarithm of any positive double.
_MIN_EXPONENT = -1100


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Add ``n_before`` and ``n_total`` to a DataFrame of counts ``n`` that is unique on ``(*keys, *levels)``.

    Rows are ordered by ``levels``, from coarse to fine, with nulls last. Each level computes a running sum within its
    parent, offset by the parent's ``n_before``, so a window partition is limited to the children of one parent.
    """
    *parent_levels, leaf_level = levels
    parent_window = Window.partitionBy(*keys, *parent_levels)
    if not parent_levels:
        preceding_window = parent_window.orderBy(
            F.asc_nulls_last(leaf_level)
        ).rowsBetween(Window.unboundedPreceding, -1)
        n_before = F.coalesce(F.sum("n").over(preceding_window), F.lit(0))
        return counts_df.withColumns(
            {"n_before": n_before, "n_total": F.sum("n").over(parent_window)}
        )

    # Union each parent into its children's window partition as the first row, which avoids a join and its shuffle.
    parent_counts_df = counts_df.groupBy(*keys, *parent_levels).agg(
        F.sum("n").alias("n")
    )
    combined_df = counts_df.unionByName(
        with_cumulative_counts(parent_counts_df, keys, parent_levels).drop("n"),
        allowMissingColumns=True,
    )
    is_child = F.isnotnull("n")
    preceding_window = parent_window.orderBy(
        is_child, F.asc_nulls_last(leaf_level)
    ).rowsBetween(Window.unboundedPreceding, -1)
    rank_cols = {
        "n_before": F.sum(F.coalesce("n", "n_before")).over(preceding_window),
        "n_total": F.first("n_total").over(preceding_window),
    }
    return combined_df.withColumns(rank_cols).filter(is_child)


def rank_counts(
    counts_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Rank the distinct finite values of each group, given their counts ``n``.

    Values are bucketed into logarithmic bands about two percent wide. The band depends only on the value, so it needs
    no sampling pass and is deterministic across task retries.
    """
    return with_cumulative_counts(
        counts_df.withColumn("band", _log_band(value_column)),
        keys,
        ["band", value_column],
    ).drop("band")


def _log_band(value_column: str) -> Column:
    magnitude = F.floor(
        (F.log2(F.abs(value_column)) - _MIN_EXPONENT) * _BANDS_PER_DOUBLING
    )
    return (
        F.when(F.col(value_column) > 0, magnitude)
        .when(F.col(value_column) < 0, -magnitude)
        .otherwise(0)
    )


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's distinct values with their count ``n``, ``n_before`` (smaller values) and ``n_total``."""
    return rank_counts(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("n")), keys, value_column
    )


def rank_values_in_band(
    df: DataFrame, keys: Sequence[str], value_column: str, rank: Column
) -> DataFrame:
    """Like ``rank_values``, but return only each group's band containing ``rank``, which may depend on ``n_total``.

    ``df`` is read twice, so it should be materialized. Values in the other bands are counted but never shuffled.
    """
    n_rows = F.count("*").alias("n")
    n_before = F.col("n_before")
    banded_df = df.withColumn("band", _log_band(value_column))
    band_counts_df = with_cumulative_counts(
        banded_df.groupBy(*keys, "band").agg(n_rows), keys, ["band"]
    )
    clamped_rank = F.least(F.greatest(rank, F.lit(1)), F.col("n_total"))
    target_bands_df = band_counts_df.filter(
        clamped_rank.between(n_before + 1, n_before + F.col("n"))
    )
    band_lookup_df = materialize(
        target_bands_df.select(
            *keys, "band", F.struct("n_before", "n_total").alias("of_band")
        ),
        "bands",
    )
    in_band_df = join_per_series(
        banded_df, band_lookup_df, [*keys, "band"], spread_by=value_column
    )
    ranked_df = with_cumulative_counts(
        in_band_df.groupBy(*keys, value_column, "of_band").agg(n_rows),
        keys,
        [value_column],
    )
    group_rank_cols = {
        "n_before": n_before + F.col("of_band.n_before"),
        "n_total": F.col("of_band.n_total"),
    }
    return ranked_df.withColumns(group_rank_cols).drop("of_band")


def value_at_rank(value_column: str, rank: Column) -> Column:
    """Aggregate ranked values to the value at the given 1-based ascending rank."""
    return F.min(F.when(F.col("n_before") + F.col("n") >= rank, F.col(value_column)))


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate ranked values to the smallest value with at least ``percent`` percent of the rows at or below it."""
    return value_at_rank(value_column, ceil_div(F.col("n_total") * percent, 100))


def median(value_column: str) -> Column:
    """Aggregate ranked values to their median, averaging the middle two when the row count is even."""
    lower, upper = (
        value_at_rank(value_column, int_div(F.col("n_total") + offset, 2))
        for offset in (1, 2)
    )
    return (lower + upper) / 2


def mean(value_column: str) -> Column:
    """Aggregate ranked values to their mean, weighted by the count ``n``."""
    return F.sum(F.col(value_column) * F.col("n")) / F.sum("n")


def weighted_count_if(condition: Column) -> Column:
    """Aggregate ranked values to the number of underlying rows that satisfy ``condition``."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
