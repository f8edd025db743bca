"""Global sort order of market rows: by time, then by region in code point order, with nulls last."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.operators.joins import join_null_safe
from gridmarket.operators.ranks import with_cumulative_counts
from gridmarket.operators.readings import INTERVAL
from gridmarket.sources.folders import materialize


def sort_series(df: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Sort globally. A tie breaker, such as from ``with_source_row_index``, spreads a hot key over several tasks."""
    return df.orderBy(*(F.asc_nulls_last(name) for name in INTERVAL), *tie_breakers)


def with_source_row_index(df: DataFrame, name: str = "source_row") -> DataFrame:
    """Add each row's index within its Parquet file, materializing ``df`` first if it is not a Parquet scan.

    The index distinguishes exact duplicates and, unlike a random salt, is stable across task retries.
    """
    try:
        return df.withColumn(name, df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return materialize(df, "numbered-rows").withColumn(
            name, F.col("_metadata.row_index")
        )


def with_sort_position(df: DataFrame) -> DataFrame:
    """Add ``sort_position``: 1 plus the number of rows that sort strictly earlier. Equal keys share a position."""
    counts_df = df.groupBy(*INTERVAL).agg(F.count("*").alias("n"))
    ranked_df = with_cumulative_counts(
        counts_df.withColumn("day", F.col("settlementdate").cast("date")),
        [],
        ["day", *INTERVAL],
    )
    positions_df = ranked_df.select(
        *INTERVAL, (F.col("n_before") + 1).alias("sort_position")
    )
    return join_null_safe(df, positions_df.hint("merge"), INTERVAL)
