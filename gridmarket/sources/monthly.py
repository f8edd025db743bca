"""A store of named Parquet tables partitioned by month, so that writes and scans touch only the relevant partitions.

A store can also be used as a data directory, in which case jobs that process a period read only its partitions.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.clock import (
    MICROSECOND,
    TimestampLike,
    month_partition_filter,
    parse_moment,
    year_month,
)
from gridmarket.operators.selection import (
    Closed,
    filter_time_range,
    filter_values,
    select_columns,
)
from gridmarket.sources.catalog import get_time_series_table
from gridmarket.sources.folders import replace_partitions

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SaveResult:
    """Row counts from a save: rows written per month, and rows rejected for a null timestamp."""

    rows_by_month: dict[int, int]
    n_refused: int


def save_table(df: DataFrame, store_dir: str, table_name: str) -> SaveResult:
    """Write ``df`` partitioned by month (``ym``). Every month present is overwritten, so supply complete months."""
    table = get_time_series_table(table_name)
    table.check(df.schema)
    with_month = df.select(*table.columns, year_month(table.time_column).alias("ym"))
    counts_by_month = dict(with_month.groupBy("ym").count().collect())
    n_rejected = counts_by_month.pop(None, 0)
    replace_partitions(
        with_month.filter(F.col(table.time_column).isNotNull()),
        table.path(store_dir),
        "ym",
    )
    logger.info(
        "Saved %d months of %s; refused %d rows without a time",
        len(counts_by_month),
        table_name,
        n_rejected,
    )
    return SaveResult(counts_by_month, n_rejected)


def load_table(spark: SparkSession, store_dir: str, table_name: str) -> DataFrame:
    """Read all rows of a stored table, including the ``ym`` partition column."""
    table = get_time_series_table(table_name)
    schema = table.schema().add("ym", "integer")
    return (
        spark.read.schema(schema).parquet(table.path(store_dir)).select(*schema.names)
    )


def scan_table(
    spark: SparkSession,
    store_dir: str,
    table_name: str,
    start: TimestampLike,
    end: TimestampLike,
    columns: Sequence[str] | None = None,
    allowed_values: Mapping[str, Collection] | None = None,
    closed: Closed = "right",
) -> DataFrame:
    """Read a time range from a stored table, pruning the month partitions outside it.

    ``allowed_values`` maps columns, selected or not, to the values to keep. ``closed`` sets which bounds are inclusive.
    """
    table = get_time_series_table(table_name)
    inclusive_end = (
        parse_moment(end) - MICROSECOND if closed in ("left", "neither") else end
    )
    df = load_table(spark, store_dir, table_name).filter(
        month_partition_filter((start, inclusive_end))
    )
    df = filter_values(
        filter_time_range(df, start, end, table.time_column, closed),
        allowed_values or {},
    )
    return select_columns(df, columns or list(table.columns))
