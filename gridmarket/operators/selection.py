"""Projections and filters, written so that Spark pushes them down to the scan."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import TimestampLike, timestamp_literal, parse_moment
from gridmarket.functions.parsing import (
    EXPORT_TIMESTAMP_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    SLASH_TIMESTAMP_PATTERN,
    parse_time,
)

Closed = Literal["right", "left", "both", "neither"]


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order."""
    _require_columns(rows, columns)
    return rows.select(*columns)


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns. Unlike ``DataFrame.drop``, this raises an error for an unknown column."""
    _require_columns(rows, columns)
    return rows.drop(*columns)


def filter_time_range(
    rows: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    time_column: str = "settlementdate",
    closed: Closed = "right",
) -> DataFrame:
    """Keep the rows within a time range.

    Timestamps mark the end of their interval, so the default is ``(start, end]``, and adjacent ranges do not overlap.
    """
    if closed not in get_args(Closed):
        raise ValueError(f"closed must be one of {get_args(Closed)}, got {closed!r}")
    if parse_moment(start) > parse_moment(end):
        raise ValueError(f"The period ends before it starts: {start} to {end}")
    time = F.col(time_column)
    after_start = (
        time >= timestamp_literal(start)
        if closed in ("left", "both")
        else time > timestamp_literal(start)
    )
    before_end = (
        time <= timestamp_literal(end)
        if closed in ("right", "both")
        else time < timestamp_literal(end)
    )
    return rows.filter(after_start & before_end)


def filter_values(rows: DataFrame, allowed: Mapping[str, Collection]) -> DataFrame:
    """Keep the rows in which every listed column has one of its allowed values. Null never matches."""
    _require_columns(rows, allowed)
    for name, values in allowed.items():
        if isinstance(values, str):
            raise TypeError(
                f"The allowed values of {name} must be a list, got the text {values!r}"
            )
        rows = rows.filter(F.col(name).isin(list(values)))
    return rows


def exclude_intervention(rows: DataFrame) -> DataFrame:
    """Keep the rows of the normal dispatch run. Null flags are dropped, with no fallback to intervention rows."""
    return rows.filter(F.col("intervention") == 0)


def with_typed_time(rows: DataFrame, time_column: str = "settlementdate") -> DataFrame:
    """Parse a string time column; malformed values fail the job. A timestamp column is left unchanged."""
    if select_columns(rows, [time_column]).dtypes[0][1] != "string":
        return rows
    return rows.withColumn(
        time_column,
        parse_time(
            time_column,
            [SLASH_TIMESTAMP_PATTERN, ISO_TIMESTAMP_PATTERN, EXPORT_TIMESTAMP_PATTERN],
        ),
    )


def _require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    available = {name.lower() for name in rows.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise ValueError(
            f"No column {', '.join(missing)} among {', '.join(rows.columns)}"
        )
