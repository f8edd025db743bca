"""Market time utilities.

Timestamps are timezone-naive (``timestamp_ntz``) and mark the *end* of a five-minute interval, so 00:00 belongs to the
previous day. Nothing here converts to a timezone-aware timestamp, so results are independent of the session time zone.

A *step* is the number of five-minute intervals since 0001-01-01 00:00. That epoch is midnight on a Monday, so the hour,
time of day and weekday of a step can be derived with integer arithmetic, and steps are never negative.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmarket.functions.columns import as_column
from gridmarket.functions.numeric import int_div

STEP = timedelta(minutes=5)
MICROSECOND = timedelta(microseconds=1)
STEPS_PER_HOUR = 12
STEPS_PER_DAY = 24 * STEPS_PER_HOUR
STEPS_PER_WEEK = 7 * STEPS_PER_DAY

TimestampLike = str | datetime
Period = tuple[TimestampLike, TimestampLike]

_STEP_EPOCH = datetime(1, 1, 1)
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}/\d\d/\d\d |\d{4}-\d\d-\d\d[T ])\d\d:\d\d:\d\d", re.ASCII
)


def parse_moment(moment: TimestampLike) -> datetime:
    """Parse a timestamp parameter formatted as ``yyyy/MM/dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``.

    Naive datetimes are returned unchanged. Unsupported values raise ``ValueError``.
    """
    if isinstance(moment, datetime) and moment.tzinfo is None:
        return moment
    if isinstance(moment, str) and _TIMESTAMP_PATTERN.fullmatch(moment):
        return datetime.fromisoformat(moment.replace("/", "-"))
    raise ValueError(
        f"Expected a zone-less time as yyyy/MM/dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, got {moment!r}"
    )


def timestamp_literal(moment: TimestampLike) -> Column:
    """Convert a timestamp parameter to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{parse_moment(moment).isoformat()}'")


def to_step_number(moment: TimestampLike) -> int:
    """Return the last step at or before a timestamp parameter."""
    return (parse_moment(moment) - _STEP_EPOCH) // STEP


def step_of(time: Column | str, unit: timedelta = STEP) -> Column:
    """Return the last step at or before ``time``. Pass ``unit`` to use another step size with the same epoch."""
    return int_div(as_column(time) - timestamp_literal(_STEP_EPOCH), F.lit(unit))


def step_to_timestamp(step: Column | str, unit: timedelta = STEP) -> Column:
    """Convert a step number to its timestamp."""
    return timestamp_literal(_STEP_EPOCH) + F.lit(unit) * as_column(step)


def is_on_grid(time: Column | str) -> Column:
    """Check whether a timestamp falls exactly on a five-minute boundary."""
    return step_of(time, MICROSECOND) % (STEP // MICROSECOND) == 0


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return int_div(as_column(end) - as_column(start), F.lit(MICROSECOND))


def bucket_start(step: Column | str, width: Column | int) -> Column:
    """Return the start of the ``width``-step bucket containing ``step``. Buckets are ``(start, end]`` intervals."""
    return int_div(as_column(step) - 1, width) * width


def market_day(time: Column | str) -> Column:
    """Return the date of the interval that ends at ``time``."""
    return (as_column(time) - F.lit(MICROSECOND)).cast("date")


def market_month(time: Column | str) -> Column:
    """Return the first day of the month containing the interval that ends at ``time``."""
    return F.trunc(market_day(time), "month")


def is_weekend(step: Column | str) -> Column:
    """Check whether the interval that ends at ``step`` falls on a Saturday or Sunday."""
    return (as_column(step) - 1) % STEPS_PER_WEEK >= 5 * STEPS_PER_DAY


def year_month(time: Column | str) -> Column:
    """Return the partition value of a timestamp as a ``yyyyMM`` integer."""
    return F.year(time) * 100 + F.month(time)


def get_year_month_range(period: Period) -> tuple[int, int]:
    """Return the ``year_month`` values of a period's start and end."""
    start_ym, end_ym = (
        100 * timestamp.year + timestamp.month
        for timestamp in map(parse_moment, period)
    )
    return start_ym, end_ym


def month_partition_filter(period: Period) -> Column:
    """Build a filter on the ``ym`` partition column that covers a period's start through end months, inclusive."""
    return F.col("ym").between(*get_year_month_range(period))


def format_year_month(time: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.left(as_column(time).cast("string"), F.lit(7))
