"""Series grouped into one row per day for reading lookups.

Joining by day keeps adjacent rows together in the shuffle, so they compress well, and later aggregations within a day
need no further shuffle. Days are numbered from step 0, and a ``slot`` is the number of steps since midnight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY, step_of, step_to_timestamp
from gridmarket.functions.numeric import int_div
from gridmarket.operators.joins import as_of_join_max


def day_and_slot(step: Column) -> dict[str, Column]:
    """Split a step into ``day`` and ``slot`` columns."""
    return {
        "day": int_div(step, STEPS_PER_DAY),
        "slot": (step % STEPS_PER_DAY).cast("short"),
    }


def slot_to_timestamp(slot: Column) -> Column:
    """Convert a slot of the row's ``day`` to a timestamp."""
    return step_to_timestamp(F.col("day") * STEPS_PER_DAY + slot)


def group_by_day(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series and ``day``, with ``readings`` as a map from slot to reading.

    Rows are grouped by the midnight step rather than by ``day`` so that a downstream join does not reuse their
    partitioning: adaptive query execution (AQE) splits a skewed day only if both sides come directly from a shuffle.
    """
    slot = day_and_slot(F.col("step"))["slot"]
    readings = F.map_from_entries(F.collect_list(F.struct(slot, "reading"))).alias(
        "readings"
    )
    daily_df = series_df.groupBy((F.col("step") - slot).alias("midnight"), *keys).agg(
        readings
    )
    return daily_df.select(
        day_and_slot(F.col("midnight"))["day"].alias("day"), *keys, "readings"
    )


def get_readings_as_of(
    probes_df: DataFrame, daily_df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the latest ``reading`` at or before each distinct ``(*keys, time_column)`` of ``probes_df``.

    The lookback is unbounded. The reading is null if there is none.
    """
    readings = F.col("readings")
    slots = F.map_keys("readings")
    last_slot = F.array_max(slots)
    day_end_reading = F.struct("day", readings[last_slot].alias("reading"))
    day_end_df = daily_df.select(
        *keys,
        slot_to_timestamp(last_slot).alias(time_column),
        day_end_reading.alias("fact")
    )
    as_of_df = as_of_join_max(probes_df, day_end_df, keys, time_column).withColumns(
        day_and_slot(step_of(time_column))
    )
    previous_slot = F.array_max(F.filter(slots, lambda slot: slot < F.col("slot")))
    reading = F.coalesce(
        readings[F.col("slot")], readings[previous_slot], "fact.reading"
    )
    return as_of_df.join(daily_df.hint("merge"), ["day", *keys], "left").select(
        *keys, time_column, reading.alias("reading")
    )
