"""Seasonal naive baseline that forecasts the next day by repeating the latest daily pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY, step_to_timestamp
from gridmarket.operators.readings import SERIES_KEYS


def seasonal_naive(readings: DataFrame) -> DataFrame:
    """Forecast the 24 hours after each series ends using its latest reading at each time of day, regardless of age."""
    latest_by_slot = readings.groupBy(
        (F.col("step") % STEPS_PER_DAY).alias("slot"), *SERIES_KEYS
    ).agg(F.max("step").alias("step"), F.max_by("reading", "step").alias("reading"))
    # The collected map is bounded: it has one entry per time of day.
    patterns = latest_by_slot.groupBy(*SERIES_KEYS).agg(
        F.max("step").alias("last_step"),
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("step", "reading")))
        ).alias("pattern"),
    )
    target_step = F.col("last_step") + F.col("step_no")
    source = F.try_element_at("pattern", target_step % STEPS_PER_DAY)
    return patterns.withColumn(
        "step_no", F.explode(F.sequence(F.lit(1), F.lit(STEPS_PER_DAY)))
    ).select(
        *SERIES_KEYS,
        "step_no",
        step_to_timestamp(target_step).alias("settlementdate"),
        source["reading"].alias("predicted"),
        step_to_timestamp(source["step"]).alias("source_time"),
    )
