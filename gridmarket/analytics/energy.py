"""Energy aggregates derived from demand. Each reading covers five minutes, so 1 MW corresponds to 1/12 MWh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket import defaults
from gridmarket.functions.clock import (
    STEPS_PER_DAY,
    STEPS_PER_HOUR,
    TimestampLike,
    bucket_start,
    market_day,
    step_to_timestamp,
)
from gridmarket.functions.columns import unpivot_values
from gridmarket.operators.selection import filter_time_range

# Bucket width in steps for each interval code, and the group-by column for each grouping.
INTERVAL_STEPS = {
    "5m": 1,
    "30m": STEPS_PER_HOUR // 2,
    "1h": STEPS_PER_HOUR,
    "1d": STEPS_PER_DAY,
}
GROUPINGS = {"network_region": "regionid", "network": "network"}


def energy_mwh(power_col: str = "reading") -> Column:
    """Return an aggregate expression that converts five-minute MW readings, or their partial sums, to total MWh."""
    return (F.sum(power_col) / STEPS_PER_HOUR).alias("energy_mwh")


def aggregate_energy_by_interval(
    demand: DataFrame,
    interval: str = defaults.ENERGY_INTERVAL,
    start: TimestampLike = defaults.ENERGY_START,
    end: TimestampLike = defaults.ENERGY_END,
    grouping: str = defaults.ENERGY_GROUPING,
    networks: DataFrame | None = None,
) -> DataFrame:
    """Aggregate energy by time bucket and region or network over ``(start, end]``.

    Use ``n_intervals`` to detect partial buckets. ``networks`` restricts the result to the regions it lists, and is
    required when grouping by network.
    """
    if interval not in INTERVAL_STEPS:
        raise ValueError(
            f"interval must be one of {', '.join(INTERVAL_STEPS)}, got {interval!r}"
        )
    if grouping not in GROUPINGS:
        raise ValueError(
            f"grouping must be one of {', '.join(GROUPINGS)}, got {grouping!r}"
        )
    if grouping == "network" and networks is None:
        raise ValueError("Grouping by network needs the register of regions")
    filtered = filter_time_range(demand, start, end)
    if networks is not None:
        filtered = filtered.join(networks, "regionid")
    interval_start = step_to_timestamp(
        bucket_start("step", INTERVAL_STEPS[interval])
    ).alias("interval_start")
    return filtered.groupBy(interval_start, GROUPINGS[grouping]).agg(
        energy_mwh(), F.count("*").alias("n_intervals")
    )


def build_energy_rollup(demand: DataFrame, networks: DataFrame) -> DataFrame:
    """Roll up energy for the regions in ``networks`` by region, network and market, and by day, month and year.

    All nine levels are computed from pre-aggregated daily totals per region rather than from individual readings.
    """
    daily = (
        demand.groupBy("regionid", market_day("settlementdate").alias("day"))
        .agg(F.sum("reading").alias("reading"), F.count("*").alias("n_readings"))
        .join(networks, "regionid")
    )
    areas = unpivot_values(
        {
            "region": F.col("regionid"),
            "network": F.col("network"),
            "market": F.lit("ALL"),
        }
    )
    periods = unpivot_values(
        {
            "day": F.col("day"),
            "month": F.trunc("day", "month"),
            "year": F.trunc("day", "year"),
        }
    )
    return (
        daily.select("*", areas.alias("area_level", "area_name"))
        .select("*", periods.alias("grain", "period_start"))
        .groupBy("area_level", "area_name", "grain", "period_start")
        .agg(energy_mwh(), F.sum("n_readings").alias("n_readings"))
    )
