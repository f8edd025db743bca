"""Validate and deduplicate published rows into readings.

The market publishes duplicates and revisions. A *reading* is the current value for a region and interval: the valid
version with the latest ``lastchanged`` (null is oldest), with ties broken by the greatest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import is_on_grid, step_of
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import is_finite

REGION_KEYS = ("regionid",)
SERIES_KEYS = ("metric", "regionid")
INTERVAL = ("settlementdate", "regionid")

# The value column of each metric.
METRIC_COLUMNS = {"price": "rrp", "demand": "totaldemand"}


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key, ordered by the ``precedence`` columns with null lowest. Other columns are dropped.

    This is an aggregation, so each task deduplicates its own rows before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("winner"))
        .select(*keys, "winner.*")
    )


def is_valid_version(value_column: str, flags: Sequence[int] = (0,)) -> Column:
    """Check for an allowed intervention flag, a finite value, a non-null region and a time on the five-minute grid."""
    return (
        F.col("intervention").isin(*flags)
        & all_not_null(*INTERVAL)
        & is_finite(value_column)
        & is_on_grid("settlementdate")
    )


def filter_valid_versions(
    df: DataFrame, value_column: str, flags: Sequence[int] = (0,)
) -> DataFrame:
    """Keep the valid versions, renaming the value column to ``reading`` and adding ``step``."""
    valid_df = df.filter(is_valid_version(value_column, flags))
    return valid_df.withColumnRenamed(value_column, "reading").withColumn(
        "step", step_of("settlementdate")
    )


def union_metrics(price_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Union both dispatch tables, with ``metric`` identifying the source table and ``reading`` holding the value."""
    price_metric_df, demand_metric_df = (
        df.select(
            *INTERVAL,
            "intervention",
            "lastchanged",
            F.col(value_column).alias("reading")
        ).withColumn("metric", F.lit(metric))
        for df, (metric, value_column) in zip(
            (price_df, demand_df), METRIC_COLUMNS.items()
        )
    )
    return price_metric_df.unionByName(demand_metric_df)


def get_current_readings(
    df: DataFrame, value_column: str, keys: Sequence[str] = REGION_KEYS
) -> DataFrame:
    """Return one table's current readings as the series DataFrame ``(settlementdate, *keys, reading, step)``."""
    latest_df = deduplicate_by_precedence(
        filter_valid_versions(df, value_column),
        ["settlementdate", *keys],
        ["lastchanged", "reading"],
    )
    return latest_df.drop("lastchanged").withColumn("step", step_of("settlementdate"))


def get_metric_readings(price_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Return the current readings of both metrics as a series DataFrame keyed by ``SERIES_KEYS``."""
    return get_current_readings(
        union_metrics(price_df, demand_df), "reading", [*REGION_KEYS, "metric"]
    )


def paired_readings(price_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Return the series DataFrame ``(settlementdate, regionid, rrp, totaldemand, step)``; a missing reading is null.

    A single aggregation deduplicates the versions and pivots the metrics, replacing two aggregations and an outer join.
    """
    version = F.struct("lastchanged", "reading")
    latest_values = [
        F.max(F.when(F.col("metric") == metric, version))["reading"].alias(value_column)
        for metric, value_column in METRIC_COLUMNS.items()
    ]
    versions_df = filter_valid_versions(union_metrics(price_df, demand_df), "reading")
    return (
        versions_df.groupBy(*INTERVAL)
        .agg(*latest_values)
        .withColumn("step", step_of("settlementdate"))
    )


def to_series(df: DataFrame, keys: Sequence[str] = REGION_KEYS) -> DataFrame:
    """Convert rows keyed by ``settlementdate`` to a series DataFrame. A duplicate or off-grid time fails the job."""
    interval_keys = ["settlementdate", *keys]
    value_aggs = [
        F.first(name).alias(name) for name in df.columns if name not in interval_keys
    ]
    error = F.raise_error(
        F.concat_ws(" ", F.lit("Repeated or off-grid interval:"), *interval_keys)
    )
    step = F.when(
        (F.count("*") == 1) & is_on_grid("settlementdate"), step_of("settlementdate")
    ).otherwise(error)
    return df.groupBy(*interval_keys).agg(*value_aggs, step.alias("step"))


def filter_complete_pairs(paired_df: DataFrame) -> DataFrame:
    """Keep the rows in which both price and demand are non-null."""
    return paired_df.filter(all_not_null(*METRIC_COLUMNS.values()))
