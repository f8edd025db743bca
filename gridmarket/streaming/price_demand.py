"""Streaming merge of the price and demand feeds into one incrementally updated table."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmarket.functions.clock import STEPS_PER_DAY, step_to_timestamp
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import nan_to_null, int_div
from gridmarket.operators.readings import (
    INTERVAL,
    METRIC_COLUMNS,
    union_metrics,
    filter_valid_versions,
)
from gridmarket.streaming.sink import read_committed_rows, start_append_stream
from gridmarket.streaming.versions import publication_order, track_versions

_VALUES_SCHEMA = "rrp double, totaldemand double"
_CHANGELOG_SCHEMA = (
    f"settlementdate timestamp_ntz, regionid string, revision long, {_VALUES_SCHEMA}"
)


def start(
    price_feed: DataFrame,
    demand_feed: DataFrame,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends a changelog row whenever an interval's price or demand arrives or is revised.

    A stream-stream join cannot retract a superseded value, so both feeds update shared state keyed by region and day.
    """
    versions = filter_valid_versions(
        union_metrics(price_feed, demand_feed), "reading"
    ).withColumns(
        {
            "day": int_div("step", STEPS_PER_DAY),
            "source": F.array_position(F.lit(list(METRIC_COLUMNS)), F.col("metric")),
            "published": publication_order(),
        }
    )
    changes = track_versions(
        versions,
        ["day", "regionid"],
        _pivot_changed_intervals,
        f"step long, {_VALUES_SCHEMA}",
    )
    value_cols = [nan_to_null(name).alias(name) for name in METRIC_COLUMNS.values()]
    changelog = changes.select(
        step_to_timestamp("step").alias("settlementdate"),
        "regionid",
        "revision",
        *value_cols,
    )
    return start_append_stream(changelog, store_dir, every)


def read(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the latest price and demand per region and interval. ``is_matched`` is true once both have arrived."""
    changelog = read_committed_rows(spark, store_dir, _CHANGELOG_SCHEMA)
    value_cols = METRIC_COLUMNS.values()
    latest = changelog.groupBy(*INTERVAL).agg(
        *(F.max_by(name, "revision").alias(name) for name in value_cols)
    )
    return latest.withColumn("is_matched", all_not_null(*value_cols))


def _pivot_changed_intervals(
    standing: np.ndarray, is_changed: np.ndarray
) -> dict[str, np.ndarray]:
    steps, row_indices = np.unique(standing["step"], return_inverse=True)
    pivoted = np.full((len(steps), len(METRIC_COLUMNS)), np.nan)
    pivoted[row_indices, standing["source"] - 1] = standing["reading"]
    changed_rows = np.unique(row_indices[is_changed])
    return {
        "step": steps[changed_rows],
        **dict(zip(METRIC_COLUMNS.values(), pivoted[changed_rows].T)),
    }
