"""Streaming aggregation of the demand feed into hourly energy per network."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmarket.functions.clock import STEPS_PER_HOUR, bucket_start, step_to_timestamp
from gridmarket.operators.readings import filter_valid_versions
from gridmarket.streaming.sink import read_committed_rows, start_append_stream
from gridmarket.streaming.versions import publication_order, track_versions

_SPAN_STEPS = 6 * STEPS_PER_HOUR
_TOTALS_SCHEMA = "energy_mwh double, n_readings long"
_CHANGELOG_SCHEMA = (
    f"network string, interval_start timestamp_ntz, revision long, {_TOTALS_SCHEMA}"
)


def start(
    demand_feed: DataFrame,
    networks: DataFrame,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that emits an updated hourly total whenever one of the hour's readings arrives or is revised.

    Each state key holds six hours of one network's readings. Totals are recomputed from that state, so corrections do
    not accumulate floating-point error.
    """
    network_demand = filter_valid_versions(demand_feed, "totaldemand").join(
        networks, "regionid"
    )
    versions = network_demand.withColumns(
        {
            "span": bucket_start("step", _SPAN_STEPS),
            "source": F.xxhash64("regionid"),
            "published": publication_order(),
        }
    )
    changes = track_versions(
        versions,
        ["span", "network"],
        _aggregate_changed_hours,
        f"step long, {_TOTALS_SCHEMA}",
    )
    return start_append_stream(
        changes.withColumn("interval_start", step_to_timestamp("step")).drop(
            "span", "step"
        ),
        store_dir,
        every,
    )


def read(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the latest totals for each network and hour that has a reading."""
    changes = read_committed_rows(spark, store_dir, _CHANGELOG_SCHEMA)
    latest_totals = [
        F.max_by(name, "revision").alias(name) for name in ("energy_mwh", "n_readings")
    ]
    return changes.groupBy("network", "interval_start").agg(*latest_totals)


def _aggregate_changed_hours(
    standing: np.ndarray, is_changed: np.ndarray
) -> dict[str, np.ndarray]:
    hours, hour_indices = np.unique(
        (standing["step"] - 1) // STEPS_PER_HOUR, return_inverse=True
    )
    changed_indices = np.unique(hour_indices[is_changed])
    return {
        "step": hours[changed_indices] * STEPS_PER_HOUR,
        "energy_mwh": np.bincount(hour_indices, standing["reading"])[changed_indices]
        / STEPS_PER_HOUR,
        "n_readings": np.bincount(hour_indices)[changed_indices],
    }
