"""Streaming sessionization of published price spikes into episodes."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmarket.defaults import SPIKE_PRICE
from gridmarket.functions.clock import MICROSECOND, step_of, step_to_timestamp
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import is_finite, int_div
from gridmarket.operators.readings import INTERVAL, REGION_KEYS
from gridmarket.operators.runs import merge_spans_across_blocks
from gridmarket.operators.selection import exclude_intervention
from gridmarket.streaming.sink import read_committed_rows, start_append_stream
from gridmarket.streaming.versions import get_latest_revision, track_versions

# Spike timestamps may not align with the five-minute grid, so steps in this module are in microseconds.
_MAX_GAP_MICROS = timedelta(minutes=30) // MICROSECOND
_MICROS_PER_DAY = timedelta(days=1) // MICROSECOND
_REGION_DAY_KEYS = ("day", "regionid")
_EPISODE_SCHEMA = "first long, last long, n_intervals long, peak_rrp double"
_CHANGELOG_SCHEMA = f"day long, regionid string, revision long, {_EPISODE_SCHEMA}"


def start(
    price_feed: DataFrame,
    store_dir: str,
    every: str | None = None,
    spike_price: float = SPIKE_PRICE,
) -> StreamingQuery:
    """Start a stream that re-emits a region's episodes for a day, including open ones, whenever a spike changes them.

    Alerts cannot be retracted, so a spike still counts even if its price is later revised downwards.
    """
    is_spike = is_finite("rrp") & (F.col("rrp") > spike_price) & all_not_null(*INTERVAL)
    time_micros = step_of("settlementdate", MICROSECOND)
    spikes = (
        exclude_intervention(price_feed)
        .filter(is_spike)
        .withColumnRenamed("rrp", "reading")
    )
    versions = spikes.withColumns(
        {
            "step": time_micros,
            "day": int_div(time_micros, _MICROS_PER_DAY),
            "source": F.lit(0),
            "published": F.lit(0),
        }
    )
    return start_append_stream(
        track_versions(versions, _REGION_DAY_KEYS, _find_episodes, _EPISODE_SCHEMA),
        store_dir,
        every,
    )


def read(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per episode, merging episodes that span midnight."""
    daily_episodes = get_latest_revision(
        read_committed_rows(spark, store_dir, _CHANGELOG_SCHEMA), _REGION_DAY_KEYS
    )
    episodes = merge_spans_across_blocks(
        daily_episodes,
        REGION_KEYS,
        {"n_intervals": F.sum, "peak_rrp": F.max},
        _MAX_GAP_MICROS,
        _MICROS_PER_DAY,
    )
    return episodes.select(
        *REGION_KEYS,
        step_to_timestamp("first", MICROSECOND).alias("episode_start"),
        step_to_timestamp("last", MICROSECOND).alias("episode_end"),
        "n_intervals",
        "peak_rrp",
    )


def _find_episodes(spikes: np.ndarray, _: np.ndarray) -> dict[str, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(spikes["step"]) > _MAX_GAP_MICROS) + 1
    starts = np.append(0, boundaries)
    ends = np.append(boundaries, len(spikes))
    return {
        "first": spikes["step"][starts],
        "last": spikes["step"][ends - 1],
        "n_intervals": ends - starts,
        "peak_rrp": np.maximum.reduceat(spikes["reading"], starts),
    }
