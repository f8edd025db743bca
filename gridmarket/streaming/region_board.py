"""Streaming view of the latest and previous price for each region."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmarket.functions.clock import step_to_timestamp
from gridmarket.operators.readings import REGION_KEYS, filter_valid_versions
from gridmarket.streaming.sink import read_committed_rows, start_append_stream
from gridmarket.streaming.versions import (
    get_latest_revision,
    publication_order,
    track_versions,
)

_ENTRY_SCHEMA = "age long, step long, reading double"
_CHANGELOG_SCHEMA = f"regionid string, revision long, {_ENTRY_SCHEMA}"


def start(
    price_feed: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that emits a region's two latest prices whenever they change. State per region is bounded."""
    versions = filter_valid_versions(price_feed, "rrp").withColumns(
        {"source": F.lit(0), "published": publication_order()}
    )
    return start_append_stream(
        track_versions(
            versions, REGION_KEYS, _build_board_entries, _ENTRY_SCHEMA, keep_newest=2
        ),
        store_dir,
        every,
    )


def read(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the latest and previous price, with their timestamps, for each region that has a price."""
    entries = get_latest_revision(
        read_committed_rows(spark, store_dir, _CHANGELOG_SCHEMA), REGION_KEYS
    )
    agg_exprs = [
        F.max(F.when(F.col("age") == age, value)).alias(f"{prefix}_{name}")
        for age, prefix in enumerate(("latest", "previous"))
        for name, value in (
            ("time", step_to_timestamp("step")),
            ("rrp", F.col("reading")),
        )
    ]
    return entries.groupBy(*REGION_KEYS).agg(*agg_exprs)


def _build_board_entries(standing: np.ndarray, _: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "age": np.arange(len(standing))[::-1],
        "step": standing["step"],
        "reading": standing["reading"],
    }
