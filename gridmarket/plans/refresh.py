"""Scheduled incremental refresh of the price and demand table, rebuilding only the daily partitions that changed."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.clock import TimestampLike, timestamp_literal, market_day
from gridmarket.operators.readings import (
    paired_readings,
    union_metrics,
    filter_complete_pairs,
)
from gridmarket.operators.selection import exclude_intervention
from gridmarket.sources.folders import (
    exists,
    materialize,
    read_marker,
    replace_partitions,
    scratch_space,
    write_note,
    write_table,
)
from gridmarket.sources.market import MarketData

logger = logging.getLogger(__name__)

_SCHEMA = "settlementdate timestamp_ntz, regionid string, rrp double, totaldemand double, rebuilt boolean, market_day date"


def refresh(
    market: MarketData, store_dir: str, published_by: TimestampLike | None = None
) -> list[date]:
    """Refresh the table under ``store_dir``, optionally as of ``published_by``, and return the days written.

    Each run saves a fingerprint of every day's non-intervention rows. The first run is a full load; later runs rebuild
    the days whose fingerprint changed and flag them as ``rebuilt``. This detects inserts, updates and deletes regardless
    of ``lastchanged``. A day stays marked as changed until its rebuild completes, so an interrupted run is safe to retry.
    """
    spark = market.spark
    marker_path = f"{store_dir}/day_fingerprints.json"
    table_dir = f"{store_dir}/rows"
    previous = read_marker(spark, marker_path)
    current = _compute_daily_fingerprints(_read_published_feeds(market, published_by))
    changed_days = {day for day, _ in current.items() ^ (previous or {}).items()}
    days = sorted(map(date.fromisoformat, changed_days))
    if previous is None:
        replace_partitions(
            _merge_feeds(_read_published_feeds(market, published_by), rebuilt=False),
            table_dir,
            "market_day",
        )
    elif days:
        write_note(
            spark, marker_path, previous | dict.fromkeys(changed_days, "unfinished")
        )
        _rebuild_partitions(market, days, published_by, table_dir)
    else:
        return []
    write_note(spark, marker_path, current)
    logger.info("Wrote %d days to %s", len(days), store_dir)
    return days


def read_refreshed(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the price and demand table maintained by ``refresh``."""
    stored = spark.read.schema(_SCHEMA).parquet(f"{store_dir}/rows")
    return stored.select(
        "settlementdate", "regionid", "rrp", "totaldemand", "market_day", "rebuilt"
    )


def _read_published_feeds(
    market: MarketData, published_by: TimestampLike | None
) -> list[DataFrame]:
    feeds = [market.price_rows(), market.demand_rows()]
    if published_by is None:
        return feeds
    return [
        df.filter(
            F.isnull("lastchanged")
            | (F.col("lastchanged") <= timestamp_literal(published_by))
        )
        for df in feeds
    ]


def _compute_daily_fingerprints(feeds: Sequence[DataFrame]) -> dict[str, str]:
    """Fingerprint each day by its row count and the sums of the high and low 32 bits of its row hashes.

    Only these aggregates are shuffled.
    """
    df = exclude_intervention(union_metrics(*feeds)).filter(
        F.col("settlementdate").isNotNull()
    )
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    hash_sums = F.sum(F.shiftright(row_hash, 32)), F.sum(
        F.shiftright(F.shiftleft(row_hash, 32), 32)
    )
    fingerprints = df.groupBy(market_day("settlementdate")).agg(
        F.concat_ws(":", F.count("*"), *hash_sums)
    )
    return {day.isoformat(): fingerprint for day, fingerprint in fingerprints.collect()}


def _merge_feeds(feeds: Sequence[DataFrame], rebuilt: bool) -> DataFrame:
    merged = filter_complete_pairs(paired_readings(*feeds)).drop("step")
    return merged.withColumns(
        {"rebuilt": F.lit(rebuilt), "market_day": market_day("settlementdate")}
    )


def _rebuild_partitions(
    market: MarketData,
    days: Sequence[date],
    published_by: TimestampLike | None,
    table_dir: str,
) -> None:
    pruned_market = market.around(
        *(
            datetime.combine(day, time.min)
            for day in (days[0], days[-1] + timedelta(days=1))
        )
    )
    feeds = [
        df.filter(market_day("settlementdate").isin(*days))
        for df in _read_published_feeds(pruned_market, published_by)
    ]
    with scratch_space(market.spark):
        rebuilt_df = materialize(_merge_feeds(feeds, rebuilt=True), "rebuilt-days")
        replace_partitions(rebuilt_df, table_dir, "market_day")
        for day in set(days) - {
            row.market_day
            for row in rebuilt_df.select("market_day").distinct().collect()
        }:
            if exists(
                market.spark, stale_partition_path := f"{table_dir}/market_day={day}"
            ):
                write_table(
                    rebuilt_df.drop("market_day").limit(0), stale_partition_path
                )
