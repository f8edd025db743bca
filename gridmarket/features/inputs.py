"""Model input features: lags, network peer statistics and point-in-time values as of forecast issue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY, STEPS_PER_HOUR
from gridmarket.functions.columns import all_not_null
from gridmarket.operators.blocks import (
    forward_fill_blocks,
    block_window,
    drop_block_overlap,
)
from gridmarket.operators.joins import as_of_join_max
from gridmarket.operators.readings import (
    METRIC_COLUMNS,
    SERIES_KEYS,
    union_metrics,
    filter_valid_versions,
    filter_complete_pairs,
)


def build_lag_features(
    series_df: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int] = (1, STEPS_PER_HOUR, STEPS_PER_DAY),
    window_size: int = STEPS_PER_HOUR,
) -> DataFrame:
    """Build lag, rolling and calendar (hour and weekday) features on the forward-filled grid.

    The rolling mean and standard deviation cover the previous ``window_size`` steps. To avoid leakage, no feature uses
    the current reading or a later one.
    """
    ordered_window = block_window(keys)
    rolling_window = ordered_window.rowsBetween(-window_size, -1)
    features = {
        **{f"lag_{lag}": F.lag("reading", lag).over(ordered_window) for lag in lags},
        f"mean_{window_size}": F.avg("reading").over(rolling_window),
        f"std_{window_size}": F.stddev_samp("reading").over(rolling_window),
        "hour_of_day": F.hour("settlementdate"),
        "iso_weekday": F.weekday("settlementdate") + 1,
    }
    filled_df = forward_fill_blocks(
        series_df, keys, ["reading"], before=max([*lags, window_size])
    )
    features_df = drop_block_overlap(filled_df.withColumns(features))
    return features_df.select(
        *keys, "settlementdate", "reading", "is_filled", *features
    )


def build_peer_features(paired_df: DataFrame, networks_df: DataFrame) -> DataFrame:
    """For each regional reading, aggregate price and demand over the other regions in the same network and interval."""
    network_window = Window.partitionBy("settlementdate", "network")
    # Aggregate the preceding rows in both sort orders to exclude the current row. Subtracting it from a total would be
    # numerically unstable for extreme readings.
    peer_windows = [
        network_window.orderBy(direction("rrp"), direction("regionid")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for direction in (F.asc, F.desc)
    ]
    n_peers = sum(F.count("*").over(window) for window in peer_windows)
    price_sum = sum(F.zeroifnull(F.sum("rrp").over(window)) for window in peer_windows)
    demand_sum = sum(
        F.zeroifnull(F.sum("totaldemand").over(window)) for window in peer_windows
    )
    return (
        filter_complete_pairs(paired_df)
        .join(networks_df, "regionid")
        .select(
            "regionid",
            "settlementdate",
            "network",
            "rrp",
            "totaldemand",
            n_peers.alias("n_peers"),
            F.try_divide(price_sum, n_peers).alias("peer_mean_rrp"),
            F.greatest(*(F.max("rrp").over(window) for window in peer_windows)).alias(
                "peer_max_rrp"
            ),
            F.when(n_peers > 0, demand_sum).alias("peer_demand"),
            F.rank().over(network_window.orderBy(F.desc("rrp"))).alias("price_rank"),
        )
    )


def get_values_as_of_issue(
    forecast_log_df: DataFrame, price_df: DataFrame, demand_df: DataFrame
) -> DataFrame:
    """Return the latest value available for each series and issue time, so later revisions cannot leak into backtests.

    A version is available once its interval has ended and it has been published.
    """
    issues_df = forecast_log_df.filter(
        F.col("metric").isin(*METRIC_COLUMNS) & all_not_null("regionid", "issued_at")
    )
    versions_df = filter_valid_versions(
        union_metrics(price_df, demand_df), "reading"
    ).filter(all_not_null("lastchanged"))
    facts_df = versions_df.groupBy(
        F.greatest("settlementdate", "lastchanged").alias("issued_at"), *SERIES_KEYS
    ).agg(F.max(F.struct("settlementdate", "lastchanged", "reading")).alias("fact"))
    return as_of_join_max(issues_df, facts_df, SERIES_KEYS, "issued_at").select(
        *SERIES_KEYS,
        "issued_at",
        F.col("fact.settlementdate").alias("known_time"),
        F.col("fact.lastchanged").alias("known_since"),
        F.col("fact.reading").alias("known_value"),
    )
