"""Price statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.defaults import SPIKE_PRICE
from gridmarket.functions.clock import (
    STEPS_PER_DAY,
    STEPS_PER_WEEK,
    market_day,
    market_month,
    format_year_month,
)
from gridmarket.functions.numeric import correlation, int_div
from gridmarket.operators import ranks
from gridmarket.operators.joins import pair_group_members, join_per_series
from gridmarket.operators.readings import REGION_KEYS, filter_complete_pairs
from gridmarket.operators.sliding import with_sliding_statistics
from gridmarket.sources.folders import materialize


def compute_daily_summary(
    paired_readings: DataFrame, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Compute OHLC, mean and demand-weighted prices, and negative and spike counts, per region and market day."""
    price = F.col("rrp")
    weight = F.when(F.col("totaldemand") > 0, F.col("totaldemand"))
    grouped = paired_readings.filter(price.isNotNull()).groupBy(
        *REGION_KEYS, market_day("settlementdate").alias("market_day")
    )
    return grouped.agg(
        F.min_by(price, "settlementdate").alias("open_rrp"),
        F.max(price).alias("high_rrp"),
        F.min(price).alias("low_rrp"),
        F.max_by(price, "settlementdate").alias("close_rrp"),
        F.avg(price).alias("mean_rrp"),
        (F.sum(price * weight) / F.sum(weight)).alias("weighted_rrp"),
        F.count("*").alias("n_intervals"),
        F.count_if(price < 0).alias("n_negative"),
        F.count_if(price > spike_price).alias("n_spikes"),
    )


def compute_duration_curve(prices: DataFrame) -> DataFrame:
    """Compute, per region, the exact price reached or exceeded for each integer percentage of the time."""
    n_total = F.col("n_total")
    n_at_or_above = n_total - F.col("n_before")
    # Each distinct price spans a range of descending ranks and covers the percentages whose rank falls in that range.
    first_pct = int_div((n_at_or_above - F.col("n")) * 100, n_total) + 1
    last_pct = int_div(n_at_or_above * 100, n_total)
    percentile_prices = ranks.rank_values(prices, REGION_KEYS, "reading").filter(
        first_pct <= last_pct
    )
    return percentile_prices.select(
        *REGION_KEYS,
        F.explode(F.sequence(first_pct.cast("int"), last_pct.cast("int"))).alias("pct"),
        F.col("reading").alias("rrp"),
        n_at_or_above.alias("n_at_or_above"),
    )


def compute_rolling_volatility(prices: DataFrame) -> DataFrame:
    """Compute the trailing one-day standard deviation and maximum, and the trailing one-week mean, at each reading."""
    with_day_stats = with_sliding_statistics(prices, REGION_KEYS, "day", STEPS_PER_DAY)
    return with_sliding_statistics(
        with_day_stats, REGION_KEYS, "week", STEPS_PER_WEEK
    ).select(
        *REGION_KEYS,
        "settlementdate",
        F.col("day_n").alias("n_day"),
        "day_std",
        "day_max",
        F.col("week_n").alias("n_week"),
        "week_mean",
    )


def compute_regional_spread(prices: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute the monthly price spread and correlation for each pair of regions in the same network."""
    region_pairs = pair_group_members(
        prices.join(networks, "regionid"),
        ["settlementdate", "network"],
        "regionid",
        "reading",
    )
    spread = F.col("a.reading") - F.col("b.reading")
    return region_pairs.groupBy(
        F.col("a.regionid").alias("region_a"),
        F.col("b.regionid").alias("region_b"),
        market_month("settlementdate").alias("market_month"),
        "network",
    ).agg(
        F.count("*").alias("n_intervals"),
        F.avg(spread).alias("mean_spread"),
        F.max(F.abs(spread)).alias("max_abs_spread"),
        correlation("a.reading", "b.reading").alias("correlation"),
    )


def summarize_by_demand_decile(
    paired_readings: DataFrame, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Summarize prices and spikes by region and exact demand decile. Tied demand values fall in the same decile."""
    intervals = materialize(
        filter_complete_pairs(paired_readings).drop("settlementdate"), "paired-readings"
    )
    decile = (
        (int_div(10 * F.col("n_before"), F.col("n_total")) + 1)
        .cast("int")
        .alias("decile")
    )
    bounds = (
        ranks.rank_values(intervals, REGION_KEYS, "totaldemand")
        .groupBy(*REGION_KEYS, decile)
        .agg(
            F.min("totaldemand").alias("min_demand"),
            F.max("totaldemand").alias("max_demand"),
        )
        .transform(materialize, "decile-bounds")
    )
    binned = join_per_series(intervals, bounds, REGION_KEYS).filter(
        "totaldemand between min_demand and max_demand"
    )
    return (
        ranks.rank_values(binned, bounds.columns, "rrp")
        .groupBy(*REGION_KEYS, "decile")
        .agg(
            F.sum("n").alias("n_intervals"),
            F.min("min_demand").alias("min_demand"),
            F.max("max_demand").alias("max_demand"),
            ranks.mean("rrp").alias("mean_rrp"),
            ranks.median("rrp").alias("median_rrp"),
            ranks.weighted_count_if(F.col("rrp") > spike_price).alias("n_spikes"),
        )
    )


def compute_approx_quantiles(
    prices: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate price quantiles across all regions, per month and overall (``ALL``).

    The relative rank error is about ``1 / accuracy``. Each task builds a mergeable sketch of its own rows, so
    individual prices are not shuffled.
    """
    period = F.explode(F.array(market_month("settlementdate"), F.lit(None))).alias(
        "month"
    )
    quantile_arrays = (
        prices.select("reading", period)
        .groupBy("month")
        .agg(
            F.count("*").alias("n_readings"),
            F.percentile_approx(
                "reading", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("rrp"),
        )
    )
    exploded = quantile_arrays.withColumn("pct", F.lit(list(percentiles))).select(
        F.coalesce(format_year_month("month"), F.lit("ALL")).alias("period_name"),
        "n_readings",
        F.inline(F.arrays_zip("pct", "rrp")),
    )
    return exploded.select("period_name", "pct", "n_readings", "rrp")
