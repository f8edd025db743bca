"""Publication delay metrics and revision histories."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.clock import (
    MICROSECOND,
    market_day,
    microseconds_between,
    step_of,
    step_to_timestamp,
)
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import is_finite, has_multiple_values, int_div
from gridmarket.operators import ranks
from gridmarket.operators.blocks import with_previous_row
from gridmarket.operators.readings import (
    INTERVAL,
    deduplicate_by_precedence,
    union_metrics,
)
from gridmarket.operators.selection import exclude_intervention
from gridmarket.sources.catalog import DISPATCH_PRICE, DISPATCH_REGIONSUM
from gridmarket.sources.folders import materialize


def compute_publication_delay(
    price_rows: DataFrame, demand_rows: DataFrame, late_seconds: float = 300.0
) -> DataFrame:
    """Compute first-publication delay statistics and the maximum revision delay per table and market day."""
    non_intervention = exclude_intervention(union_metrics(price_rows, demand_rows))
    published = non_intervention.filter(all_not_null(*INTERVAL, "lastchanged"))
    delay_seconds = microseconds_between("settlementdate", "lastchanged") / 1e6
    table_name = F.when(F.col("metric") == "price", DISPATCH_PRICE.name).otherwise(
        DISPATCH_REGIONSUM.name
    )
    delay_counts = (
        published.groupBy(*INTERVAL, "metric")
        .agg(
            F.min(delay_seconds).alias("delay"),
            F.max(delay_seconds).alias("last_change"),
        )
        .groupBy(
            table_name.alias("table_name"),
            market_day("settlementdate").alias("market_day"),
            "delay",
        )
        .agg(F.count("*").alias("n"), F.max("last_change").alias("last_change"))
    )
    group_keys = ["table_name", "market_day"]
    ranked = ranks.rank_counts(
        materialize(delay_counts, "delay-counts"), group_keys, "delay"
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("n").alias("n_intervals"),
        ranks.weighted_count_if(F.col("delay") > late_seconds).alias("n_late"),
        ranks.percentile("delay", 50).alias("p50_seconds"),
        ranks.percentile("delay", 99).alias("p99_seconds"),
        F.max("last_change").alias("max_change_seconds"),
    )


def build_price_revision_history(price_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each revised interval's price, with the validity period of each version.

    Revisions are rare, so the input is first filtered to revised intervals. Their publications are then ordered within
    hourly buckets, which also handles skew from a feed that republishes one interval indefinitely.
    """
    valid_prices = exclude_intervention(price_rows).filter(
        all_not_null(*INTERVAL, "lastchanged") & is_finite("rrp")
    )
    revised_intervals = (
        valid_prices.groupBy(*INTERVAL)
        .agg(has_multiple_values("rrp").alias("is_revised"))
        .filter("is_revised")
    )
    candidates = (
        valid_prices.join(
            materialize(revised_intervals, "revised-intervals"), list(INTERVAL), "semi"
        )
        .groupBy(*INTERVAL, step_of("lastchanged", MICROSECOND).alias("step"))
        .agg(F.max("rrp").alias("rrp"))
    )

    micros_per_hour = timedelta(hours=1) // MICROSECOND
    changes = with_previous_row(candidates, INTERVAL, ["rrp"], micros_per_hour).filter(
        "rrp is distinct from previous_rrp"
    )
    bucketed_changes = changes.select(
        *INTERVAL,
        "step",
        "rrp",
        int_div("step", micros_per_hour).alias("hour"),
        F.lit(1).alias("n")
    )
    versions = ranks.with_cumulative_counts(
        bucketed_changes, INTERVAL, ["hour", "step"]
    ).filter("n_total > 1")

    # Each change marks both the start of a new version and the end of the previous one.
    version_no = F.col("n_before").cast("int") + 1
    boundaries = versions.withColumn(
        "version_no", F.explode(F.array(version_no, version_no - 1))
    ).filter("version_no > 0")
    return boundaries.groupBy("regionid", "settlementdate", "version_no").agg(
        F.min_by("rrp", "step").alias("rrp"),
        step_to_timestamp(F.min("step"), MICROSECOND).alias("known_from"),
        F.when(
            has_multiple_values("step"), step_to_timestamp(F.max("step"), MICROSECOND)
        ).alias("known_until"),
    )


def build_recovery_split_periods(shares: DataFrame) -> DataFrame:
    """Build the validity periods of each customer share, using the highest version for each effective date."""
    keys = ["service", "paymenttype"]
    portion = F.col("customer_portion")
    valid_shares = shares.filter(
        all_not_null(*keys, "effectivedate") & is_finite(portion)
    )
    latest = deduplicate_by_precedence(
        valid_shares,
        [*keys, "effectivedate"],
        ["versionno", "lastchanged", "customer_portion"],
    )
    # The shares are a small reference table, and each window partition has only one row per effective date.
    window = Window.partitionBy(*keys).orderBy("effectivedate")
    changes = latest.withColumn("before", F.lag(portion).over(window)).filter(
        ~portion.eqNullSafe(F.col("before"))
    )
    valid_to = F.lead("effectivedate").over(window)
    return changes.select(
        *keys,
        F.col("effectivedate").alias("valid_from"),
        valid_to.alias("valid_to"),
        portion
    )
