"""Coverage checks for intervals that are missing, unmatched or affected by an intervention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import step_to_timestamp
from gridmarket.functions.columns import all_not_null
from gridmarket.operators.blocks import with_previous_row
from gridmarket.operators.readings import (
    INTERVAL,
    REGION_KEYS,
    union_metrics,
    filter_valid_versions,
)
from gridmarket.operators.runs import find_consecutive_runs
from gridmarket.operators.selection import exclude_intervention
from gridmarket.sources.sizing import materialize_bounded


def unmatched_intervals(price_rows: DataFrame, demand_rows: DataFrame) -> DataFrame:
    """Find intervals that an inner join of the two tables would drop or fan out, using row counts instead of a join."""
    df = exclude_intervention(union_metrics(price_rows, demand_rows)).filter(
        all_not_null(*INTERVAL)
    )
    counts = [
        F.count_if(F.col("metric") == metric).alias(f"n_{metric}")
        for metric in ("price", "demand")
    ]
    n_price = F.col("n_price")
    n_demand = F.col("n_demand")
    issue = (
        F.when(n_demand == 0, "price_only")
        .when(n_price == 0, "demand_only")
        .otherwise("multiplied")
    )
    mismatched = (
        df.groupBy(*INTERVAL).agg(*counts).filter((n_price != 1) | (n_demand != 1))
    )
    return materialize_bounded(
        mismatched.withColumns({"n_joined": n_price * n_demand, "issue": issue}),
        "unmatched",
    )


def find_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the gaps between readings in each series, with the first and last missing timestamp of each gap."""
    first_missing = F.col("previous_step") + 1
    last_missing = F.col("step") - 1
    rows_after_gap = with_previous_row(series, keys, values=[]).filter(
        first_missing <= last_missing
    )
    gaps = rows_after_gap.select(
        *keys,
        step_to_timestamp(first_missing).alias("gap_start"),
        step_to_timestamp(last_missing).alias("gap_end"),
        (last_missing - first_missing + 1).alias("n_missing"),
    )
    return materialize_bounded(gaps, "gaps")


def find_intervention_episodes(price_rows: DataFrame) -> DataFrame:
    """Find contiguous periods of intervention pricing and their mean difference from the non-intervention price.

    ``n_lost`` counts the intervals with no non-intervention price, which the extraction drops entirely.
    """

    def get_latest_price(intervention_flag: int) -> Column:
        return F.max(
            F.when(
                F.col("intervention") == intervention_flag,
                F.struct("lastchanged", "reading"),
            )
        )["reading"]

    intervention_intervals = (
        filter_valid_versions(price_rows, "rrp", flags=(0, 1))
        .groupBy("step", *REGION_KEYS)
        .agg(get_latest_price(1).alias("flagged"), get_latest_price(0).alias("normal"))
        .filter(F.col("flagged").isNotNull())
        .withColumns(
            {
                "difference": F.col("flagged") - F.col("normal"),
                "n_lost": F.isnull("normal").cast("long"),
            }
        )
    )
    return find_consecutive_runs(
        intervention_intervals, REGION_KEYS, {"difference": F.sum, "n_lost": F.sum}
    ).select(
        *REGION_KEYS,
        step_to_timestamp("first").alias("episode_start"),
        step_to_timestamp("last").alias("episode_end"),
        F.col("length").alias("n_intervals"),
        "n_lost",
        F.try_divide("difference", F.col("length") - F.col("n_lost")).alias(
            "mean_difference"
        ),
    )
