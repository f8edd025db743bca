"""Tests for data skew: rows are deduplicated before the shuffle, and joins split hot keys across tasks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridmarket.analytics.requests import build_fetch_plan
from gridmarket.evaluation import accuracy
from gridmarket.functions.clock import STEP, to_step_number, step_to_timestamp
from gridmarket.operators.joins import count_join_rows, join_null_safe, join_on_interval
from gridmarket.operators.ordering import sort_series, with_sort_position
from gridmarket.operators.readings import INTERVAL
from gridmarket.plans import extraction
from gridmarket.reports.reconciliation import reconcile_prices
from gridmarket.session import session_settings
from gridmarket.sources.catalog import (
    DISPATCH_PRICE,
    DISPATCH_REGIONSUM,
    ENERGY_REQUESTS,
    FORECAST_LOG,
    read_table_stream,
)
from gridmarket.sources.folders import materialize
from gridmarket.sources.market import MarketData
from gridmarket.streaming import price_demand
from tests.rough_market import CUTOFF, DAY, HOUR, generate_dirty_tables, write_market
from tests.support import assert_same_rows, physical_plan

HOT_KEY_ROW_COUNT = 30_000

# Scale Spark's size thresholds down to match the test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write the dirty dataset plus many price versions and forecasts for one interval, and one very large report."""
    tables = generate_dirty_tables()
    hot_timestamp = CUTOFF + HOUR
    tables["dispatch_price"] += [
        (hot_timestamp, "FLAT1", n / 7, 0, "FIRM", hot_timestamp + n * HOUR)
        for n in range(HOT_KEY_ROW_COUNT)
    ]
    tables["forecast_log"] += [
        (n, "gru", "price", "FLAT1", hot_timestamp - DAY, hot_timestamp, n / 7)
        for n in range(HOT_KEY_ROW_COUNT)
    ]
    lines = (
        f'D,DISPATCH,PRICE,1,"2025/01/01 00:05:00",NSW1,{n / 7},0'
        for n in range(HOT_KEY_ROW_COUNT)
    )
    tables["report_lines"] += [
        (0, line_no, line) for line_no, line in enumerate(lines, 100)
    ]
    return write_market(tmp_path_factory.mktemp("hot"), tables)


def sorted_merge(market):
    prices_df, demand_df = (
        read(market.spark, market.data_dir)
        for read in (extraction.read_prices, extraction.read_demand)
    )
    return sort_series(
        extraction.merge_price_demand(prices_df, demand_df.drop("intervention"))
    )


def sort_positions(market):
    return with_sort_position(market.price_rows())


def forecast_metrics(market):
    return accuracy.compute_metrics(market.table(FORECAST_LOG), market.readings())


def reconciliation(market):
    return reconcile_prices(market.report_lines(), market.price_rows())


@pytest.mark.parametrize(
    "job", [sorted_merge, sort_positions, forecast_metrics, reconciliation]
)
def test_all_sort_merge_joins_use_skew_optimization(spark, hot_dir, job):
    with session_settings(spark, SMALL_CLUSTER_CONF):
        result_df = job(MarketData(spark, hot_dir))
        result_df.collect()
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("SortMergeJoin(skew=true)")
        == final_plan.count("SortMergeJoin")
        > 0
    )


def test_versions_are_partially_aggregated_before_shuffle(spark, hot_dir):
    market = MarketData(spark, hot_dir)
    for readings_df in (market.readings(), market.paired_readings()):
        _, pre_shuffle_plan = physical_plan(readings_df).split("Exchange")
        assert "partial_max" in pre_shuffle_plan


def test_stream_writes_only_latest_version_of_hot_key(spark, hot_dir, tmp_path):
    streams = (
        read_table_stream(spark, hot_dir, table)
        for table in (DISPATCH_PRICE, DISPATCH_REGIONSUM)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        price_demand.start(*streams, str(tmp_path)).awaitTermination()
    written_rows = (
        spark.read.parquet(str(tmp_path / "rows"))
        .filter("regionid = 'FLAT1'")
        .collect()
    )
    assert [row.rrp for row in written_rows if row.settlementdate == CUTOFF + HOUR] == [
        (HOT_KEY_ROW_COUNT - 1) / 7
    ]


def copies(spark, n_rows, timestamp, value_col):
    key_cols = F.lit(timestamp).cast("timestamp_ntz").alias("settlementdate"), F.lit(
        "NSW1"
    ).alias("regionid")
    return materialize(
        spark.range(n_rows, numPartitions=2).select(
            *key_cols, F.lit(1.0).alias(value_col)
        ),
        "copies",
    )


@pytest.mark.parametrize("time", ["2025-01-02 00:00:00", None])
def test_join_splits_key_skewed_on_both_sides_across_tasks(spark, time):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        input_dfs = (
            copies(spark, 4000, time, value_col) for value_col in ("rrp", "totaldemand")
        )
        rows_per_task = dict(
            join_on_interval(*input_dfs, null_safe=True)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(rows_per_task.values()) == 4000 * 4000
    assert max(rows_per_task.values()) < 4000 * 4000 / 5


@pytest.mark.parametrize("null_safe", [True, False])
def test_salted_join_matches_plain_join(rough, null_safe):
    left_df = rough.price_rows().select("rrp", *INTERVAL)
    right_df = rough.demand_rows().select("totaldemand", *INTERVAL)
    expected_df = (
        join_null_safe(left_df, right_df, INTERVAL)
        if null_safe
        else left_df.join(right_df, list(INTERVAL))
    )
    string_cols = [F.col(name).cast("string") for name in expected_df.columns]
    salted_df = join_on_interval(left_df, right_df, null_safe, pairs_per_tile=3)
    assert salted_df.dtypes == expected_df.dtypes
    assert_same_rows(salted_df.select(string_cols), expected_df.select(string_cols))


def test_high_volume_day_without_hot_key_uses_plain_join(spark):
    keys_df = (
        spark.range(200)
        .select(step_to_timestamp(to_step_number(CUTOFF) + F.col("id")), F.lit("NSW1"))
        .toDF(*INTERVAL)
    )
    joined_df = join_on_interval(
        *(keys_df.withColumn(name, F.lit(1.0)) for name in ("rrp", "totaldemand")),
        pairs_per_tile=3,
    )
    assert joined_df.count() == 200 and "Union" not in physical_plan(joined_df)


def test_export_includes_all_rows_for_key_skewed_on_both_sides(spark, tmp_path):
    input_dfs = (
        copies(spark, 600, "2025-01-02 00:00:00", value_col)
        for value_col in ("rrp", "totaldemand")
    )
    assert extraction.export_price_demand(*input_dfs, str(tmp_path)).n_rows == 600 * 600


def test_join_cardinality_is_computed_without_join(spark):
    count_df = count_join_rows(
        *(
            copies(spark, 10**6, "2025-01-02 00:00:00", value_col)
            for value_col in ("rrp", "totaldemand")
        )
    )
    assert count_df.first().n_rows == 10**12 and "Join" not in physical_plan(count_df)


def test_fetch_plan_for_thousand_year_request_is_complete_and_repartitioned(
    spark, rough
):
    request = (
        1,
        "MAIN",
        "1h",
        "2025-01-01T00:00:00",
        "3025-01-01T00:00:00",
        "network",
        ["NSW1"],
    )
    fetch_plan_df = build_fetch_plan(
        spark.createDataFrame([request], ENERGY_REQUESTS.schema()),
        rough.demand_rows(),
        rough.networks(),
    )
    monthly_rows = fetch_plan_df.collect()
    assert len(monthly_rows) == 12_001
    assert (
        sum(row.n_wanted for row in monthly_rows)
        == (datetime(3025, 1, 1) - datetime(2025, 1, 1)) // STEP
    )
    assert "REPARTITION_BY_NUM" in physical_plan(fetch_plan_df).split("Generate")[1]
