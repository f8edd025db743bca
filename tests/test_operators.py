"""Test the block-wise operators against brute-force results, using tiny blocks so most rows are near a boundary."""

import statistics
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmarket.features.grid import regularize
from gridmarket.operators import blocks, joins, ranks, runs, selection, sliding
from gridmarket.operators.readings import to_series
from gridmarket.session import session_settings
from tests.support import physical_plan

PROPERTY_TEST_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
values = st.sampled_from([-1e6, -2.5, -1e-9, 0.0, 1.0, 1.001, 1.002, 7.0])
series_strategy = st.dictionaries(
    st.integers(1000, 1060), values, min_size=1, max_size=45
)
series_list_strategy = st.lists(series_strategy, min_size=4, max_size=8)


def create_series_df(spark, all_series):
    rows = [
        (key, step, value)
        for key, series in enumerate(all_series)
        for step, value in series.items()
    ]
    return spark.createDataFrame(rows, "key int, step long, reading double")


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


@PROPERTY_TEST_SETTINGS
@given(all_series=series_list_strategy, block_steps=st.integers(1, 9))
def test_lags_and_previous_rows_cross_block_boundaries(spark, all_series, block_steps):
    df = create_series_df(spark, all_series)
    points = [
        (key, series, step)
        for key, series in enumerate(all_series)
        for step in sorted(series)
    ]

    lagged_df = blocks.with_lags(df, ["key"], [1, 11], block_steps)
    assert collect_sorted_tuples(lagged_df, "key", "step", "lag_1", "lag_11") == [
        (key, step, series.get(step - 1), series.get(step - 11))
        for key, series, step in points
    ]
    with_previous_df = blocks.with_previous_row(df, ["key"], block_steps=block_steps)
    assert collect_sorted_tuples(
        with_previous_df, "key", "step", "previous_reading"
    ) == [
        (
            key,
            step,
            series.get(max((other for other in series if other < step), default=None)),
        )
        for key, series, step in points
    ]


@PROPERTY_TEST_SETTINGS
@given(
    all_series=series_list_strategy,
    block_steps=st.integers(1, 9),
    margin=st.integers(0, 12),
)
def test_forward_fill_includes_full_overlap_in_every_block(
    spark, all_series, block_steps, margin
):
    expected = []
    for key, series in enumerate(all_series):
        steps = range(min(series), max(series) + 1)
        grid = {
            step: series[max(other for other in series if other <= step)]
            for step in steps
        }
        expected += [
            (key, step, grid[step], step not in series, grid.get(step - margin))
            for step in steps
        ]

    filled_df = blocks.forward_fill_blocks(
        create_series_df(spark, all_series), ["key"], ["reading"], margin, block_steps
    )
    lagged_df = blocks.drop_block_overlap(
        filled_df.withColumn(
            "lag", F.lag("reading", margin).over(blocks.block_window(["key"]))
        )
    )
    assert (
        collect_sorted_tuples(lagged_df, "key", "step", "reading", "is_filled", "lag")
        == expected
    )


@PROPERTY_TEST_SETTINGS
@given(
    all_series=series_list_strategy, behind=st.integers(0, 9), ahead=st.integers(0, 9)
)
def test_sliding_statistics_match_brute_force(spark, all_series, behind, ahead):
    df = create_series_df(spark, all_series)
    result = sliding.with_sliding_statistics(
        df, ["key"], "w", behind + 1 + ahead, ahead
    ).collect()
    assert len(result) == sum(map(len, all_series))
    for row in result:
        window = [
            value
            for step, value in all_series[row.key].items()
            if -behind <= step - row.step <= ahead
        ]
        assert (row.w_n, row.w_min, row.w_max) == (
            len(window),
            min(window),
            max(window),
        )
        assert row.w_mean == pytest.approx(
            statistics.fmean(window), rel=1e-9, abs=1e-12
        )
        assert row.w_std == (
            pytest.approx(statistics.stdev(window), rel=1e-9, abs=1e-12)
            if row.w_n > 1
            else None
        )


def test_extreme_outlier_does_not_affect_later_windows(spark):
    df = create_series_df(
        spark, [{1000: 1e150, **dict.fromkeys(range(1001, 1020), 0.1)}]
    )
    later_rows = (
        sliding.with_sliding_statistics(df, ["key"], "w", 7)
        .filter("step >= 1007")
        .collect()
    )
    assert all(
        row.w_std == 0 and row.w_mean == pytest.approx(0.1) for row in later_rows
    )


@PROPERTY_TEST_SETTINGS
@given(
    all_series=series_list_strategy,
    block_steps=st.integers(1, 9),
    min_length=st.integers(1, 3),
)
def test_consecutive_runs_are_merged_across_blocks(
    spark, all_series, block_steps, min_length
):
    all_series = [*all_series, dict.fromkeys(range(1000, 1040), 1.0)]
    expected = []
    for key, series in enumerate(all_series):
        for _, group in groupby(
            enumerate(sorted(series)), lambda pair: pair[1] - pair[0]
        ):
            steps = [step for _, step in group]
            if len(steps) >= min_length:
                expected.append(
                    (
                        key,
                        steps[0],
                        steps[-1],
                        len(steps),
                        max(series[step] for step in steps),
                    )
                )

    runs_df = runs.find_consecutive_runs(
        create_series_df(spark, all_series),
        ["key"],
        {"reading": F.max},
        min_length,
        block_steps,
    )
    assert (
        collect_sorted_tuples(runs_df, "key", "first", "last", "length", "reading")
        == expected
    )


@PROPERTY_TEST_SETTINGS
@given(all_series=series_list_strategy, percent=st.integers(1, 100))
def test_quantiles_are_exact(spark, all_series, percent):
    groups = [sorted(series.values()) for series in all_series]
    expected = [
        (key, group[-(-percent * len(group) // 100) - 1], statistics.median(group))
        for key, group in enumerate(groups)
    ]
    ranked_df = ranks.rank_values(
        create_series_df(spark, all_series), ["key"], "reading"
    )
    quantiles_df = ranked_df.groupBy("key").agg(
        ranks.percentile("reading", percent), ranks.median("reading")
    )
    assert collect_sorted_tuples(quantiles_df, "*") == expected


@PROPERTY_TEST_SETTINGS
@given(
    all_series=series_list_strategy,
    asked=st.lists(st.tuples(st.integers(0, 8), st.integers(995, 1065)), min_size=20),
)
def test_as_of_join_is_point_in_time_correct(spark, all_series, asked):
    def to_timestamp(step):
        return datetime(2024, 1, 1) + step * timedelta(hours=6)

    facts = [
        (key, to_timestamp(step), value)
        for key, series in enumerate(all_series)
        for step, value in series.items()
    ]
    probes = [(key, to_timestamp(step)) for key, step in asked]
    expected = [
        (
            key,
            as_of,
            max(
                (
                    value
                    for fact_key, fact_ts, value in facts
                    if fact_key == key and fact_ts <= as_of
                ),
                default=None,
            ),
        )
        for key, as_of in sorted(set(probes))
    ]
    schema = "key int, time timestamp_ntz"
    input_dfs = spark.createDataFrame(probes, schema), spark.createDataFrame(
        facts, f"{schema}, fact double"
    )
    assert (
        collect_sorted_tuples(joins.as_of_join_max(*input_dfs, ["key"], "time"), "*")
        == expected
    )


@pytest.mark.parametrize(
    ("max_broadcast_rows", "strategy", "n_tasks"),
    [(2, "BroadcastHash", 1), (1, "SortMerge", 3)],
)
def test_join_spreads_skewed_key_when_table_is_too_large_to_broadcast(
    spark, max_broadcast_rows, strategy, n_tasks
):
    steps_df = spark.range(3000, numPartitions=1).toDF("step")
    skewed_df = steps_df.withColumn("key", F.when(F.col("step") < 2990, "hot"))
    models_df = spark.createDataFrame(
        [("hot", 2.0), ("idle", 3.0)], "key string, slope double"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_per_series(
            skewed_df, models_df, ["key"], "left", max_broadcast_rows=max_broadcast_rows
        )
        joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert f"{strategy}Join" in physical_plan(joined_df)
    assert sorted((row.step, row.slope) for row in joined_rows) == list(
        enumerate([2.0] * 2990 + [None] * 10)
    )
    assert len({row.task for row in joined_rows if row.key == "hot"}) == n_tasks


@pytest.mark.parametrize(
    ("closed", "minutes"),
    [("right", [5, 10]), ("left", [0, 5]), ("both", [0, 5, 10]), ("neither", [5])],
)
def test_filter_time_range_respects_closed_bounds(spark, closed, minutes):
    raw_rows = [
        ("2025/01/01 00:00:00",),
        ("2025-01-01T00:05:00",),
        ("2025-01-01 00:10:00",),
        ("",),
        (None,),
    ]
    df = selection.with_typed_time(
        spark.createDataFrame(raw_rows, "settlementdate string")
    )
    filtered_df = selection.filter_time_range(
        df, "2025/01/01 00:00:00", "2025-01-01T00:10:00", closed=closed
    )
    assert sorted(row.settlementdate.minute for row in filtered_df.collect()) == minutes


def test_to_series_accepts_only_unique_on_grid_timestamps(spark):
    def build_series(*minutes):
        rows = [
            ("NSW1", datetime(2025, 1, 1, 0, minute), float(minute))
            for minute in minutes
        ]
        return to_series(
            spark.createDataFrame(
                rows, "regionid string, settlementdate timestamp_ntz, rrp double"
            )
        )

    filled_df = regularize(build_series(5, 15), ["regionid"], ["rrp"])
    assert collect_sorted_tuples(filled_df, "rrp", "is_filled") == [
        (5.0, False),
        (5.0, True),
        (15.0, False),
    ]
    for minutes in ([5, 5], [7]):
        with pytest.raises(PySparkException, match="Repeated or off-grid"):
            build_series(*minutes).collect()


def test_selection_rejects_invalid_arguments(spark):
    df = spark.createDataFrame([], "settlementdate timestamp_ntz, regionid string")
    for operator in (selection.select_columns, selection.drop_columns):
        with pytest.raises(ValueError, match="No column region "):
            operator(df, ["region"])
    with pytest.raises(TypeError):
        selection.filter_values(df, {"regionid": "NSW1"})
    with pytest.raises(ValueError, match="ends before it starts"):
        selection.filter_time_range(df, "2025/01/02 00:00:00", "2025/01/01 00:00:00")
