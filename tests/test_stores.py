"""Tests for table storage: monthly partitions, upserts, scheduled refresh, validation output and shared storage."""

from dataclasses import replace
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridmarket.analytics.energy import aggregate_energy_by_interval
from gridmarket.plans import refresh, upserts
from gridmarket.quality.validation import validate_table
from gridmarket.sources import folders, keyed, monthly
from gridmarket.sources.catalog import (
    DISPATCH_PRICE,
    DISPATCH_REGIONSUM,
    FORECAST_LOG,
    SchemaError,
    read_table,
)
from gridmarket.sources.market import MarketData
from tests.rough_market import generate_dirty_tables, write_market
from tests.support import assert_same_rows, list_data_files, run_sql

DECEMBER = datetime(2024, 12, 31, 23, 55)
JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)


def create_price_df(spark, rows):
    full_rows = [
        (timestamp, "NSW1", rrp, 0, status, None) for timestamp, rrp, status in rows
    ]
    return spark.createDataFrame(full_rows, DISPATCH_PRICE.schema())


def create_demand_df(spark, rows):
    full_rows = [
        (timestamp, "NSW1", demand, 0, None, last_changed)
        for timestamp, demand, last_changed in rows
    ]
    return spark.createDataFrame(full_rows, DISPATCH_REGIONSUM.schema())


def interrupt(*_):
    raise InterruptedError


def test_save_overwrites_only_partitions_present_in_input(spark, tmp_path):
    initial_df = create_price_df(
        spark, [(DECEMBER, 1.0, "FIRM"), (JANUARY, 2.0, "FIRM"), (None, 3.0, "FIRM")]
    )
    assert monthly.save_table(
        initial_df, str(tmp_path), "DISPATCHPRICE"
    ) == monthly.SaveResult({202412: 1, 202501: 1}, 1)
    december_files = list_data_files(tmp_path / "dispatch_price.parquet" / "ym=202412")
    for _ in range(2):
        monthly.save_table(
            create_price_df(spark, [(JANUARY, 4.0, "FIRM")] * 2),
            str(tmp_path),
            "DISPATCHPRICE",
        )
    stored_rows = monthly.load_table(spark, str(tmp_path), "DISPATCHPRICE").collect()
    assert sorted((row.ym, row.rrp) for row in stored_rows) == [
        (202412, 1.0),
        (202501, 4.0),
        (202501, 4.0),
    ]
    assert december_files == list_data_files(
        tmp_path / "dispatch_price.parquet" / "ym=202412"
    )


def test_scan_prunes_partitions_outside_date_range(spark, tmp_path):
    rows = [
        (DECEMBER, 1.0, "FIRM"),
        (JANUARY, 2.0, "FIRM"),
        (JANUARY, 3.0, None),
        (FEBRUARY, 4.0, "FIRM"),
    ]
    monthly.save_table(create_price_df(spark, rows), str(tmp_path), "DISPATCHPRICE")
    for month in (202412, 202502):
        for path in list_data_files(
            tmp_path / "dispatch_price.parquet" / f"ym={month}"
        ):
            # Corrupt the file so that the scan fails if this partition is not pruned.
            path.write_text("not Parquet")
    scanned_df = monthly.scan_table(
        spark,
        str(tmp_path),
        "DISPATCHPRICE",
        JANUARY,
        FEBRUARY,
        ["rrp"],
        {"price_status": ["FIRM"]},
        closed="left",
    )
    assert [tuple(row) for row in scanned_df.collect()] == [(2.0,)]

    with pytest.raises(SchemaError, match="Unknown table"):
        monthly.scan_table(spark, str(tmp_path), "PRICES", JANUARY, FEBRUARY)
    with pytest.raises(ValueError, match="No column price"):
        monthly.scan_table(
            spark, str(tmp_path), "DISPATCHPRICE", JANUARY, FEBRUARY, ["price"]
        )


@pytest.mark.parametrize("order", list(permutations(["old", "new"])))
def test_demand_upsert_keeps_latest_row_in_any_order_even_if_null(
    spark, tmp_path, order
):
    batches = {
        "old": [(DECEMBER, 5.0, None), (JANUARY, 9.0, JANUARY), (None, 1.0, JANUARY)],
        "new": [(DECEMBER, 4.0, JANUARY), (JANUARY, float("nan"), FEBRUARY)],
    }
    for batch_name in (*order, order[0]):
        upserts.upsert_demand_rows(
            create_demand_df(spark, batches[batch_name]), str(tmp_path), batch_name
        )
    stored_rows = upserts.demand_store(str(tmp_path)).read(spark).collect()
    assert sorted((row.settlementdate, row.totaldemand) for row in stored_rows) == [
        (DECEMBER, 4.0),
        (JANUARY, None),
    ]
    assert [
        row.totaldemand
        for row in spark.read.parquet(str(tmp_path / "refused")).collect()
    ] == [1.0]


@pytest.mark.parametrize("max_broadcast_rows", [1, 2])
def test_merge_rewrites_only_changed_partitions(spark, tmp_path, max_broadcast_rows):
    store = replace(
        upserts.demand_store(str(tmp_path)), max_broadcast_rows=max_broadcast_rows
    )
    store.merge(create_demand_df(spark, [(datetime(2025, 1, 2), 9.0, None)]))
    store.merge(
        create_demand_df(spark, [(DECEMBER, 1.0, JANUARY), (JANUARY, 2.0, JANUARY)])
    )
    december_files = list_data_files(tmp_path / "rows" / "ym=202412")
    all_files = list_data_files(tmp_path / "rows")
    store.merge(
        create_demand_df(spark, [(DECEMBER, 1.0, JANUARY), (JANUARY, 3.0, FEBRUARY)])
    )
    store.merge(create_demand_df(spark, []))
    assert all_files & list_data_files(tmp_path / "rows") == december_files
    assert sorted(row.totaldemand for row in store.read(spark).collect()) == [
        1.0,
        3.0,
        9.0,
    ]


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, tmp_path, monkeypatch
):
    store = upserts.demand_store(str(tmp_path))
    later_timestamp = datetime(2025, 1, 2)
    store.merge(create_demand_df(spark, [(JANUARY, 1.0, None)]))

    def delete_partition_and_fail(*_):
        for path in list_data_files(tmp_path / "rows"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed, "replace_partitions", delete_partition_and_fail)
        store.merge(create_demand_df(spark, [(later_timestamp, 2.0, None)]))
    store.merge(create_demand_df(spark, [(later_timestamp, 2.0, None)]))
    assert sorted(row.totaldemand for row in store.read(spark).collect()) == [1.0, 2.0]


def test_forecast_upsert_keeps_latest_valid_forecasts(spark, rough, tmp_path):
    forecast_log_df = rough.table(FORECAST_LOG)
    for batch_id in (2, 0, 1, 2):
        upserts.upsert_forecasts(
            forecast_log_df.filter(F.col("run_id") % 3 == batch_id),
            str(tmp_path),
            f"part-{batch_id}",
        )
    expected_sql = """
        SELECT settlementdate, regionid, metric, model_name, unnest(max(struct_pack(issued_at, run_id, predicted)))
        FROM usable_forecasts GROUP BY 1, 2, 3, 4
    """
    assert_same_rows(
        upserts.forecast_store(str(tmp_path)).read(spark),
        run_sql(expected_sql, rough.data_dir),
    )
    with pytest.raises(ValueError, match="name"):
        upserts.upsert_forecasts(forecast_log_df, str(tmp_path), "../rows")


def test_refresh_rebuilds_only_changed_days_and_recovers_from_interruption(
    spark, rough, tmp_path, monkeypatch
):
    # In the first run, the demand feed lags half a day behind the price feed.
    tables = generate_dirty_tables()
    tables["dispatch_regionsum"] = [
        row for row in tables["dispatch_regionsum"] if (row[-1] or DECEMBER) <= DECEMBER
    ]
    lagging_market = MarketData(spark, write_market(tmp_path / "lagging", tables))
    refresh.refresh(lagging_market, str(tmp_path), published_by="2025-01-01 12:00:00")
    initial_files = list_data_files(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_note", interrupt)
        refresh.refresh(rough, str(tmp_path))
    changed_days = refresh.refresh(rough, str(tmp_path))

    stored_df = refresh.read_refreshed(spark, str(tmp_path))
    full_rebuild_sql = "SELECT settlementdate, regionid, rrp, totaldemand, market_day FROM paired_readings"
    expected = run_sql(
        f"{full_rebuild_sql} WHERE rrp + totaldemand IS NOT NULL", rough.data_dir
    )
    assert_same_rows(stored_df.drop("rebuilt"), expected)
    assert date(2024, 12, 31) in changed_days and date(2024, 1, 1) not in changed_days
    assert all(
        row.rebuilt == (row.market_day in changed_days) for row in stored_df.collect()
    )
    unchanged_files = {
        path
        for path in initial_files
        if date.fromisoformat(path.parent.name[-10:]) not in changed_days
    }
    assert unchanged_files and unchanged_files == initial_files & list_data_files(
        tmp_path
    )
    assert refresh.refresh(rough, str(tmp_path)) == []


def test_refresh_detects_late_and_deleted_rows_regardless_of_lastchanged(
    spark, tmp_path
):
    def refresh_and_verify(rows):
        tables = dict.fromkeys(["dispatch_price", "dispatch_regionsum"], rows)
        market = MarketData(spark, write_market(tmp_path / "tables", tables))
        refreshed_days = refresh.refresh(market, str(tmp_path))
        expected = run_sql(
            "SELECT settlementdate, regionid, rrp, totaldemand FROM paired_readings",
            market.data_dir,
        )
        assert_same_rows(
            refresh.read_refreshed(spark, str(tmp_path)).select(expected.column_names),
            expected,
        )
        return [day.day for day in refreshed_days]

    last_changed_values = [FEBRUARY, datetime(2099, 1, 1), None, DECEMBER, FEBRUARY]
    rows = [
        (datetime(2025, 1, day, 12), "NSW1", 1.0, 0, None, last_changed)
        for day, last_changed in enumerate(last_changed_values, 1)
    ]
    assert refresh_and_verify(rows[:1]) == [1]
    assert refresh_and_verify(rows[:2]) == [2]
    assert refresh_and_verify(rows) == [3, 4, 5]
    assert refresh_and_verify([*rows[1:4], (*rows[4][:2], 2.0, *rows[4][3:])]) == [1, 5]


def test_scratch_space_cleans_up_only_its_own_directories(spark):
    def create_scratch_dir():
        scratch_path = folders.new_scratch_path(spark, "work")
        folders.write_table(spark.range(1), scratch_path)
        return Path(scratch_path)

    existing_dir = create_scratch_dir()
    with folders.scratch_space(spark):
        outer_dir = create_scratch_dir()
        with pytest.raises(InterruptedError), folders.scratch_space(spark):
            inner_dir = create_scratch_dir()
            interrupt()
        assert outer_dir.exists() and not inner_dir.exists()
    assert existing_dir.exists() and not outer_dir.exists()


def test_validation_writes_every_row_exactly_once(spark, rough, tmp_path):
    prices_df = rough.table(DISPATCH_PRICE)
    validate_table(prices_df, DISPATCH_PRICE, "rrp", rough.networks(), str(tmp_path))
    clean_df, quarantined_df = (
        read_table(spark, str(tmp_path / subdir), DISPATCH_PRICE)
        for subdir in ("clean", "quarantine")
    )
    assert_same_rows(clean_df.union(quarantined_df), prices_df)
    readings_sql = "SELECT settlementdate, regionid, reading AS rrp FROM readings JOIN network_regions USING (regionid)"
    non_intervention_df = clean_df.filter("intervention = 0").select(
        "settlementdate", "regionid", "rrp"
    )
    assert_same_rows(
        non_intervention_df,
        run_sql(f"{readings_sql} WHERE metric = 'price'", rough.data_dir),
    )


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert folders.new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/work-"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(cluster_session)


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"n_ro')
    assert folders.read_marker(spark, str(tmp_path / "note.json")) is None
