"""Tests for the price and demand extraction, its backfill, and their CSV output."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from gridmarket.operators.ordering import sort_series, with_source_row_index
from gridmarket.plans import backfill, extraction
from gridmarket.session import session_settings
from gridmarket.sources.catalog import DISPATCH_PRICE, SchemaError, read_table_stream
from gridmarket.sources.landing import landing_name
from gridmarket.statements import build_statement
from tests.rough_market import REPORTS, write_market, write_reports
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    list_data_files,
    physical_plan,
    run_statement,
    supplied,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Each entry is (minute, region, price rows, demand rows), where a row is (value, intervention).
EDGE_CASE_ROWS = [
    (20, "NSW1", [(17500.0, 0)], [(7100.0, 0)]),
    (0, "NSW1", [(50.0, 0)], [(7000.0, 0)]),
    (25, "NSW1", [(51.0, 0)], [(7001.0, 0)]),
    (5, "VIC1", [(0.0, 0)], [(math.nan, 0)]),
    (5, "SA1", [(-35.5, 0), (300.0, 1)], [(1200.0, 0), (1250.0, 1)]),
    (5, "sa1", [(10.0, 0)], [(10.0, 0)]),
    (5, None, [(10.0, 0)], [(10.0, 0)]),
    (10, "NSW1", [(60.0, 0)], []),
    (10, "QLD1", [], [(6000.0, 0)]),
    (10, "SA1", [(70.0, 1)], [(1210.0, 0)]),
    (10, "TAS1", [(80.0, None)], [(1000.0, 0)]),
    (15, "QLD1", [(40.0, 0), (40.0, 0)], [(6100.0, 0), (6100.0, 0)]),
    (15, "TAS1", [(None, 0)], [(1010.0, 0)]),
]


@pytest.fixture
def edge_dir(tmp_path):
    tables = {"dispatch_price": [], "dispatch_regionsum": []}
    for minute, region, *versions_by_table in EDGE_CASE_ROWS:
        for rows, versions in zip(tables.values(), versions_by_table):
            rows += [
                (datetime(2025, 1, 1, 0, minute), region, *version, None, None)
                for version in versions
            ]
    return write_market(tmp_path / "tables", tables)


def test_extract_writes_expected_csv_for_edge_cases(spark, edge_dir, tmp_path):
    export = extraction.extract(
        spark,
        edge_dir,
        str(tmp_path),
        extraction.ExtractionScope(end="2025/01/01 00:20:00"),
    )
    assert export.n_rows == 8
    assert read_csv_lines(export.path) == (
        {"SETTLEMENTDATE,REGIONID,RRP,TOTALDEMAND"},
        [
            "2025-01-01 00:05:00,SA1,-35.5,1200.0",
            "2025-01-01 00:05:00,VIC1,0.0,",
            *["2025-01-01 00:15:00,QLD1,40.0,6100.0"] * 4,
            "2025-01-01 00:15:00,TAS1,,1010.0",
            "2025-01-01 00:20:00,NSW1,17500.0,7100.0",
        ],
    )


def test_rerun_overwrites_output_even_when_result_is_empty(spark, edge_dir, tmp_path):
    extraction.extract(spark, edge_dir, str(tmp_path))
    export = extraction.extract(
        spark, edge_dir, str(tmp_path), extraction.ExtractionScope(regions=["NOWHERE1"])
    )
    assert export.n_rows == 0
    assert read_csv_lines(export.path) == (
        {"SETTLEMENTDATE,REGIONID,RRP,TOTALDEMAND"},
        [],
    )


def test_rows_are_sorted_across_part_files(spark, tmp_path):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        export = extraction.extract(spark, supplied("sf0.001"), str(tmp_path))
    keys = [line.split(",")[:2] for line in read_csv_lines(export.path)[1]]
    assert len(list_data_files(export.path)) == 3
    assert keys == sorted(keys) and len(keys) == export.n_rows


def test_null_keys_sort_last(rough):
    keys = (
        sort_series(rough.price_rows()).select("settlementdate", "regionid").collect()
    )
    assert keys == sorted(keys, key=lambda key: [(part is None, part) for part in key])


@pytest.mark.parametrize("is_scan", [True, False])
def test_sort_spreads_duplicate_rows_across_partitions(spark, tmp_path, is_scan):
    data_dir = write_market(
        tmp_path,
        {"dispatch_price": [(datetime(2025, 1, 2), "NSW1", 1.0, 0, None, None)] * 900},
    )
    df = extraction.read_prices(spark, data_dir)
    df = df if is_scan else spark.createDataFrame(df.toArrow(), df.schema)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        partition_ids = (
            sort_series(with_source_row_index(df), "source_row")
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(set(partition_ids)) == 3


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, edge_dir):
    plan = physical_plan(extraction.read_prices_in_scope(spark, edge_dir))
    pushed_filters = plan.partition("PushedFilters")[2]
    for condition in (
        "GreaterThan(settlementdate",
        "LessThanOrEqual(settlementdate",
        "In(regionid",
        "EqualTo(interv",
    ):
        assert condition in pushed_filters
    assert "lastchanged" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("rrp", "problem"), [("", "but is missing"), (", rrp string", "but is string")]
)
def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path, rrp, problem):
    source_df = spark.createDataFrame(
        [], f"settlementdate timestamp_ntz, regionid string, intervention int{rrp}"
    )
    source_df.write.parquet(DISPATCH_PRICE.path(str(tmp_path)))
    with pytest.raises(SchemaError, match=f"rrp should be double {problem}"):
        extraction.read_prices_in_scope(spark, str(tmp_path))


@pytest.mark.parametrize("start", ["yesterday", "2025/01/08 00:00:00"])
def test_scope_rejects_malformed_or_reversed_time_range(start):
    with pytest.raises(ValueError):
        extraction.ExtractionScope(start=start)


def test_extract_from_reports_fans_out_duplicates_and_keeps_source_files(
    spark, tmp_path
):
    landing_dir = write_reports(tmp_path / "landing", REPORTS)
    export = extraction.extract_from_reports(spark, landing_dir, str(tmp_path / "out"))
    assert read_csv_lines(export.path)[1] == [
        *["2025-01-01 00:05:00,NSW1,10.5,7000.0"] * 5,
        *["2025-01-01 00:10:00,NSW1,,-0.0"] * 4,
    ]
    assert {path.name for path in Path(landing_dir).iterdir()} == set(
        map(landing_name, REPORTS)
    )


@pytest.mark.parametrize("lacking", ["ym=202412", "ym=202501"])
def test_column_missing_from_one_partition_raises_schema_error(
    spark, rough, tmp_path, lacking
):
    df = rough.table(DISPATCH_PRICE)
    path = DISPATCH_PRICE.path(str(tmp_path))
    for month in ("ym=202412", "ym=202501"):
        (df.drop("rrp") if month == lacking else df).write.parquet(f"{path}/{month}")
    with pytest.raises(SchemaError, match="rrp"):
        extraction.read_prices(spark, str(tmp_path))
    with pytest.raises(SchemaError, match=f"{lacking}.* has no column rrp"):
        read_table_stream(spark, str(tmp_path), DISPATCH_PRICE)


def test_backfill_skips_completed_months_and_rewrites_partial_ones(
    spark, rough_dir, tmp_path, monkeypatch
):
    original_write_note = backfill.write_note

    def fail_on_october(session, path, note):
        if "202410" in path:
            raise InterruptedError
        original_write_note(session, path, note)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "write_note", fail_on_october)
        backfill.backfill(spark, rough_dir, str(tmp_path), months_per_job=4)
    complete_files, partial_files = (
        list_data_files(tmp_path / "months" / f"ym={month}")
        for month in (202401, 202410)
    )

    row_counts_by_month = backfill.backfill(spark, rough_dir, str(tmp_path))
    expected = run_statement(build_statement("price_demand_backfill"), rough_dir)
    assert complete_files and complete_files <= list_data_files(tmp_path)
    assert partial_files and not partial_files & list_data_files(tmp_path)
    assert_same_rows(backfill.read_backfill(spark, str(tmp_path)), expected)
    assert row_counts_by_month == expected["ym"].to_pandas().value_counts().to_dict()


def test_backfill_sorts_rows_within_each_month(spark, tmp_path):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        row_counts_by_month = backfill.backfill(
            spark, supplied("sf0.001"), str(tmp_path)
        )
    for month, n_rows in row_counts_by_month.items():
        headers, lines = read_csv_lines(tmp_path / "months" / f"ym={month}")
        keys = [line.split(",")[:2] for line in lines]
        assert headers == {"SETTLEMENTDATE,REGIONID,RRP,TOTALDEMAND"}
        assert keys == sorted(keys) and len(keys) == n_rows


def test_backfill_rejects_resume_from_different_source(
    spark, edge_dir, rough_dir, tmp_path
):
    row_counts_by_month = backfill.backfill(spark, edge_dir, str(tmp_path))
    assert (
        backfill.backfill(spark, f"{edge_dir}/", str(tmp_path)) == row_counts_by_month
    )
    with pytest.raises(ValueError, match="holds a backfill of"):
        backfill.backfill(spark, rough_dir, str(tmp_path))
