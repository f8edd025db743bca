"""Tests for loading raw reports from a landing directory."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from gridmarket.reports import loading
from gridmarket.session import session_settings
from gridmarket.sources.landing import LandingError
from gridmarket.streaming import ingest
from tests.rough_market import EDGE_CASE_FILE_NAMES, REPORTS, write_reports
from tests.support import assert_same_rows, list_data_files, run_sql

HEADER = "I,DISPATCH,PRICE,1,SETTLEMENTDATE,REGIONID,RRP,INTERVENTION"


def price_line(price):
    return f'D,DISPATCH,PRICE,1,"2025/01/01 00:05:00",NSW1,{price},0'


@pytest.fixture
def load(spark, tmp_path):
    def load_reports(reports, **options):
        landing_dir = write_reports(tmp_path / "in box", reports)
        return loading.read_reports(
            spark, landing_dir, str(tmp_path / "out"), **options
        )

    return load_reports


def test_every_dispatch_line_is_parsed_or_rejected(load, rough_dir):
    result = load(REPORTS)
    assert_same_rows(
        result.accepted, run_sql("SELECT * FROM dispatch_lines", rough_dir)
    )
    rejected_rows = result.rejected.collect()
    assert all(row.line_text in REPORTS[row.file_name] for row in rejected_rows)
    assert Counter(row.reason for row in rejected_rows) == {
        "bad_time": 5,
        "bad_number": 6,
        "bad_integer": 3,
        "field_count": 1,
        "open_quote": 1,
        "no_header": 1,
        "header_conflict": 1,
    }


def test_columns_resolve_to_first_matching_header_field(load):
    rows = {
        tuple(row)[2:]
        for row in load({"mixed.CSV": REPORTS["mixed.CSV"]}).accepted.collect()
    }
    assert {
        (datetime(2025, 1, 1, 0, 5), "SA1", 1, -3.0),
        (datetime(2024, 10, 6, 2, 30), ' S"A,1', 0, 1.25),
        (None, None, None, None),
        (None, "TAS1", None, None),
    } <= rows


def test_header_is_resolved_across_file_splits_without_broadcast(spark, load, tmp_path):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1021",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        result = load({"large.CSV": [*map(price_line, range(400)), HEADER]})
    assert sorted(row.reading for row in result.accepted.collect()) == list(range(400))


def test_same_named_files_in_different_subdirectories_do_not_share_headers(
    load, tmp_path
):
    write_reports(tmp_path / "in box" / "late", {"report.CSV": [price_line(2)]})
    result = load({"report.CSV": [HEADER, price_line(1)]})
    assert [(row.file_name, row.reading) for row in result.accepted.collect()] == [
        ("report.CSV", 1.0)
    ]
    assert [(row.file_name, row.reason) for row in result.rejected.collect()] == [
        ("late/report.CSV", "no_header")
    ]


@pytest.mark.parametrize(
    ("headers", "reason"),
    [([], "no_header"), ([HEADER, f"{HEADER},NOTE"], "header_conflict")],
)
def test_strict_mode_raises_header_error_before_writing(
    load, tmp_path, headers, reason
):
    with pytest.raises(loading.HeaderError, match=f"report.CSV: {reason}"):
        load({"report.CSV": [*headers, price_line(1)]}, strict=True)
    assert not list_data_files(tmp_path / "out")


def test_strict_mode_still_quarantines_invalid_values(load):
    result = load(
        {"report.CSV": [HEADER, price_line(1), price_line("n/a")]}, strict=True
    )
    assert (result.accepted.count(), result.rejected.count()) == (1, 1)


def test_strict_time_parsing_allows_empty_text_and_raises_on_malformed(spark):
    def parse(text):
        lines = [
            ("report.CSV", "I,A,B,1,LASTCHANGED"),
            ("report.CSV", f"D,A,B,1,{text}"),
        ]
        lines_df = spark.createDataFrame(lines, "file_name string, line_text string")
        return loading.parse_time_fields(lines_df, strict=True)

    assert tuple(parse("").first()) == ("LASTCHANGED", "", "empty", None, 1)
    with pytest.raises(PySparkException, match="Malformed time: soon"):
        parse("soon").collect()


def test_reports_with_names_spark_cannot_read_load_under_original_names(load):
    result = load({name: [HEADER, price_line(1)] for name in EDGE_CASE_FILE_NAMES})
    assert sorted(row.file_name for row in result.accepted.collect()) == sorted(
        EDGE_CASE_FILE_NAMES
    )


@pytest.mark.parametrize(
    "name", ["_b.CSV", ".c.csv", "b 10:15.CSV", "late/_d.csv", "_old/deep/e.CSV"]
)
def test_externally_added_file_with_unreadable_name_raises_landing_error(
    spark, load, tmp_path, name
):
    path = tmp_path / "in box" / name
    path.parent.mkdir(parents=True)
    path.write_text(f"{HEADER}\r\n{price_line(1)}\r\n")
    with pytest.raises(LandingError, match=name):
        load({"a.CSV": [HEADER, price_line(2)]})
    with pytest.raises(LandingError, match=name):
        ingest.ingest(spark, str(tmp_path / "in box"), str(tmp_path / "store"))
