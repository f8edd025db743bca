"""Tests for the jobs' side outputs and parameter validation."""

import pytest
from pyspark.sql import functions as F

from gridmarket.analytics.energy import aggregate_energy_by_interval
from gridmarket.analytics.requests import compute_requested_energy
from gridmarket.plans.dashboard import export_dashboard
from gridmarket.plans.steps import sort_series
from gridmarket.reports.loading import quarantine_lines
from gridmarket.session import session_settings
from gridmarket.sources.catalog import ENERGY_REQUESTS, FORECAST_LOG
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    list_data_files,
    run_sql,
    supplied,
)

START = "2024-12-31T00:00:00"
END = "2025/01/01 00:00:00"


def test_invalid_requests_are_quarantined_and_full_range_request_succeeds(
    spark, rough, tmp_path
):
    invalid_by_reason = {
        "bad_start": ("1h", "last tuesday", END, "network"),
        "bad_end": ("1h", START, None, "network"),
        "unknown_interval": ("1H", START, END, "network"),
        "unknown_grouping": ("1h", START, END, None),
        "empty_period": ("1h", END, START, "network"),
    }
    full_range = ("1d", "0001-01-01T00:00:00", "9999-12-31T23:59:59", "network")
    rows = [
        (request_id, "MAIN", *fields, None)
        for request_id, fields in enumerate([*invalid_by_reason.values(), full_range])
    ]
    requests_df = spark.createDataFrame(rows, ENERGY_REQUESTS.schema())
    energy_df = compute_requested_energy(
        requests_df, rough.demand(), rough.networks(), str(tmp_path)
    )

    invalid_rows = spark.read.parquet(str(tmp_path / "invalid_requests")).collect()
    assert sorted((row.request_id, row.reason) for row in invalid_rows) == list(
        enumerate(invalid_by_reason)
    )
    total_count_query = """
        SELECT count(*) AS n FROM readings JOIN network_regions USING (regionid)
        WHERE metric = 'demand' AND network = 'MAIN'
    """
    assert_same_rows(
        energy_df.agg(F.sum("n_readings").alias("n")),
        run_sql(total_count_query, rough.data_dir),
    )


@pytest.mark.parametrize(
    "options",
    [{"interval": "2h"}, {"grouping": "station"}, {"grouping": "network"}, {"end": ""}],
)
def test_energy_aggregation_rejects_invalid_options(rough, options):
    with pytest.raises(ValueError):
        aggregate_energy_by_interval(rough.demand(), **options)


def test_quarantine_is_partitioned_by_reason(rough, tmp_path):
    reasons = {
        row.reason
        for row in quarantine_lines(rough.report_lines(), str(tmp_path)).collect()
    }
    assert len(reasons) == 8
    assert {path.parent.name for path in list_data_files(tmp_path)} == {
        f"reason={reason}" for reason in reasons
    }


def test_dashboard_export_reports_row_count_and_overwrites_on_rerun(
    spark, rough, tmp_path
):
    inputs = rough.readings(), rough.table(FORECAST_LOG), rough.networks()
    first_export, second_export = (
        export_dashboard(*inputs, str(tmp_path)) for _ in range(2)
    )
    assert (
        first_export.n_rows == second_export.n_rows == second_export.read(spark).count()
    )
    assert read_csv_lines(second_export.path)[0] == {
        "metric,regionid,settlementdate,network,actual,predicted,model_name,issued_at"
    }


def test_positions_ascend_across_sorted_part_files(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sort_series(spark, supplied("sf0.001"), str(tmp_path))
    positions = [
        int(line.split(",")[0])
        for line in read_csv_lines(tmp_path / "sorted_prices")[1]
    ]
    assert len(list_data_files(tmp_path)) == 3 and positions == sorted(positions)
