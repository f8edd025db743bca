"""Tests that larger inputs increase task count rather than task size, and that large tables are rarely shuffled."""

import pytest

from gridmarket.registry import discover_queries
from gridmarket.session import session_settings
from gridmarket.sources import sizing
from tests.costs import N_FORECASTS, N_READINGS, measured

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "name",
    [
        "forecast_skill_by_lead",
        "model_head_to_head",
        "forecast_error_bands",
        "forecast_drift_alerts",
    ],
)
def test_forecast_log_is_shuffled_once(spark, steady_dir, name):
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as cost:
        discover_queries()[name](spark, steady_dir).collect()
    assert N_FORECASTS * 0.9 < cost.shuffled_rows < 1.2 * (N_FORECASTS + N_READINGS)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_demand_runs",
        "series_gaps",
        "unmatched_intervals",
    ],
)
def test_task_count_scales_with_input_size(spark, steady_dir, monkeypatch, name):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8 << 10)
    original_conf = spark.conf.getAll
    with measured(spark) as cost:
        discover_queries()[name](spark, steady_dir).collect()
    assert cost.widest_stage > 16
    assert spark.conf.getAll == original_conf


def test_dashboard_export_avoids_extra_shuffle_by_region(spark, steady_dir):
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as cost:
        discover_queries()["dashboard_export"](spark, steady_dir)
    assert N_READINGS < cost.shuffled_rows < 2 * N_READINGS
