"""Tests for the command-line interface."""

import re

import pytest

from gridmarket.cli import main
from gridmarket.defaults import DATA_DIR, LANDING_DIR
from tests.rough_market import (
    REPORTS,
    generate_dirty_tables,
    write_market,
    write_reports,
)
from tests.support import read_csv_lines


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Point the default directories at the dirty dataset and provide a CLI runner that returns stdout."""
    monkeypatch.setattr(
        "gridmarket.defaults.DATA_DIR",
        write_market(tmp_path / DATA_DIR, generate_dirty_tables()),
    )
    monkeypatch.setattr(
        "gridmarket.defaults.LANDING_DIR",
        write_reports(tmp_path / LANDING_DIR, REPORTS),
    )
    monkeypatch.setattr("gridmarket.defaults.OUTPUT_DIR", str(tmp_path / "output"))

    def run_command(*args):
        main(args, spark)
        return capsys.readouterr().out

    return run_command


def test_period_regions_and_output_dir_can_be_overridden(run, tmp_path):
    period_args = ["--start", "2024/12/31 00:00:00", "--end", "2024-12-31T01:00:00"]
    run(
        "extract",
        *period_args,
        "--regions",
        "FLAT1",
        "RAMP1",
        "--output",
        str(tmp_path / "elsewhere")
    )
    assert len(read_csv_lines(tmp_path / "elsewhere" / "price_demand")[1]) == 24


def test_aggregates_daily_energy_for_one_network(run, tmp_path):
    period_args = ["--start", "2024-12-31T00:00:00", "--end", "2025-01-01T00:00:00"]
    run(
        "energy",
        *period_args,
        "--network",
        "OUTER",
        "--interval",
        "1d",
        "--grouping",
        "network"
    )
    (line,) = read_csv_lines(tmp_path / "output" / "energy")[1]
    start, network, energy, n_intervals = line.split(",")
    assert (start, network, n_intervals) == ("2024-12-31 00:00:00", "OUTER", "576")
    assert float(energy) == pytest.approx((576 * 5000.1 - sum(range(288))) / 12)


def test_malformed_timestamp_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("--start", "last tuesday")
