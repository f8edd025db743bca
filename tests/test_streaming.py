"""Tests that streaming results converge to batch results regardless of input order, batching, restarts and replays."""

import re
from pathlib import Path

import pytest
from gridmarket.sources.catalog import (
    DISPATCH_PRICE,
    DISPATCH_REGIONSUM,
    FORECAST_LOG,
    read_table_stream,
)
from gridmarket.streaming import (
    ingest,
    price_demand,
    region_board,
    spike_episodes,
)
from tests.rough_market import CUTOFF, HOUR, REPORTS, write_reports, write_rows
from tests.support import assert_same_rows, list_data_files, run_sql

FEEDS = (DISPATCH_PRICE, DISPATCH_REGIONSUM, FORECAST_LOG)


def write_feed_file(feed_dir, table, file_id, rows):
    write_rows(
        Path(table.path(str(feed_dir))) / f"delivery-{file_id}.parquet", table, rows
    )


def delete_last_commit(store_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch write, forcing a replay of that batch."""
    commits_dir = Path(store_dir) / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        *commits_dir.glob(f"{last_batch_id}"),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ):
        path.unlink()


def run_price_batches(spark, tmp_path, job, batches):
    """Send each batch of (minute, price) pairs to a running stream and return an output snapshot per batch."""
    snapshots = []
    write_feed_file(tmp_path, DISPATCH_PRICE, "empty", [])
    stream_df = read_table_stream(spark, str(tmp_path), DISPATCH_PRICE)
    query = job.start(stream_df, str(tmp_path / "store"), every="100 milliseconds")
    try:
        for batch_id, batch in enumerate(batches):
            published_at = CUTOFF + batch_id * HOUR
            rows = [
                (CUTOFF + minute * HOUR / 60, "NSW1", rrp, 0, None, published_at)
                for minute, rrp in batch
            ]
            # Stage the file and rename it so the running stream never reads a partial write.
            write_rows(tmp_path / "incoming", DISPATCH_PRICE, rows)
            (tmp_path / "incoming").rename(
                f"{DISPATCH_PRICE.path(str(tmp_path))}/{batch_id}.parquet"
            )
            query.processAllAvailable()
            snapshots.append(sorted(job.read(spark, str(tmp_path / "store")).collect()))
    finally:
        query.stop()
    return snapshots


def test_region_board_applies_revisions_and_ignores_older_intervals(spark, tmp_path):
    batches = [[(20, 9.0)], [(5, 1.0), (10, 2.0)], [(10, 0.5), (5, 7.0)]]
    snapshots = run_price_batches(spark, tmp_path, region_board, batches)
    assert [(row.latest_rrp, row.previous_rrp) for (row,) in snapshots] == [
        (9.0, None),
        (9.0, 2.0),
        (9.0, 0.5),
    ]


def test_late_spike_merges_two_episodes_across_midnight(spark, tmp_path):
    batches = [[(-35, 400.0), (25, 500.0)], [(-5, 301.0), (25, 20.0)]]
    before, after = run_price_batches(spark, tmp_path, spike_episodes, batches)
    assert [(row.n_intervals, row.peak_rrp) for row in before] == [(1, 400), (1, 500)]
    assert [(row.n_intervals, row.peak_rrp) for row in after] == [(3, 500)]


def test_reports_are_ingested_exactly_once_across_failures_replays_and_reruns(
    spark, rough_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    reports = list(REPORTS.items())
    store_dir = str(tmp_path / "store")
    landing_dir = write_reports(tmp_path / "landing", dict(reports[:2]))
    ingest.ingest(spark, landing_dir, store_dir)
    assert ingest.read(spark, store_dir).accepted.count() == 6

    delete_last_commit(f"{store_dir}/landed")
    write_reports(tmp_path / "landing", dict(reports[2:-2]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "write_note", interrupt)
        ingest.ingest(spark, landing_dir, store_dir)
    write_reports(tmp_path / "landing", dict(reports[-2:]))

    for _ in range(2):
        ingest.ingest(spark, landing_dir, store_dir)
        loaded = ingest.read(spark, store_dir)
        assert_same_rows(
            loaded.accepted.drop("ym"),
            run_sql("SELECT * FROM dispatch_lines", rough_dir),
        )
        assert loaded.rejected.count() == 18
    summary = {
        tuple(row) for row in ingest.summarize_accepted_rows(loaded.accepted).collect()
    }
    assert {
        ("mixed.CSV", "PRICE", 0, 2, None, None),
        ("whole.CSV", "PRICE", 202501, 3, 10.5, 10.5),
    } <= summary


def test_incremental_ingest_processes_only_new_files(spark, tmp_path, monkeypatch):
    def load_records_spy(lines_df, *args):
        parsed_files.append({row.file_name for row in lines_df.collect()})
        return original_load_records(lines_df, *args)

    parsed_files = []
    original_load_records = ingest.load_records
    store_dir = tmp_path / "store"
    monkeypatch.setattr(ingest, "load_records", load_records_spy)
    for file_name in ("first.CSV", "second [1].CSV"):
        files_before = list_data_files(store_dir)
        assert (
            ingest.ingest(
                spark,
                write_reports(tmp_path / "in", {file_name: REPORTS["whole.CSV"]}),
                str(store_dir),
            )
            == 1
        )
    assert ingest.ingest(spark, str(tmp_path / "in"), str(store_dir)) == 0
    assert parsed_files == [{"first.CSV"}, {"second [1].CSV"}]
    assert files_before and files_before < list_data_files(store_dir)
