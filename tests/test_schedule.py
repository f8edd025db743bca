"""Tests for the nightly workflow: point-in-time correctness, forecast accuracy, and catch-up runs."""

from datetime import date

import numpy as np
import pytest

from gridmarket.plans import queries, schedule
from gridmarket.sources.market import MarketData
from tests.rough_market import CUTOFF, generate_dirty_tables, write_market
from tests.support import assert_same_rows, list_data_files, run_sql, supplied

PER_RUN_REFERENCE_SQL = """
    WITH usable AS (
        SELECT * FROM published_rows
        WHERE intervention = 0 AND isfinite(reading) AND regionid IS NOT NULL AND lastchanged IS NOT NULL
          AND epoch_us(settlementdate) % 300000000 = 0
    ), midnights AS (
        SELECT DISTINCT date_trunc('day', settlementdate) + n * INTERVAL 1 DAY AS issued_at
        FROM usable, range(3) days(n)
        UNION SELECT TIMESTAMP '9999-01-01'
    ), seen AS (
        SELECT issued_at, metric, regionid, settlementdate, max((lastchanged, reading))[2] AS reading
        FROM midnights JOIN usable ON greatest(settlementdate, lastchanged) <= issued_at GROUP BY ALL
    ), wanted AS (
        SELECT *, issued_at + n * INTERVAL 5 MINUTE AS settlementdate
        FROM range(1, 289) steps(n), (
            SELECT issued_at, metric, regionid, count(*) AS n_known FROM seen
            GROUP BY ALL HAVING max(settlementdate) > issued_at - INTERVAL 1 DAY)
    ), latest AS (
        SELECT issued_at, metric, regionid, settlementdate::TIME AS clock, arg_max(reading, settlementdate) AS baseline
        FROM seen GROUP BY ALL
    )
    SELECT issued_at, metric, regionid, settlementdate, n_known, baseline, reading AS actual
    FROM (SELECT *, settlementdate::TIME AS clock FROM wanted)
    LEFT JOIN latest USING (issued_at, metric, regionid, clock)
    LEFT JOIN (SELECT * EXCLUDE (issued_at) FROM seen WHERE year(issued_at) = 9999)
        USING (metric, regionid, settlementdate)
"""


def test_catch_up_runs_are_idempotent_and_point_in_time_correct(
    spark, rough, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store_dir = str(tmp_path / "store")
    cutoff_date = CUTOFF.date()
    assert schedule.run_nightly(
        rough, store_dir, date(2025, 1, 2), date(2025, 1, 2)
    ) == [date(2025, 1, 2)]
    first_run_files = list_data_files(store_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(schedule, "write_note", raise_interrupted)
        schedule.run_nightly(rough, store_dir, first=cutoff_date)
    assert date(2025, 1, 2) not in schedule.run_nightly(
        rough, store_dir, runs_per_job=9
    )
    assert schedule.run_nightly(rough, store_dir) == []
    assert first_run_files < list_data_files(store_dir)

    log_df = schedule.read_forecast_log(spark, store_dir)
    result = schedule.with_actuals(log_df, rough).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"), run_sql(PER_RUN_REFERENCE_SQL, rough.data_dir)
    )
    assert np.isfinite(result["predicted"].to_numpy()).all()

    cutoff_snapshot = {
        name: [
            row
            for row in generate_dirty_tables()[name]
            if row[0] and row[-1] and max(row[0], row[-1]) <= CUTOFF
        ]
        for name in ("dispatch_price", "dispatch_regionsum")
    }
    on_time_dir = str(tmp_path / "on time")
    schedule.run_nightly(
        MarketData(spark, write_market(tmp_path / "then", cutoff_snapshot)),
        on_time_dir,
        cutoff_date,
    )
    assert_same_rows(
        schedule.read_forecast_log(spark, on_time_dir),
        log_df.where(f"date(issued_at) = '{cutoff_date}'"),
    )


def test_forecasts_beat_seasonal_naive_baseline(spark):
    pdf = (
        queries.scheduled_forecast_runs(spark, supplied("sf0.01"))
        .where("n_known >= 2016")
        .dropna()
        .toPandas()
    )
    mae = (
        pdf[["predicted", "baseline"]]
        .sub(pdf.actual, axis=0)
        .abs()
        .groupby(pdf.metric)
        .mean()
    )
    assert len(mae) == 2 and (mae.predicted < 0.9 * mae.baseline).all()
