"""Tests for the ML models: output rows, holdout accuracy, and absence of future data leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEP, timestamp_literal
from gridmarket.models import day_ahead, hour_ahead, load_shapes, price_bands, spikes
from gridmarket.sources.market import MarketData
from tests.rough_market import CUTOFF, DAY, HOUR, write_market
from tests.support import assert_same_rows, run_sql, supplied

PERTURBED_AFTER = datetime(2025, 1, 3)


@pytest.fixture
def market(spark):
    return MarketData(spark, supplied("sf0.01"))


def build_baseline_query(metric, lag_interval):
    return f"""
        SELECT regionid, a.settlementdate, a.reading AS actual, b.reading AS baseline
        FROM readings a JOIN readings b USING (metric, regionid)
        WHERE metric = '{metric}' AND a.settlementdate > TIMESTAMP '{CUTOFF}'
          AND b.settlementdate = a.settlementdate - INTERVAL {lag_interval}
    """


def assert_matches_query(result, query, data_dir):
    expected = run_sql(query, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)


def relative_error(pdf):
    return (pdf.predicted - pdf.actual).abs().mean() / (
        pdf.baseline - pdf.actual
    ).abs().mean()


def perturb_future_values(series_df, *value_cols):
    is_future = F.col("settlementdate") > timestamp_literal(PERTURBED_AFTER)
    return series_df.withColumns(
        {
            name: F.when(is_future, F.col(name) * 0.6 + 9).otherwise(F.col(name))
            for name in value_cols
        }
    )


def assert_no_future_leakage(original, perturbed, output_cols, last_unaffected_time):
    join_keys = [
        name for name in ("metric", "regionid", "settlementdate") if name in original
    ]
    merged = original.merge(perturbed, on=join_keys, suffixes=("", "_after"))
    is_unchanged = np.isclose(
        merged[output_cols],
        merged[[f"{name}_after" for name in output_cols]],
        rtol=1e-6,
        atol=0,
    ).all(axis=1)
    assert merged.settlementdate[~is_unchanged].min() == last_unaffected_time + STEP


def test_hour_ahead_demand_beats_baseline_without_leakage(market, tmp_path):
    result = hour_ahead.forecast(market.demand(), str(tmp_path)).toArrow()
    assert_matches_query(
        result, build_baseline_query("demand", "1 HOUR"), market.data_dir
    )
    assert relative_error(result.to_pandas()) < 0.35
    perturbed = hour_ahead.forecast(
        perturb_future_values(market.demand(), "reading"), str(tmp_path)
    ).toArrow()
    assert_no_future_leakage(
        result.to_pandas(), perturbed.to_pandas(), ["predicted"], PERTURBED_AFTER + HOUR
    )


def test_hour_ahead_demand_handles_cold_start_region(market, tmp_path):
    is_withheld = (F.col("regionid") == "SA1") & (
        F.col("settlementdate") <= timestamp_literal(CUTOFF)
    )
    pdf = (
        hour_ahead.forecast(market.demand().where(~is_withheld), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert (
        relative_error(
            pdf[(pdf.regionid == "SA1") & (pdf.settlementdate < CUTOFF + DAY)]
        )
        < 0.6
    )


def test_day_ahead_demand_beats_previous_day_baseline_on_long_history(spark, tmp_path):
    demand_df = MarketData(spark, supplied("sf0.1")).demand()
    assert (
        relative_error(
            day_ahead.forecast(demand_df, str(tmp_path)).toArrow().to_pandas()
        )
        < 0.7
    )


def test_day_ahead_demand_uses_no_data_after_midnight_origin(market, tmp_path):
    pdf = day_ahead.forecast(market.demand(), str(tmp_path)).toArrow().to_pandas()
    assert (pdf.origin == (pdf.settlementdate - STEP).dt.floor("D")).all()
    perturbed = day_ahead.predict(
        perturb_future_values(market.demand(), "reading"),
        str(tmp_path / "model"),
        CUTOFF,
    ).toArrow()
    assert_no_future_leakage(
        pdf, perturbed.to_pandas(), ["predicted"], PERTURBED_AFTER + DAY
    )


def test_price_bands_are_calibrated_and_beat_baseline_without_leakage(market, tmp_path):
    def pinball_loss(columns):
        errors = [pdf.actual - pdf[name] for name in columns]
        return np.mean(
            [
                np.maximum(q * error, (q - 1) * error)
                for q, error in zip((0.1, 0.5, 0.9), errors)
            ]
        )

    band_cols = list(price_bands.PERCENTILES)
    pdf = (
        price_bands.forecast(market.paired_readings(), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert 0.7 < pdf.actual.between(pdf.p10, pdf.p90).mean() < 0.9
    assert pinball_loss(band_cols) < 0.65 * pinball_loss(["baseline"] * 3)
    perturbed = price_bands.forecast(
        perturb_future_values(market.paired_readings(), "rrp", "totaldemand"),
        str(tmp_path),
    ).toArrow()
    assert_no_future_leakage(
        pdf, perturbed.to_pandas(), band_cols, PERTURBED_AFTER + HOUR
    )


def test_spike_probabilities_are_predictive_and_calibrated_without_leakage(
    market, tmp_path
):
    pdf = spikes.forecast(market.paired_readings(), str(tmp_path)).toArrow().to_pandas()
    n_positive = pdf.spike_follows.sum()
    n_negative = (~pdf.spike_follows).sum()
    area_under_roc = (
        pdf.probability.rank()[pdf.spike_follows].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert area_under_roc > 0.75
    assert 1 / 3 < pdf.probability.mean() / pdf.spike_follows.mean() < 3
    perturbed = spikes.forecast(
        perturb_future_values(market.paired_readings(), "rrp", "totaldemand"),
        str(tmp_path),
    ).toArrow()
    assert_no_future_leakage(
        pdf, perturbed.to_pandas(), ["probability"], PERTURBED_AFTER
    )


def test_demand_models_return_expected_rows_with_finite_forecasts_on_dirty_data(
    rough, tmp_path
):
    trained_regions_query = f"""
        SELECT regionid FROM readings WHERE metric = 'demand' AND settlementdate <= TIMESTAMP '{CUTOFF}'
        GROUP BY regionid HAVING count(*) >= 288
    """
    for model, reference_query in (
        (hour_ahead, build_baseline_query("demand", "1 HOUR")),
        (
            day_ahead,
            f"{build_baseline_query('demand', '1 DAY')} AND regionid IN ({trained_regions_query})",
        ),
    ):
        result = model.forecast(rough.demand(), str(tmp_path)).toArrow()
        assert_matches_query(result, reference_query, rough.data_dir)
        assert np.isfinite(result["predicted"].to_numpy()).all()


def test_price_models_return_expected_rows_with_valid_forecasts_on_dirty_data(
    rough, tmp_path
):
    result = price_bands.forecast(rough.paired_readings(), str(tmp_path)).toArrow()
    assert_matches_query(
        result, build_baseline_query("price", "1 HOUR"), rough.data_dir
    )
    bands = result.select(list(price_bands.PERCENTILES)).to_pandas().to_numpy()
    assert np.isfinite(bands).all() and (np.diff(bands) >= 0).all()

    result = spikes.forecast(rough.paired_readings(), str(tmp_path)).toArrow()
    reference_query = f"""
        SELECT regionid, a.settlementdate, max(b.reading) > 300 AS spike_follows
        FROM readings a JOIN readings b USING (metric, regionid)
        WHERE metric = 'price' AND a.reading <= 300 AND a.settlementdate > TIMESTAMP '{CUTOFF}'
          AND b.settlementdate - a.settlementdate BETWEEN INTERVAL 5 MINUTE AND INTERVAL 1 HOUR
        GROUP BY ALL
    """
    assert_matches_query(result, reference_query, rough.data_dir)
    assert result["probability"].to_pandas().between(0, 1).all()


def test_load_shape_clustering_converges(market):
    hourly_query = """
        SELECT regionid, market_day, hour(settlementdate - INTERVAL 5 MINUTE) AS hour_no, avg(reading) AS mean
        FROM readings WHERE metric = 'demand' GROUP BY ALL
    """
    hourly_pdf = run_sql(hourly_query, market.data_dir).to_pandas()
    means = hourly_pdf.pivot_table(
        "mean", ["regionid", "market_day"], "hour_no"
    ).dropna()
    pdf = (
        load_shapes.cluster_shapes(market.demand())
        .toArrow()
        .to_pandas()
        .set_index(means.index.names)
        .sort_index()
    )
    assert pdf.index.equals(means.index) and set(pdf.cluster_id) == set(range(6))
    np.testing.assert_allclose(pdf.day_mean, means.mean(axis=1))

    shapes = means.div(pdf.day_mean, axis=0)
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - shapes.groupby(pdf.cluster_id).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        pdf.distance, distances[np.arange(len(pdf)), pdf.cluster_id], atol=1e-9
    )
    assert (pdf.distance <= distances.min(axis=1) + 0.01).all()
    assert (pdf.distance**2).sum() < 0.5 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("n_shapes", [1, 6])
def test_rare_load_shapes_form_separate_clusters(spark, tmp_path, n_shapes):
    peak_hours = [0] * 40 + list(range(n_shapes))
    rows = [
        (
            CUTOFF + day * DAY + hour * HOUR,
            "NSW1",
            100.0 + 0.01 * (hour == peak_hour),
            0,
            None,
            None,
        )
        for day, peak_hour in enumerate(peak_hours)
        for hour in range(1, 25)
    ]
    demand_df = MarketData(
        spark, write_market(tmp_path, {"dispatch_regionsum": rows})
    ).demand()
    assert {
        row.cluster_id for row in load_shapes.cluster_shapes(demand_df).collect()
    } == set(range(n_shapes))
