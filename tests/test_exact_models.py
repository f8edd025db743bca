"""Tests for the least-squares and smoothing forecasters, checked against sequential reference implementations."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from gridmarket.functions.clock import STEP, STEPS_PER_DAY
from gridmarket.models import smoothing
from gridmarket.sources.market import MarketData
from tests.rough_market import CUTOFF, DAY
from tests.support import assert_same_rows, run_sql


def histories(data_dir, metric):
    series_by_region = defaultdict(dict)
    for row in (
        run_sql(f"FROM readings WHERE metric = '{metric}'", data_dir)
        .sort_by("settlementdate")
        .to_pylist()
    ):
        series_by_region[row["regionid"]][row["settlementdate"]] = row["reading"]
    return series_by_region.items()


def assert_rows(result, expected):
    result = result.toArrow()
    assert expected
    assert_same_rows(
        result,
        pa.table(list(map(list, zip(*expected))), schema=result.schema),
        tolerance=1e-7,
    )


def build_lag_features(series, lags):
    features_by_time = {
        time: [1.0, *(series.get(time - lag * STEP) for lag in lags)] for time in series
    }
    return {
        time: features
        for time, features in features_by_time.items()
        if None not in features
    }


def fit_least_squares(series, features_by_time):
    train_times = [time for time in features_by_time if time <= CUTOFF]
    if len(train_times) < 50:
        return None
    weights, _, rank, _ = np.linalg.lstsq(
        [features_by_time[time] for time in train_times],
        [series[time] for time in train_times],
    )
    return weights if rank == len(weights) else None


@pytest.mark.parametrize("span_days", [3, 728])
def test_seasonal_smoothing_preserves_state_across_spans(spark, data_dir, span_days):
    expected = []
    for region, series in histories(data_dir, "demand"):
        start = min(series)
        warm_up = {time: value for time, value in series.items() if time < start + DAY}
        level = fmean(warm_up.values())
        seasonal_offsets = defaultdict(
            float, {time.time(): value - level for time, value in warm_up.items()}
        )
        for time, actual in list(series.items())[len(warm_up) :]:
            predicted = level + seasonal_offsets[time.time()]
            expected.append((region, time, actual, predicted))
            level += 0.5 * (actual - predicted)
            seasonal_offsets[time.time()] += 0.1 * (actual - predicted)
    demand = MarketData(spark, data_dir).demand()
    assert_rows(
        smoothing.seasonal_smoothing(demand, span_steps=span_days * STEPS_PER_DAY),
        expected,
    )


@pytest.mark.parametrize("options", [{}, {"block_steps": 17}])
def test_smoothing_tuning_is_independent_of_block_size(spark, data_dir, options):
    expected = []
    for region, series in histories(data_dir, "price"):
        if sum(time <= CUTOFF for time in series) < 2:
            continue
        scores = []
        for alpha_pct in range(10, 101, 10):
            (_, level), *rest = series.items()
            train_errors, test_errors = [], []
            for time, price in rest:
                (train_errors if time <= CUTOFF else test_errors).append(
                    abs(price - level)
                )
                level += (price - level) * alpha_pct / 100
            scores.append(
                (
                    region,
                    alpha_pct,
                    fmean(train_errors),
                    fmean(test_errors) if test_errors else None,
                )
            )
        best = min(scores, key=lambda score: round(score[2], 6))
        expected += [(*score, score is best) for score in scores]
    assert_rows(
        smoothing.tune_smoothing(MarketData(spark, data_dir).prices(), **options),
        expected,
    )
