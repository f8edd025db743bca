"""Tests that the nightly models are fitted in time blocks, without replicating readings for every run."""

import numpy as np

from gridmarket.models import nightly
from gridmarket.models.profiles import fit_profiles
from gridmarket.operators.readings import union_metrics
from gridmarket.plans import queries
from gridmarket.sources.folders import materialize
from tests.costs import N_READINGS, measured
from tests.support import assert_same_rows


def test_shuffled_row_count_stays_close_to_forecast_count(spark, steady_dir):
    with measured(spark) as cost:
        assert (
            queries.scheduled_forecast_runs(spark, steady_dir).toArrow().num_rows
            >= N_READINGS
        )
    assert 0 < cost.shuffled_rows < 1.5 * N_READINGS


def test_fitted_models_are_independent_of_block_size(rough):
    versions_df = materialize(
        nightly.published_versions(
            union_metrics(rough.price_rows(), rough.demand_rows())
        ),
        "seen",
    )
    live_df = nightly.live_series(versions_df)
    first_run, last_run = live_df.selectExpr("min(run)", "max(run)").first()
    assert_same_rows(
        *(
            nightly.fit(versions_df, live_df, first_run, last_run, block_days)
            for block_days in (1, 10**6)
        )
    )


def test_profile_uses_forecast_day_type_and_ignores_single_spike():
    two_weeks_ending_friday = np.array(
        [5, 5, 20, 20, 900, 20, 20, 5, 5, 20, 20, 20, 20, 17], float
    )
    profile, deviation = fit_profiles(
        np.tile(two_weeks_ending_friday[:, None], (1, 1, 288)), np.array([19])
    )
    assert (profile == 5).all() and deviation.tolist() == [-3]
