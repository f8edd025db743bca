"""Tests for the registered queries: physical plans, empty inputs and reference SQL lookup."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from gridmarket.operators.readings import SERIES_KEYS
from gridmarket.registry import discover_queries
from gridmarket.statements import build_statement
from tests.support import physical_plan, supplied

QUERIES = discover_queries()

# These are ML-based, recursive or approximate. Other modules test them against brute force and on holdout accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_price_quantiles",
    "demand_day_ahead_model",
    "demand_hour_ahead_model",
    "load_shape_clusters",
    "price_quantile_model",
    "price_spike_classifier",
    "scheduled_forecast_runs",
    "seasonal_smoothing_forecast",
    "tune_price_smoothing",
}
EMPTY_INPUT_ROW_COUNTS = {"count_rows": 1, "validate_dispatch_rows": 14}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
FULL_SERIES_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((metric#\d+, )?regionid#\d+, (step|settlement)\S+ ASC"
)


@pytest.fixture(scope="module")
def folders(rough_dir, empty_dir):
    return {"rough": rough_dir, "supplied": supplied("sf0.01"), "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Yield a future of (physical plans, result rows) for each (query, dataset) pair the selected tests need.

    The plans cover every intermediate write as well as the final result. Queries run concurrently because
    small ones spend most of their time waiting on Spark.
    """
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__
    patch = pytest.MonkeyPatch()

    def init_and_record_plan(writer, df):
        thread_state.plans.append(physical_plan(df))
        original_init(writer, df)

    def run_query(name, dataset):
        thread_state.plans = []
        result_df = QUERIES[name](spark, folders[dataset])
        return (
            "\n".join([*thread_state.plans, physical_plan(result_df)]),
            result_df.toArrow(),
        )

    patch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize("tables", ["rough"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_plans_have_no_unscalable_operators(outcomes, name, tables):
    plans, _ = outcomes[name, tables].result()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plans)
    assert not FULL_SERIES_WINDOW_PATTERN.search(plans)


@pytest.mark.parametrize("tables", ["rough"])
@pytest.mark.parametrize("name", ["price_demand"])
def test_plan_check_captures_write_plans(outcomes, name, tables):
    assert "Join" in outcomes[name, tables].result()[0]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(outcomes, name, tables):
    _, result = outcomes[name, tables].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_plan_check_detects_full_series_window(rough):
    lagged_df = rough.readings().select(
        F.lag("reading").over(Window.partitionBy(*SERIES_KEYS).orderBy("step"))
    )
    assert FULL_SERIES_WINDOW_PATTERN.search(physical_plan(lagged_df))


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError):
        build_statement("no_such_query")
