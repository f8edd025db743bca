"""Tests that compare approximate queries with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from gridmarket.analytics.prices import compute_approx_quantiles
from gridmarket.sources.market import MarketData
from tests.support import run_sql, supplied


@pytest.fixture(params=["rough", "large"])
def market(request, spark, rough):
    return rough if request.param == "rough" else MarketData(spark, supplied("sf0.1"))


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(market):
    query = """
        SELECT period, list(reading ORDER BY reading) AS prices
        FROM (SELECT *, unnest([strftime(market_day, '%Y-%m'), 'ALL']) AS period FROM readings WHERE metric = 'price')
        GROUP BY period
    """
    prices_by_period = {
        row["period"]: row["prices"]
        for row in run_sql(query, market.data_dir).to_pylist()
    }
    rows = sorted(compute_approx_quantiles(market.prices()).collect())
    assert [row[:2] for row in rows] == [
        (name, pct)
        for name in sorted(prices_by_period)
        for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row.period_name, row.rrp))
    for row in rows:
        prices = prices_by_period[row.period_name]
        min_rank = bisect_left(prices, row.rrp) + 1
        max_rank = bisect_right(prices, row.rrp)
        tolerance = 0.001 * len(prices) + 1
        assert row.n_readings == len(prices) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.pct * len(prices) / 100 <= max_rank + tolerance
        )
