"""Tests for market time functions, strict parsing and column statistics."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmarket.functions import clock, numeric, parsing

DST_GAP_TIME = datetime(2024, 10, 6, 2, 30)


def evaluate(spark, data_type, column_fn, cases):
    df = spark.createDataFrame(
        list(enumerate(cases)), f"position int, value {data_type}"
    )
    results = dict(df.select("position", column_fn(F.col("value"))).collect())
    return {case: results[position] for position, case in enumerate(cases)}


@pytest.mark.parametrize(
    "text", ["2025/01/02 03:04:05", "2025-01-02T03:04:05", "2025-01-02 03:04:05"]
)
def test_parses_slash_and_iso_timestamp_formats(text):
    assert clock.parse_moment(text) == datetime(2025, 1, 2, 3, 4, 5)


@pytest.mark.parametrize(
    "moment",
    [
        "",
        "2025/1/2 3:04:05",
        "2025/02/30 00:00:00",
        "2025-01-02",
        None,
        datetime(2025, 1, 1, tzinfo=UTC),
    ],
)
def test_rejects_malformed_and_timezone_aware_timestamps(moment):
    with pytest.raises(ValueError):
        clock.parse_moment(moment)


def test_steps_round_down_regardless_of_session_timezone(spark):
    expected = {
        DST_GAP_TIME: DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 55),
        datetime(2025, 1, 1, 0, 0, 0, 1): datetime(2025, 1, 1),
    }
    assert (
        evaluate(
            spark,
            "timestamp_ntz",
            lambda ts: clock.step_to_timestamp(clock.step_of(ts)),
            expected,
        )
        == expected
    )
    assert evaluate(spark, "timestamp_ntz", clock.step_of, expected) == {
        ts: clock.to_step_number(ts) for ts in expected
    }
    assert list(
        evaluate(spark, "timestamp_ntz", clock.is_on_grid, expected).values()
    ) == [True, False, False]


def test_midnight_belongs_to_previous_market_day(spark):
    expected_days = {
        datetime(2025, 1, 1): date(2024, 12, 31),
        datetime(2025, 1, 1, 0, 0, 1): date(2025, 1, 1),
    }
    assert (
        evaluate(spark, "timestamp_ntz", clock.market_day, expected_days)
        == expected_days
    )
    is_weekend = {
        datetime(2025, 1, 4): False,
        datetime(2025, 1, 4, 0, 5): True,
        datetime(2025, 1, 6): True,
    }
    assert (
        evaluate(
            spark,
            "timestamp_ntz",
            lambda ts: clock.is_weekend(clock.step_of(ts)),
            is_weekend,
        )
        == is_weekend
    )


def test_try_parse_returns_null_unless_format_matches_exactly(spark):
    invalid_dates = ["2023/02/29 00:00:00", "0000/01/01 00:00:00"]
    malformed_times = [
        "",
        " 2024/10/06 02:30:00",
        "2024/10/06 02:30:00\n",
        *invalid_dates,
    ]
    for parse, expected in (
        (
            parsing.try_parse_time,
            {"2024/10/06 02:30:00": DST_GAP_TIME, **dict.fromkeys(malformed_times)},
        ),
        (
            parsing.try_parse_integer,
            {"007": 7, **dict.fromkeys(["-1", "1 ", "1234567890", "٣"])},
        ),
        (
            parsing.try_parse_decimal,
            {
                "-1.50": -1.5,
                "3": 3.0,
                **dict.fromkeys(["1e3", "NaN", "1.", "+1", "1d"]),
            },
        ),
    ):
        assert evaluate(spark, "string", parse, expected) == expected


def test_parse_time_raises_only_on_malformed_text(spark):
    assert evaluate(spark, "string", parsing.parse_time, ["", None]) == {
        "": None,
        None: None,
    }
    with pytest.raises(PySparkException, match="Malformed time: junk"):
        evaluate(spark, "string", parsing.parse_time, ["junk"])


def test_split_fields_respects_quotes_and_preserves_whitespace(spark):
    expected = {
        "": [""],
        ",a, b ,": ["", "a", " b ", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        'a,"cut, off': ["a", '"cut, off'],
    }
    fields = evaluate(
        spark,
        "string",
        lambda line: F.transform(parsing.split_fields(line), parsing.unquote),
        expected,
    )
    assert fields == expected
    leading_fields = evaluate(
        spark,
        "string",
        lambda line: F.transform(
            parsing.split_leading_fields(line, 2), parsing.unquote
        ),
        expected,
    )
    assert leading_fields == {
        line: expected_fields[:2] for line, expected_fields in expected.items()
    }


def test_is_finite_handles_infinity_nan_and_null(spark):
    results = evaluate(
        spark, "double", numeric.is_finite, [1e308, math.inf, -math.inf, math.nan, None]
    )
    assert list(results.values()) == [True, False, False, False, None]


def test_statistics_on_degenerate_groups(spark):
    df = spark.createDataFrame(
        [(0.1, 0.0), (0.1, 2.0), (0.1, 4.0), (None, 900.0)], "x double, y double"
    )
    agg_exprs = (
        numeric.correlation("x", "y"),
        numeric.trimmed_mean("y"),
        *numeric.error_metrics("y", "x"),
    )
    result = df.agg(*agg_exprs).first()
    assert result[:2] == (None, 3.0)
    assert result.mae == pytest.approx((0.1 + 1.9 + 3.9) / 3)
    assert result.mape == pytest.approx(100 * (1.9 / 2 + 3.9 / 4) / 2)
