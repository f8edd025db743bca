"""Ensemble weights and prediction intervals, calibrated on errors up to a cutoff and applied to later forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.defaults import TRAINING_CUTOFF
from gridmarket.evaluation.forecasts import MODEL_SERIES, final_answers, scored_by_day
from gridmarket.functions.clock import TimestampLike, timestamp_literal
from gridmarket.functions.numeric import ceil_div
from gridmarket.operators import ranks
from gridmarket.operators.days import group_by_day
from gridmarket.operators.joins import join_per_series
from gridmarket.operators.readings import SERIES_KEYS
from gridmarket.sources.folders import materialize
from gridmarket.sources.sizing import bounded_tasks, materialize_bounded

# Avoids division by zero when weighting a model whose MAE is zero.
_ERROR_FLOOR = 0.001


def build_ensemble(
    forecast_log: DataFrame,
    readings: DataFrame,
    cutoff: TimestampLike = TRAINING_CUTOFF,
) -> DataFrame:
    """Blend the forecasts issued after the cutoff, weighting each model by its inverse pre-cutoff MAE on the series."""
    weights = (
        _score_up_to_cutoff(forecast_log, readings, cutoff)
        .groupBy(*MODEL_SERIES)
        .agg((1 / (_ERROR_FLOOR + F.avg(F.abs("error")))).alias("weight"))
        .transform(materialize_bounded, "model-weights")
    )
    final_forecasts = final_answers(
        forecast_log.filter(F.col("issued_at") > timestamp_literal(cutoff))
    )
    weighted_mean = F.sum(F.col("weight") * F.col("predicted")) / F.sum("weight")
    return (
        join_per_series(
            final_forecasts, weights, MODEL_SERIES, spread_by="settlementdate"
        )
        .groupBy(*SERIES_KEYS, "issued_at", "settlementdate")
        .agg(weighted_mean.alias("blended"), F.count("*").alias("n_models"))
    )


def error_bands(
    forecast_log: DataFrame,
    readings: DataFrame,
    cutoff: TimestampLike = TRAINING_CUTOFF,
    coverage_pct: int = 90,
    min_calibration: int = 20,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute split-conformal prediction intervals per model and series, and their coverage after the cutoff."""
    is_calibration = F.col("settlementdate") <= timestamp_literal(cutoff)
    is_test = F.col("issued_at") > timestamp_literal(cutoff)
    scored = scored_by_day(
        forecast_log.filter(is_calibration | is_test),
        group_by_day(readings, SERIES_KEYS),
    )
    abs_errors = scored.select(
        *MODEL_SERIES, is_calibration.alias("is_past"), F.abs("error").alias("miss")
    )
    quantile_rank = ceil_div((F.col("n_total") + 1) * coverage_pct, 100)
    with bounded_tasks(forecast_log, readings):
        abs_errors = materialize(abs_errors, "misses")
        bands = (
            ranks.rank_values_in_band(
                abs_errors.filter("is_past"), MODEL_SERIES, "miss", quantile_rank
            )
            .groupBy(*MODEL_SERIES)
            .agg(
                F.max("n_total").alias("n_calibration"),
                ranks.value_at_rank("miss", quantile_rank).alias("half_width"),
            )
            .filter(F.col("n_calibration") >= min_calibration)
            .transform(materialize, "error-bands")
        )
    coverage = (
        join_per_series(
            abs_errors.filter("not is_past"), bands, MODEL_SERIES, spread_by="miss"
        )
        .groupBy(*MODEL_SERIES)
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("miss") <= F.col("half_width") + tolerance).alias(
                "n_covered"
            ),
        )
    )
    return bands.join(coverage, list(MODEL_SERIES), "left").fillna(
        0, ["n_test", "n_covered"]
    )


def _score_up_to_cutoff(
    forecast_log: DataFrame, readings: DataFrame, cutoff: TimestampLike
) -> DataFrame:
    is_calibration = F.col("settlementdate") <= timestamp_literal(cutoff)
    return scored_by_day(
        forecast_log.filter(is_calibration),
        group_by_day(readings.filter(is_calibration), SERIES_KEYS),
    )
