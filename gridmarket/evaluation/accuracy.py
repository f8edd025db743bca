"""Forecast accuracy: metrics per series, skill by lead time, pairwise model comparison and daily drift detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.evaluation.forecasts import (
    CASE,
    MODEL_SERIES,
    final_answers,
    is_usable_forecast,
    scored_by_day,
    scored_forecasts,
    with_daily_actuals,
)
from gridmarket.functions.clock import (
    MICROSECOND,
    STEP,
    market_day,
    microseconds_between,
    step_of,
    step_to_timestamp,
)
from gridmarket.functions.numeric import ceil_div, error_metrics
from gridmarket.operators.days import (
    group_by_day,
    day_and_slot,
    get_readings_as_of,
    slot_to_timestamp,
)
from gridmarket.operators.joins import pair_group_members
from gridmarket.operators.readings import SERIES_KEYS
from gridmarket.sources.folders import materialize
from gridmarket.sources.sizing import bounded_tasks, materialize_bounded


def compute_metrics(forecast_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the scored forecast count, MAE, RMSE and MAPE per model and series."""
    return (
        scored_forecasts(forecast_log, readings)
        .groupBy(*MODEL_SERIES)
        .agg(F.count("*").alias("n_scored"), *error_metrics())
    )


def skill_by_lead(forecast_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each model's MAE by lead time with a persistence baseline (the latest reading as of issue time)."""
    lead_steps = ceil_div(
        microseconds_between("issued_at", "settlementdate"), STEP // MICROSECOND
    )
    with bounded_tasks(forecast_log, readings):
        daily_readings = _with_baselines(
            materialize(group_by_day(readings, SERIES_KEYS), "readings"), forecast_log
        )
        return (
            scored_by_day(
                forecast_log,
                daily_readings,
                baseline=F.col("baselines")[step_of("issued_at")],
            )
            .filter(F.isnotnull("baseline"))
            .groupBy("model_name", "metric", lead_steps.alias("lead_steps"))
            .agg(
                F.count("*").alias("n_scored"),
                F.avg(F.abs("error")).alias("mae"),
                F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
            )
            .withColumn("relative_mae", F.try_divide("mae", "baseline_mae"))
            .transform(materialize, "skill-by-lead")
        )


def _with_baselines(daily_readings: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Add ``baselines`` to each forecast target day: a map from issue step to the latest reading as of that step."""
    issue_time = step_to_timestamp(step_of("issued_at")).alias("issued_at")
    targets = forecast_log.filter(is_usable_forecast()).withColumns(
        day_and_slot(step_of("settlementdate"))
    )
    issue_times = materialize(
        targets.select("day", *SERIES_KEYS, issue_time).distinct(), "issues"
    )
    # As in ``group_by_day``, use a derived key instead of ``day`` so AQE can still split a skewed join with forecasts.
    midnight_key = {"midnight": slot_to_timestamp(F.lit(0))}
    baselines = (
        issue_times.join(
            get_readings_as_of(issue_times, daily_readings, SERIES_KEYS, "issued_at"),
            ["issued_at", *SERIES_KEYS],
        )
        .withColumns(midnight_key)
        .groupBy("midnight", *SERIES_KEYS)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(step_of("issued_at"), "reading"))
            ).alias("baselines")
        )
    )
    return (
        daily_readings.withColumns(midnight_key)
        .join(baselines.hint("merge"), ["midnight", *SERIES_KEYS])
        .drop("midnight")
    )


def head_to_head(
    forecast_log: DataFrame, readings: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compute MAE and win counts for each model pair on the cases both forecast. Errors within ``tolerance`` tie."""
    final_forecasts = final_answers(
        with_daily_actuals(forecast_log, group_by_day(readings, SERIES_KEYS)),
        "day",
        "actual",
    )
    errors = final_forecasts.withColumn(
        "miss", F.abs(F.col("predicted") - F.col("actual"))
    )
    abs_error_a = F.col("a.miss")
    abs_error_b = F.col("b.miss")
    return (
        pair_group_members(errors, [*CASE, "day"], "model_name", "miss")
        .groupBy(
            "metric",
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.count("*").alias("n_cases"),
            F.avg(abs_error_a).alias("mae_a"),
            F.avg(abs_error_b).alias("mae_b"),
            F.count_if(abs_error_b - abs_error_a > tolerance).alias("wins_a"),
            F.count_if(abs_error_a - abs_error_b > tolerance).alias("wins_b"),
        )
        .transform(materialize_bounded, "head-to-head")
    )


def drift_alerts(
    forecast_log: DataFrame,
    readings: DataFrame,
    prior_days: int = 7,
    factor: float = 2.0,
    min_scored: int = 12,
) -> DataFrame:
    """Return the days when a model's MAE on a series exceeds ``factor`` times its MAE over the prior days."""
    # Window partitions stay small: one row per day for each model and series.
    prior_window = (
        Window.partitionBy(*MODEL_SERIES)
        .orderBy(F.unix_date("market_day"))
        .rangeBetween(-prior_days, -1)
    )
    n_prior = F.sum("n_scored").over(prior_window)
    daily_metrics = (
        scored_by_day(forecast_log, group_by_day(readings, SERIES_KEYS))
        .groupBy(*MODEL_SERIES, market_day("settlementdate").alias("market_day"))
        .agg(F.count("*").alias("n_scored"), F.avg(F.abs("error")).alias("mae"))
        .withColumns(
            {
                "n_prior": n_prior,
                "prior_mae": F.sum(F.col("mae") * F.col("n_scored")).over(prior_window)
                / n_prior,
            }
        )
    )
    is_alert = (F.least("n_scored", "n_prior") >= min_scored) & (
        F.col("mae") > factor * F.col("prior_mae")
    )
    return materialize_bounded(daily_metrics.filter(is_alert), "drift-alerts")
