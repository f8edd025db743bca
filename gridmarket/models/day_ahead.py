"""Per-region day-ahead demand models that forecast the full next day at each midnight.

Each model has two parts. The *profile* is the region's typical demand by time of day, for weekdays and weekends.
The *weights* determine how much of the deviation from that profile, observed up to midnight, persists into the next day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.defaults import TRAINING_CUTOFF
from gridmarket.features.seasonal import with_usual
from gridmarket.functions.clock import (
    STEPS_PER_DAY,
    STEPS_PER_HOUR,
    STEPS_PER_WEEK,
    TimestampLike,
    bucket_start,
    timestamp_literal,
    is_weekend,
    to_step_number,
    step_to_timestamp,
)
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import is_finite, shrink_to_prior, trimmed_mean
from gridmarket.operators.blocks import (
    value_at_offset,
    add_block_overlap,
    drop_block_overlap,
)
from gridmarket.operators.joins import join_per_series
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.operators.regression import fit_least_squares, weighted_sum
from gridmarket.sources.folders import write_table

_FEATURES = ("early_carry", "late_carry", "day_departure", "usual_departure")
_RIDGE_PENALTY = 0.02
# The prior assumes that a region's deviation at midnight persists for the whole day.
_PRIOR_WEIGHTS = [0.0, 1.0, 1.0, 0.0, 0.0]
PRIOR_SAMPLE_SIZE = 4 * STEPS_PER_WEEK


def train(
    history: DataFrame,
    model_dir: str,
    min_readings: int = STEPS_PER_DAY,
    prior_sample_size: int = PRIOR_SAMPLE_SIZE,
) -> None:
    """Train a model for each region with at least ``min_readings`` readings and save the models to ``model_dir``.

    Fitted weights are shrunk toward a prior worth ``prior_sample_size`` samples, and dominate as history grows.
    """
    on_weekend = is_weekend("step")
    profiles = history.groupBy(_slot_of_day(), *REGION_KEYS).agg(
        trimmed_mean(F.when(~on_weekend, F.col("reading"))).alias("working_day"),
        trimmed_mean(F.when(on_weekend, F.col("reading"))).alias("weekend"),
        F.count("*").alias("n_readings"),
    )
    profiles = write_table(profiles, f"{model_dir}/profiles")
    samples = _build_features(history, profiles).filter(
        all_not_null("departure", *_FEATURES)
    )
    fits = fit_least_squares(
        samples, REGION_KEYS, _FEATURES, "departure", _RIDGE_PENALTY
    )
    region_counts = profiles.groupBy(*REGION_KEYS).agg(
        F.sum("n_readings").alias("n_readings")
    )
    models = region_counts.filter(F.col("n_readings") >= min_readings).join(
        fits, list(REGION_KEYS), "left"
    )
    weights = shrink_to_prior(
        "weights", "n_train", F.lit(_PRIOR_WEIGHTS), prior_sample_size
    )
    write_table(models.withColumn("weights", weights), f"{model_dir}/weights")


def predict(demand: DataFrame, model_dir: str, after: TimestampLike) -> DataFrame:
    """Apply the saved models to each reading later than ``after`` that has a 24-hour lag value (``baseline``)."""
    profiles, weights = (
        demand.sparkSession.read.parquet(f"{model_dir}/{table}")
        for table in ("profiles", "weights")
    )
    recent = demand.filter(F.col("step") > to_step_number(after) - STEPS_PER_WEEK)
    samples = _build_features(recent, profiles).filter(
        F.col("settlementdate") > timestamp_literal(after)
    )
    prediction = F.col("usual") + weighted_sum(_FEATURES)
    return join_per_series(samples, weights, REGION_KEYS).select(
        *REGION_KEYS,
        "settlementdate",
        step_to_timestamp("origin").alias("origin"),
        F.col("reading").alias("actual"),
        "baseline",
        F.when(is_finite(prediction), prediction)
        .otherwise(F.col("baseline"))
        .alias("predicted"),
    )


def forecast(
    demand: DataFrame, output_dir: str, cutoff: TimestampLike = TRAINING_CUTOFF
) -> DataFrame:
    """Train up to the cutoff, saving to ``<output_dir>/model``, and write later forecasts to ``<output_dir>/forecasts``."""
    train(
        demand.filter(F.col("settlementdate") <= timestamp_literal(cutoff)),
        f"{output_dir}/model",
    )
    return write_table(
        predict(demand, f"{output_dir}/model", cutoff), f"{output_dir}/forecasts"
    )


def _build_features(demand: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each reading's deviation from its profile (``departure``) and features as of the preceding midnight."""
    profile_value = F.coalesce(
        F.when(is_weekend("step"), F.col("weekend")), "working_day", "weekend"
    )
    deviations = (
        demand.select("*", _slot_of_day())
        .join(profiles, ["slot", *REGION_KEYS], "left")
        .select(
            *demand.columns,
            profile_value.alias("usual"),
            bucket_start("step", STEPS_PER_DAY).alias("origin"),
        )
        .withColumn("departure", F.col("reading") - F.col("usual"))
    )
    horizon = F.col("step") - F.col("origin")
    day_window = Window.partitionBy(*REGION_KEYS, "block", "origin")
    daily = add_block_overlap(deviations, before=STEPS_PER_WEEK).withColumns(
        {
            "whole_day": trimmed_mean("departure", day_window),
            "last_hour": trimmed_mean(
                F.when(horizon > STEPS_PER_DAY - STEPS_PER_HOUR, F.col("departure")),
                day_window,
            ),
        }
    )
    # The row 24 hours earlier holds the aggregates for the day that ended at this row's forecast origin.
    lag_columns = {
        "baseline": value_at_offset("reading", -STEPS_PER_DAY, REGION_KEYS),
        "day_departure": value_at_offset("whole_day", -STEPS_PER_DAY, REGION_KEYS),
        "last_departure": value_at_offset(
            F.coalesce("last_hour", "whole_day"), -STEPS_PER_DAY, REGION_KEYS
        ),
    }
    windowed = with_usual(daily.withColumns(lag_columns), REGION_KEYS, "departure")
    last_deviation = F.col("last_departure")
    day_fraction = horizon / STEPS_PER_DAY
    samples = drop_block_overlap(windowed).filter("baseline is not null")
    return samples.withColumns(
        {
            "early_carry": last_deviation * (1 - day_fraction),
            "late_carry": last_deviation * day_fraction,
        }
    )


def _slot_of_day() -> Column:
    return (F.col("step") % STEPS_PER_DAY).alias("slot")
