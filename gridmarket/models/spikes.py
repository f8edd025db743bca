"""Predict the probability that a currently normal price spikes within the next hour.

A single logistic regression is trained across all regions. Its features are the demand level and trend relative to the
region's baseline, the current price, recent spikes and the time of day.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.defaults import SPIKE_PRICE, TRAINING_CUTOFF
from gridmarket.features.seasonal import day_harmonics
from gridmarket.functions.clock import (
    STEPS_PER_DAY,
    STEPS_PER_HOUR,
    TimestampLike,
    timestamp_literal,
    is_weekend,
)
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import row_trimmed_mean
from gridmarket.models.pooled import (
    clip_feature,
    assemble_features,
    linear_score,
    train_classifier,
)
from gridmarket.operators.blocks import (
    block_window,
    value_at_offset,
    add_block_overlap,
    drop_block_overlap,
)
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.sources.folders import materialize


def build_features(paired_df: DataFrame, spike_price: float = SPIKE_PRICE) -> DataFrame:
    """Build a labeled sample for each non-spike price that has at least one price in the following hour.

    The label is whether any of those prices spikes. Features use only current and past data.
    """
    hour_steps = STEPS_PER_HOUR
    price = F.col("rrp")
    demand = F.col("totaldemand")
    window = block_window(REGION_KEYS)
    # A region's baseline demand is estimated from eight evenly spaced lags over the past day.
    demand_lags = {
        f"demand_{hours}": value_at_offset(demand, -hours * hour_steps, REGION_KEYS)
        for hours in range(3, 25, 3)
    }
    windowed_df = add_block_overlap(
        paired_df, before=STEPS_PER_DAY, after=hour_steps
    ).withColumns(
        {
            "spike_follows": F.max(price).over(window.rangeBetween(1, hour_steps))
            > spike_price,
            "spike_precedes": F.max(price).over(window.rangeBetween(-hour_steps, -1))
            > spike_price,
            "earlier_demand": value_at_offset(demand, -hour_steps // 2, REGION_KEYS),
            **demand_lags,
        }
    )
    features = [
        clip_feature(price / spike_price, 1.0),
        F.col("spike_precedes").cast("double"),
        clip_feature(F.try_divide(demand, row_trimmed_mean(*demand_lags)) - 1, 0.5),
        clip_feature(F.try_divide(demand, "earlier_demand") - 1, 0.15),
        is_weekend("step").cast("double"),
        *day_harmonics(2),
    ]
    samples_df = drop_block_overlap(windowed_df).filter(
        (price <= spike_price) & all_not_null("spike_follows")
    )
    return samples_df.select(
        *REGION_KEYS, "settlementdate", "spike_follows", assemble_features(features)
    )


def train(samples_df: DataFrame, model_dir: str) -> None:
    """Train and save the classifier. The minority class is not reweighted, so probabilities stay calibrated."""
    train_classifier(samples_df, F.col("spike_follows"), f"{model_dir}/spike_odds")


def predict(samples_df: DataFrame, model_dir: str) -> DataFrame:
    """Predict spike probabilities with the model saved under ``model_dir``."""
    log_odds = linear_score(LogisticRegressionModel.load(f"{model_dir}/spike_odds"))
    return samples_df.select(
        *REGION_KEYS,
        "settlementdate",
        "spike_follows",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def forecast(
    paired_df: DataFrame, model_dir: str, cutoff: TimestampLike = TRAINING_CUTOFF
) -> DataFrame:
    """Train on samples whose label was known by the cutoff, save the model, and score all samples after the cutoff."""
    samples_df = materialize(build_features(paired_df), "spike-cases")
    train(
        samples_df.filter(
            F.col("settlementdate")
            <= timestamp_literal(cutoff) - F.expr("INTERVAL 1 HOUR")
        ),
        model_dir,
    )
    return predict(
        samples_df.filter(F.col("settlementdate") > timestamp_literal(cutoff)),
        model_dir,
    )
