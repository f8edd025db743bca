"""An hour-ahead demand model pooled across all regions.

The model predicts the next hour's change as a fraction of the region's recent demand, so it generalizes to regions of
any size, including those unseen in training. It relies on the change at the same time of day over the past week. For
regions without enough history, it falls back to the current slope and the daily seasonality shared by all regions.
"""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.defaults import TRAINING_CUTOFF
from gridmarket.features.seasonal import day_harmonics, level_an_hour_ago, with_usual
from gridmarket.functions.clock import (
    STEPS_PER_HOUR,
    STEPS_PER_WEEK,
    TimestampLike,
    timestamp_literal,
)
from gridmarket.models.pooled import (
    clip_feature,
    assemble_features,
    linear_score,
    train_regression,
)
from gridmarket.operators.blocks import (
    value_at_offset,
    add_block_overlap,
    drop_block_overlap,
)
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.sources.folders import materialize

# Clipping limits as fractions of demand. Larger hourly changes or noise indicate a feed error rather than signal.
_MAX_RELATIVE_CHANGE = 0.25
_MAX_RELATIVE_NOISE = 0.03


def build_features(demand: DataFrame) -> DataFrame:
    """Build features for each reading with a one-hour lag value (``baseline``), using only data up to that lag."""
    hour = STEPS_PER_HOUR
    windowed = (
        add_block_overlap(demand, before=STEPS_PER_WEEK + 3 * hour)
        .withColumns(
            {
                "baseline": value_at_offset("reading", -hour, REGION_KEYS),
                "level": level_an_hour_ago("reading", REGION_KEYS),
            }
        )
        .withColumn("change", F.col("reading") - F.col("level"))
        .transform(with_usual, REGION_KEYS, "change")
        .withColumns(
            {
                "last_change": value_at_offset("change", -hour, REGION_KEYS),
                "earlier_change": value_at_offset("change", -2 * hour, REGION_KEYS),
                "usual_last_change": value_at_offset(
                    "usual_change", -hour, REGION_KEYS
                ),
                "slope": F.col("level")
                - value_at_offset("level", -hour // 3, REGION_KEYS),
            }
        )
    )
    is_cold_start = F.isnull("usual_change")
    momentum = [
        _scale_and_clip(F.col(name))
        for name in ("slope", "last_change", "earlier_change")
    ]
    features = [
        _scale_and_clip(F.col("usual_change")),
        _scale_and_clip(
            F.col("last_change") - F.col("usual_last_change"), _MAX_RELATIVE_NOISE
        ),
        _scale_and_clip(F.col("baseline") - F.col("level"), _MAX_RELATIVE_NOISE),
        *(F.when(is_cold_start, feature) for feature in (*momentum, *day_harmonics(3))),
    ]
    samples = (
        drop_block_overlap(windowed)
        .filter("baseline is not null")
        .withColumnRenamed("reading", "actual")
    )
    return samples.select(
        *REGION_KEYS,
        "settlementdate",
        "actual",
        "baseline",
        "level",
        assemble_features(features),
    )


def train(samples: DataFrame, model_dir: str) -> None:
    """Train the model on ``samples`` and save it to ``model_dir``."""
    train_regression(
        samples,
        _scale_and_clip(F.col("actual") - F.col("level")),
        f"{model_dir}/hourly_change",
    )


def predict(samples: DataFrame, model_dir: str) -> DataFrame:
    """Apply the model saved in ``model_dir``."""
    change = (
        linear_score(LinearRegressionModel.load(f"{model_dir}/hourly_change"))
        * _scale_factor()
    )
    return samples.select(
        *REGION_KEYS,
        "settlementdate",
        "actual",
        "baseline",
        (F.col("level") + change).alias("predicted"),
    )


def forecast(
    demand: DataFrame, model_dir: str, cutoff: TimestampLike = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data up to the cutoff, save the model, then reload it to predict every later reading."""
    samples = materialize(build_features(demand), "hour-ahead-cases")
    is_training = F.col("settlementdate") <= timestamp_literal(cutoff)
    train(samples.filter(is_training), model_dir)
    return predict(samples.filter(~is_training), model_dir)


def _scale_factor() -> Column:
    return F.greatest(F.abs("level"), F.lit(1.0))


def _scale_and_clip(megawatts: Column, limit: float = _MAX_RELATIVE_CHANGE) -> Column:
    return clip_feature(megawatts / _scale_factor(), limit)
