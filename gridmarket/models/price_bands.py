"""An hour-ahead price forecast with an 80 percent prediction interval.

A linear model pooled across all regions predicts the price after clipping spikes and large negative prices. The three
percentiles are that prediction plus the percentiles of its unclipped historical errors, computed separately for each
market condition, so the quantiles cannot cross.
"""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.defaults import SPIKE_PRICE, TRAINING_CUTOFF
from gridmarket.features.seasonal import day_harmonics, level_an_hour_ago, with_usual
from gridmarket.functions.clock import (
    STEPS_PER_HOUR,
    STEPS_PER_WEEK,
    TimestampLike,
    timestamp_literal,
)
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import clip, shrink_to_prior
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
from gridmarket.sources.folders import materialize, write_table

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
PRIOR_SAMPLE_SIZE = 50

_MIN_NORMAL_PRICE = -150.0


def build_features(paired_readings: DataFrame) -> DataFrame:
    """Build features for each price with a one-hour lag value (``baseline``), using only data up to that lag."""
    hour, level = STEPS_PER_HOUR, F.col("level")
    windowed = (
        add_block_overlap(paired_readings, before=STEPS_PER_WEEK + 2 * hour)
        .withColumn("price", _clip_price(F.col("rrp")))
        .withColumn("level", level_an_hour_ago("price", REGION_KEYS))
        .transform(with_usual, REGION_KEYS, "price")
        .withColumns(
            {
                "baseline": value_at_offset("rrp", -hour, REGION_KEYS),
                "usual_before": value_at_offset("usual_price", -hour, REGION_KEYS),
                "level_before": value_at_offset("level", -hour, REGION_KEYS),
                "last_demand": value_at_offset("totaldemand", -hour, REGION_KEYS),
                "earlier_demand": value_at_offset(
                    "totaldemand", -3 * hour // 2, REGION_KEYS
                ),
            }
        )
    )
    is_cold_start = ~all_not_null("usual_price", "usual_before")
    is_extreme = F.col("baseline") != _clip_price(F.col("baseline"))
    trend = [
        clip_feature(level - F.col("level_before"), 60.0),
        clip_feature(F.try_divide("last_demand", "earlier_demand") - 1, 0.15),
    ]
    features = [
        F.col("usual_price") - F.col("usual_before"),
        F.col("usual_price") - level,
        F.when(is_extreme, F.coalesce("usual_price", "level_before") - level),
        clip_feature(F.col("baseline") - level, 20.0),
        *trend,
        *(F.when(is_cold_start, feature) for feature in (*trend, *day_harmonics(3))),
    ]
    conditions = (
        F.when(is_extreme, "extreme")
        .when(is_cold_start, "new")
        .when(level < 0, "negative")
        .otherwise("calm")
    )
    samples = (
        drop_block_overlap(windowed)
        .filter(all_not_null("rrp", "baseline"))
        .withColumnRenamed("rrp", "actual")
    )
    return samples.select(
        *REGION_KEYS,
        "settlementdate",
        "actual",
        "baseline",
        level,
        conditions.alias("conditions"),
        assemble_features(features),
    )


def train(
    samples: DataFrame, model_dir: str, prior_sample_size: int = PRIOR_SAMPLE_SIZE
) -> None:
    """Train the clipped-price model, compute its error percentiles, and save both to ``model_dir``.

    Each condition's percentiles are shrunk toward the overall percentiles, weighted as ``prior_sample_size`` samples.
    """
    train_regression(
        samples,
        _clip_price(F.col("actual")) - F.col("level"),
        f"{model_dir}/price_change",
    )
    errors = samples.select(
        (F.col("actual") - _expected_price(model_dir)).alias("error"),
        F.explode(F.array("conditions", F.lit("all"))).alias("conditions"),
    )
    offsets = errors.groupBy("conditions").agg(
        F.count("*").alias("n_errors"),
        F.percentile_approx("error", list(PERCENTILES.values())).alias("offsets"),
    )
    error_percentiles = write_table(offsets, f"{model_dir}/error_percentiles")
    prior_offsets = F.lit(
        next(
            (
                row.offsets
                for row in error_percentiles.filter("conditions = 'all'").collect()
            ),
            [0.0],
        )
    )
    shrunk_offsets = shrink_to_prior(
        "offsets", "n_errors", prior_offsets, prior_sample_size
    )
    write_table(
        error_percentiles.withColumn("offsets", shrunk_offsets), f"{model_dir}/offsets"
    )


def predict(samples: DataFrame, model_dir: str) -> DataFrame:
    """Apply the model saved in ``model_dir``."""
    # Safe to collect: there is one row for each of the few market conditions.
    by_condition = {
        row.conditions: row
        for row in samples.sparkSession.read.parquet(f"{model_dir}/offsets").collect()
    }
    offsets = F.lit(
        by_condition.pop("all").offsets if by_condition else [0.0] * len(PERCENTILES)
    )
    for condition, row in by_condition.items():
        offsets = F.when(
            F.col("conditions") == condition, F.lit(row.offsets)
        ).otherwise(offsets)
    quantiles = [
        (F.col("expected") + offsets[index]).alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    scored = samples.withColumn("expected", _expected_price(model_dir))
    return scored.select(
        *REGION_KEYS, "settlementdate", "actual", "baseline", *quantiles
    )


def forecast(
    paired_readings: DataFrame, model_dir: str, cutoff: TimestampLike = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data up to the cutoff, save the model, and predict ``p10``, ``p50`` and ``p90`` for every later price."""
    samples = materialize(build_features(paired_readings), "price-band-cases")
    is_training = F.col("settlementdate") <= timestamp_literal(cutoff)
    train(samples.filter(is_training), model_dir)
    return predict(samples.filter(~is_training), model_dir)


def _clip_price(price: Column) -> Column:
    return clip(price, _MIN_NORMAL_PRICE, SPIKE_PRICE)


def _expected_price(model_dir: str) -> Column:
    return F.col("level") + linear_score(
        LinearRegressionModel.load(f"{model_dir}/price_change")
    )
