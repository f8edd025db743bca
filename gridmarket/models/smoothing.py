"""Exponential smoothing. Each value depends on all earlier ones, so each series is processed in bounded chunks."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.defaults import TRAINING_CUTOFF
from gridmarket.functions.clock import (
    STEPS_PER_DAY,
    STEPS_PER_WEEK,
    TimestampLike,
    to_step_number,
    step_to_timestamp,
)
from gridmarket.functions.columns import collect_sorted_list
from gridmarket.functions.numeric import int_div
from gridmarket.operators.blocks import BLOCK_STEPS
from gridmarket.operators.joins import join_per_series
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.sources.folders import (
    list_names,
    materialize,
    new_scratch_path,
    write_table,
)

# Each span outputs one row per prediction, plus one row that holds only the region's state.
_SPAN_SCHEMA = (
    "regionid string, step long, actual double, predicted double, state array<double>"
)


def seasonal_smoothing(
    demand: DataFrame,
    level_gain: float = 0.5,
    season_gain: float = 0.1,
    span_steps: int = 26 * STEPS_PER_WEEK,
) -> DataFrame:
    """Forecast one step ahead from a level plus a seasonal offset per time of day, updating both after each error.

    A region's first 24 hours initialize the state. Its history is then processed in spans of ``span_steps``: all
    regions process one span in parallel, and their states are checkpointed to shared storage for the next span.
    """
    if span_steps < STEPS_PER_DAY:
        raise ValueError("A span must hold the whole first day")

    def process_span(
        key: tuple, readings: pd.DataFrame, previous_state: pd.DataFrame
    ) -> pd.DataFrame:
        state = None if previous_state.empty else previous_state["state"].iloc[0]
        return _smooth_span(
            readings.sort_values("step"), state, level_gain, season_gain
        ).assign(regionid=key[0])

    spark = demand.sparkSession
    start_steps = materialize(
        demand.groupBy(*REGION_KEYS).agg(F.min("step").alias("start")), "series-starts"
    )
    with_start = join_per_series(demand, start_steps, REGION_KEYS)
    span = int_div(F.col("step") - F.col("start"), span_steps).alias("span")
    spans_dir = new_scratch_path(spark, "smoothing-spans")
    partitioned = write_table(
        with_start.select(*REGION_KEYS, "step", "reading", span), spans_dir, "span"
    )

    results = [spark.createDataFrame([], _SPAN_SCHEMA).limit(0)]
    for span_id in sorted(
        int(name.removeprefix("span="))
        for name in list_names(spark, spans_dir, "span=*")
    ):
        readings = partitioned.where(F.col("span") == span_id)
        states = results[-1].where(F.isnull("step")).select(*REGION_KEYS, "state")
        smoothed = (
            readings.groupBy(*REGION_KEYS)
            .cogroup(states.groupBy(*REGION_KEYS))
            .applyInPandas(process_span, _SPAN_SCHEMA)
        )
        results.append(materialize(smoothed, "smoothing-state"))
    predictions = reduce(DataFrame.unionByName, results).where(F.isnotnull("step"))
    return predictions.select(
        *REGION_KEYS,
        step_to_timestamp("step").alias("settlementdate"),
        "actual",
        "predicted"
    )


def tune_smoothing(
    prices: DataFrame,
    alpha_percents: Sequence[int] = range(10, 101, 10),
    cutoff: TimestampLike = TRAINING_CUTOFF,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Compute the train and test MAE of simple exponential smoothing per region and alpha, and flag the best alpha.

    The level after a block of n readings is ``(1 - alpha) ** n`` times the level before it, plus the level that the
    block would reach from zero. These two terms are computed for all blocks in parallel, a prefix scan over them gives
    each block its initial level, and the blocks are then scored in parallel.
    """
    is_training = F.col("is_training")
    blocks = (
        prices.withColumn("is_training", F.col("step") <= to_step_number(cutoff))
        .groupBy(*REGION_KEYS, int_div("step", block_steps), is_training)
        .agg(
            F.min("step").alias("step"),
            collect_sorted_list("reading", "step").alias("values"),
        )
    )

    def accumulate_error(acc: Column, reading: Column) -> Column:
        level, total_error = acc[0], acc[1]
        return F.array(
            _update_level(level, reading), total_error + F.abs(reading - level)
        )

    scored = (
        blocks.join(
            _compute_initial_levels(blocks, alpha_percents), [*REGION_KEYS, "step"]
        )
        .select(*REGION_KEYS, is_training, "values", F.inline("openings"))
        .withColumns(
            {
                "n": F.size("values"),
                "miss": F.aggregate(
                    "values", F.array("opening", F.lit(0.0)), accumulate_error
                )[1],
            }
        )
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    # The first reading only initializes the level, so it is excluded from the error count.
    errors = scored.groupBy(*REGION_KEYS, "alpha_pct").agg(
        F.try_divide(sum_if("miss", is_training), sum_if("n", is_training) - 1).alias(
            "train_mae"
        ),
        (sum_if("miss", ~is_training) / sum_if("n", ~is_training)).alias("test_mae"),
    )
    rank_window = Window.partitionBy(*REGION_KEYS).orderBy(
        F.round("train_mae", 6), "alpha_pct"
    )
    return errors.where("train_mae is not null").withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def _update_level(level: Column, reading: Column) -> Column:
    return level + (reading - level) * F.col("alpha_pct") / 100


def _compute_initial_levels(
    blocks: DataFrame, alpha_percents: Sequence[int]
) -> DataFrame:
    """Compute each block's initial level for each alpha. The window collects only two numbers per block of a region."""
    block_summary = F.struct(
        F.pow(1 - F.col("alpha_pct") / 100, F.size("values")).alias("kept"),
        F.aggregate("values", F.lit(0.0), _update_level).alias("added"),
    )
    step_window = Window.partitionBy(*REGION_KEYS, "alpha_pct").orderBy("step")
    initial_level = F.aggregate(
        F.collect_list(block_summary).over(
            step_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first(F.col("values")[0]).over(step_window),
        lambda level, summary: level * summary["kept"] + summary["added"],
    )
    return (
        blocks.withColumn("alpha_pct", F.explode(F.lit(list(alpha_percents))))
        .withColumn("opening", initial_level)
        .groupBy(*REGION_KEYS, "step")
        .agg(F.collect_list(F.struct("alpha_pct", "opening")).alias("openings"))
    )


def _smooth_span(
    readings: pd.DataFrame,
    state: np.ndarray | None,
    level_gain: float,
    season_gain: float,
) -> pd.DataFrame:
    """Smooth one span of one region. The state is the level followed by the seasonal offsets."""
    steps = readings["step"].to_numpy()
    values = readings["reading"].to_numpy()
    if state is None:
        in_warm_up = steps < steps[0] + STEPS_PER_DAY
        state = np.zeros(1 + STEPS_PER_DAY)
        state[0] = values[in_warm_up].mean()
        state[1 + steps[in_warm_up] % STEPS_PER_DAY] = values[in_warm_up] - state[0]
        steps = steps[~in_warm_up]
        values = values[~in_warm_up]
    level, *offsets = state.tolist()
    predicted = []
    for slot, actual in zip((steps % STEPS_PER_DAY).tolist(), values.tolist()):
        predicted.append(level + offsets[slot])
        error = actual - predicted[-1]
        level += level_gain * error
        offsets[slot] += season_gain * error
    predictions = pd.DataFrame(
        {
            "step": pd.array(steps, "Int64"),
            "actual": values,
            "predicted": np.array(predicted),
        }
    )
    return predictions.reindex(range(len(steps) + 1)).assign(
        state=[*[None] * len(steps), [level, *offsets]]
    )
