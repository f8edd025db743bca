"""Point-in-time day-ahead forecasts, refitted at each midnight using only the data published by then.

Each run models a series as a robust daily profile over the last two weeks (weekday or weekend, to match the forecast
day) plus the deviation from that profile in the last few hours, which decays over the day.

``run`` identifies a midnight, in days since step 0. A single job fits any number of runs. Each series is partitioned
into blocks of runs, and a task replays a block's publications in order, which avoids duplicating readings per run.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridmarket.functions.clock import (
    MICROSECOND,
    STEP,
    STEPS_PER_DAY,
    microseconds_between,
    step_of,
    step_to_timestamp,
)
from gridmarket.functions.numeric import ceil_div, is_finite, nan_to_null, int_div
from gridmarket.models.profiles import fit_profiles
from gridmarket.operators.packing import pack_versions, merge_packed_versions
from gridmarket.operators.readings import SERIES_KEYS, filter_valid_versions

PROFILE_DAYS = 14
HALF_LIFE_STEPS = STEPS_PER_DAY
BLOCK_DAYS = 112

_BLOCK_KEYS = ("block", *SERIES_KEYS)


def published_versions(metrics: DataFrame) -> DataFrame:
    """Group ``union_metrics`` rows into ``steps`` and ``readings`` by the first ``run`` in which each version is visible.

    Each run has one row per series and block of days with new versions. ``n_new`` counts previously unseen steps.
    """
    visible_from = step_of(F.greatest("settlementdate", "lastchanged"), MICROSECOND)
    first_run = ceil_div(visible_from, STEPS_PER_DAY * STEP // MICROSECOND)
    schema = "metric string, regionid string, run long, steps array<long>, readings array<double>, n_new long"
    return _group_by_block(metrics, first_run).applyInArrow(_split_by_run, schema)


def get_final_daily_readings(metrics: DataFrame) -> DataFrame:
    """Return the final version of the 288 ``readings`` per series and ``day``, starting at midnight; NaN if missing."""
    schema = "metric string, regionid string, day long, readings array<double>"
    return _group_by_block(metrics, F.lit(0)).applyInArrow(_split_by_day, schema)


def live_series(versions: DataFrame) -> DataFrame:
    """Return the series each ``run`` forecasts (those with a reading under a day old) and their running reading counts."""
    # Window partitions stay small: one row per day of a series.
    cumulative_window = Window.partitionBy(*SERIES_KEYS).orderBy("run")
    counts = versions.groupBy("run", *SERIES_KEYS).agg(
        F.sum(F.sum("n_new")).over(cumulative_window).alias("n_known"),
        (ceil_div(F.max(F.array_max("steps")), STEPS_PER_DAY) == F.col("run")).alias(
            "is_live"
        ),
    )
    return counts.filter("is_live").drop("is_live")


def fit(
    versions: DataFrame,
    live: DataFrame,
    first_run: int,
    last_run: int,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Fit models for the ``live`` series, whose runs must all be between ``first_run`` and ``last_run``.

    Each model has one row per time of day, identified by ``slot`` (1 to 288).
    """

    def get_block_id(run: Column) -> Column:
        """Map a run to its block. Block 0 holds all history before the first run."""
        return int_div(F.greatest(run - first_run + block_days, F.lit(0)), block_days)

    run = F.col("run")
    published, fit_requests = (
        df.withColumn("block", get_block_id(run))
        for df in (versions.filter(run <= last_run), live)
    )
    target_blocks = F.sequence(
        "block", get_block_id(F.least(run + PROFILE_DAYS - 1, F.lit(last_run)))
    )
    recent = (
        published.withColumn("block", F.explode(target_blocks))
        .filter("block > 0")
        .drop("n_new")
    )
    events = recent.unionByName(
        _build_initial_states(published, fit_requests)
    ).unionByName(fit_requests, allowMissingColumns=True)
    models = events.groupBy(*_BLOCK_KEYS).applyInArrow(
        _fit_block,
        "metric string, regionid string, run long, n_known long, "
        "baseline array<double>, usual array<double>, departure double",
    )
    return models.select("*", F.posexplode("usual").alias("index", "value")).select(
        run,
        (F.col("index") + 1).cast("long").alias("slot"),
        *SERIES_KEYS,
        "n_known",
        nan_to_null(F.get("baseline", "index")).alias("baseline"),
        nan_to_null("value").alias("usual"),
        "departure",
    )


def predict(models: DataFrame) -> DataFrame:
    """Return 288 forecasts per model. ``baseline`` is the latest known reading at that time of day, regardless of age."""
    prediction = F.col("usual") + F.col("departure") * F.pow(
        F.lit(0.5), F.col("slot") / HALF_LIFE_STEPS
    )
    midnight = F.col("run") * STEPS_PER_DAY
    return models.select(
        step_to_timestamp(midnight).alias("issued_at"),
        *SERIES_KEYS,
        step_to_timestamp(midnight + F.col("slot")).alias("settlementdate"),
        "n_known",
        "baseline",
        F.coalesce(
            F.when(is_finite(prediction), prediction), "baseline", F.lit(0.0)
        ).alias("predicted"),
    )


def _group_by_block(metrics: DataFrame, source: Column) -> GroupedData:
    """Pack versions and group them by series and block of days. Deduplication is per step and ``source``."""
    versions = filter_valid_versions(
        metrics.filter(F.col("lastchanged").isNotNull()), "reading"
    ).withColumns(
        {
            "block": int_div("step", BLOCK_DAYS * STEPS_PER_DAY),
            "source": source,
            "published": microseconds_between("settlementdate", "lastchanged"),
        }
    )
    return pack_versions(versions, _BLOCK_KEYS).groupBy(*_BLOCK_KEYS)


def _build_initial_states(published: DataFrame, fit_requests: DataFrame) -> DataFrame:
    """For each block with runs to fit, return the latest reading per time of day from all earlier blocks, as run -1."""
    exploded = published.select(
        *_BLOCK_KEYS,
        "run",
        F.inline(F.arrays_zip("steps", "readings")).alias("step", "reading"),
    )
    by_slot = exploded.groupBy(
        (F.col("step") % STEPS_PER_DAY).alias("slot"), *_BLOCK_KEYS
    )
    latest_by_slot = by_slot.agg(
        F.max(F.struct("step", "run", "reading")).alias("newest")
    )
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(STEPS_PER_DAY - 1))).alias("slot")
    requested_slots = (
        fit_requests.select(*_BLOCK_KEYS)
        .distinct()
        .select("*", all_slots, F.lit(True).alias("is_asked"))
    )
    preceding_window = (
        Window.partitionBy("slot", *SERIES_KEYS)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_by_slot.unionByName(requested_slots, allowMissingColumns=True)
        .withColumn("newest", F.max("newest").over(preceding_window))
        .filter("is_asked")
        .groupBy(*_BLOCK_KEYS)
        .agg(F.collect_list("newest").alias("newest"))
        .withColumns(
            {
                "run": F.lit(-1),
                "steps": F.col("newest.step"),
                "readings": F.col("newest.reading"),
            }
        )
        .drop("newest")
    )


def _split_by_run(packs: pa.Table) -> pa.Table:
    versions = merge_packed_versions(packs["versions"].to_pylist())
    is_new = np.append(True, np.diff(versions["step"]) > 0)
    order = np.argsort(versions["source"], kind="stable")
    runs, starts = np.unique(versions["source"][order], return_index=True)
    offsets = np.append(starts, len(order))
    steps, readings = (
        pa.ListArray.from_arrays(offsets, versions[name][order])
        for name in ("step", "reading")
    )
    return _build_series_table(
        packs,
        run=runs,
        steps=steps,
        readings=readings,
        n_new=np.add.reduceat(is_new[order], starts),
    )


def _split_by_day(packs: pa.Table) -> pa.Table:
    versions = merge_packed_versions(packs["versions"].to_pylist())
    days, day_indices = np.unique(
        versions["step"] // STEPS_PER_DAY, return_inverse=True
    )
    readings = np.full((len(days), STEPS_PER_DAY), np.nan)
    readings[day_indices, versions["step"] % STEPS_PER_DAY] = versions["reading"]
    return _build_series_table(packs, day=days, readings=_to_list_array(readings))


def _fit_block(events: pa.Table) -> pa.Table:
    """Replay a block's versions in run order. A row with ``n_known`` triggers a fit after its run's versions are applied."""
    events = events.sort_by(
        [("run", "ascending"), ("n_known", "ascending")], null_placement="at_start"
    )
    fit_requests = events.filter(events["n_known"].is_valid())
    runs = fit_requests["run"].to_numpy()
    first_day, end_day = (runs[0] - PROFILE_DAYS, runs[-1]) if len(runs) else (0, 0)
    current_readings = np.full((end_day - first_day, STEPS_PER_DAY), np.nan)
    latest_steps = np.full(STEPS_PER_DAY, -1)
    latest_readings = np.full(STEPS_PER_DAY, np.nan)
    snapshots, baselines = [], []
    for run, steps, readings in zip(
        events["run"].to_numpy(), events["steps"], events["readings"]
    ):
        if not steps.is_valid:
            snapshots.append(current_readings[: run - first_day][-PROFILE_DAYS:].copy())
            baselines.append(latest_readings.copy())
            continue
        steps = steps.values.to_numpy()
        readings = readings.values.to_numpy()
        days, slots = np.divmod(steps - 1, STEPS_PER_DAY)
        in_range = (first_day <= days) & (days < end_day)
        is_latest = steps >= latest_steps[slots]
        current_readings[days[in_range] - first_day, slots[in_range]] = readings[
            in_range
        ]
        latest_steps[slots[is_latest]], latest_readings[slots[is_latest]] = (
            steps[is_latest],
            readings[is_latest],
        )
    profiles, deviation = fit_profiles(
        np.reshape(snapshots, (-1, PROFILE_DAYS, STEPS_PER_DAY)), runs
    )
    model = {
        "baseline": _to_list_array(baselines),
        "usual": _to_list_array(profiles),
        "departure": deviation,
    }
    return _build_series_table(
        events, run=runs, n_known=fit_requests["n_known"], **model
    )


def _to_list_array(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.float64()))


def _build_series_table(group: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{name: pa.repeat(group[name][0], n_rows) for name in SERIES_KEYS}, **columns}
    )
