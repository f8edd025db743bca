"""Helpers for collecting Spark job metrics, and a clean synthetic dataset to measure jobs on."""

import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from gridmarket.functions.clock import STEP, STEPS_PER_DAY
from tests.rough_market import CUTOFF, DAY, write_market

N_STEPS = 30 * STEPS_PER_DAY
N_READINGS = 2 * N_STEPS
N_FORECASTS = 8 * N_STEPS


@dataclass
class JobMetrics:
    """Shuffle write totals and the maximum task count across the stages of a job."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    widest_stage: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for the Spark actions run inside the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Spark evicts skipped stages from the status store first, so ignore stages that are no longer there.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.widest_stage = max(metrics.widest_stage, stage.numCompleteTasks())


def write_steady_market(data_dir: Path) -> str:
    """Write 30 days of synthetic data for one region, ending two days after the cutoff.

    Four models each forecast every price twice.
    """
    uniform = random.Random(1).uniform
    times = [CUTOFF - 28 * DAY + n * STEP for n in range(N_STEPS)]
    tables = {
        "dispatch_price": [
            (time, "NSW1", round(uniform(0, 99), 2), 0, "FIRM", time) for time in times
        ],
        "dispatch_regionsum": [
            (time, "NSW1", round(uniform(500, 999), 2), 0, 0, time) for time in times
        ],
        "forecast_log": [
            (run, model, "price", "NSW1", time, time + lead * STEP, uniform(0, 99))
            for run, time in enumerate(times[::12])
            for model in "abcd"
            for lead in range(1, 25)
        ],
        "network_regions": [("NSW1", "MAIN")],
    }
    return write_market(data_dir, tables)
