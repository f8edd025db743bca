"""Bound the input size per task, so that the task count grows with the data while the task size stays fixed.

Market tables take about six bytes per row in Parquet but over a hundred in a sort or hash table. Spark sizes tasks by
compressed bytes, so with the defaults each task would have to hold or spill gigabytes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gridmarket.session import session_settings, get_shuffle_partitions
from gridmarket.sources.folders import materialize, get_total_file_size

# About a million rows.
TASK_BYTES = 8 << 20


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate one task per ``TASK_BYTES`` of input files, with the session's shuffle partition count as a minimum."""
    return max(
        _task_count_by_size(*inputs), get_shuffle_partitions(inputs[0].sparkSession)
    )


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Size scans and shuffles within the block to one task per ``TASK_BYTES`` of input files.

    This overrides session settings, unless the files fit in one task, and affects only actions run inside the block.
    """
    spark = inputs[0].sparkSession
    n_tasks = _task_count_by_size(*inputs)
    settings = {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.shuffle.partitions": str(
            max(n_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    with session_settings(spark, settings if n_tasks > 1 else {}):
        yield


def materialize_bounded(rows: DataFrame, purpose: str) -> DataFrame:
    """Run ``materialize`` with task sizes limited by ``bounded_tasks``."""
    with bounded_tasks(rows):
        return materialize(rows, purpose)


def _task_count_by_size(*inputs: DataFrame) -> int:
    files = {uri for df in inputs for uri in df.inputFiles()}
    return math.ceil(get_total_file_size(inputs[0].sparkSession, files) / TASK_BYTES)
