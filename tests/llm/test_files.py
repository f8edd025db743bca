"""Tests for assigning rows to output files and output files to tasks."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from gridmarket.llm.files import group_by_output_file
from gridmarket.session import session_settings


@pytest.mark.parametrize(("n_files", "files_per_task"), [(5, [1] * 5), (16, [2] * 8)])
def test_files_are_evenly_distributed_across_tasks(spark, n_files, files_per_task):
    def get_partition_id():
        return pa.table({"task": [TaskContext.get().partitionId()]})

    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        left_groups, right_groups = (
            group_by_output_file(spark.range(n_rows), n_files, "id")
            for n_rows in (1000, 10)
        )
        grouped_df = left_groups.applyInArrow(
            lambda table: get_partition_id(), "task long"
        )
        cogrouped_df = left_groups.cogroup(right_groups).applyInArrow(
            lambda left, right: get_partition_id(), "task long"
        )
        for df in (grouped_df, cogrouped_df):
            assert list(Counter(df.collect()).values()) == files_per_task
