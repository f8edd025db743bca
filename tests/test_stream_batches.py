"""Tests that streaming queries send small Arrow batches to Python, since one row may hold an entire group."""

import pyarrow as pa

from gridmarket.sources.catalog import DISPATCH_PRICE, read_table_stream
from gridmarket.streaming.sink import read_committed_rows, start_append_stream
from tests.costs import N_STEPS


def test_stream_limits_arrow_batch_size(spark, steady_dir, tmp_path):
    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    stream_df = read_table_stream(spark, steady_dir, DISPATCH_PRICE)
    start_append_stream(
        stream_df.mapInArrow(count_batch_rows, "n long"), str(tmp_path)
    ).awaitTermination()
    batch_sizes = [
        row.n for row in read_committed_rows(spark, str(tmp_path), "n long").collect()
    ]
    assert sum(batch_sizes) == N_STEPS and max(batch_sizes) <= 500
