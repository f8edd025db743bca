"""Append-only Parquet sink. Each stream keeps its output table and checkpoint under its store directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmarket.session import ROCKSDB_STATE_SETTINGS, session_settings

# Each row passed to or from a stateful function holds an entire group (about 10 KB), and Spark limits those Arrow
# batches by row count only.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}


def start_append_stream(
    df: DataFrame,
    store_dir: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming query that appends ``df`` to the table in ``store_dir``.

    ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all available data and stops.
    """
    writer = df.writeStream.format("parquet").option(
        "checkpointLocation", f"{store_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so these settings still apply after the block exits.
    with session_settings(
        df.sparkSession, ROCKSDB_STATE_SETTINGS | _SMALL_ARROW_BATCH_SETTINGS
    ):
        return writer.partitionBy(*partition_by).start(table_path(store_dir))


def read_committed_rows(spark: SparkSession, store_dir: str, schema: str) -> DataFrame:
    """Read the rows of all committed micro-batches."""
    return spark.read.schema(schema).parquet(table_path(store_dir))


def table_path(store_dir: str) -> str:
    """Return the path of the output table under ``store_dir``."""
    return f"{store_dir}/rows"
