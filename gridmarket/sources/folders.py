"""Shared storage utilities: scratch directories, materialized intermediate tables and JSON progress markers.

All access goes through the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a session in one process and without that setting uses a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="gridmarket-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root. It is deleted when the enclosing ``scratch_space`` exits."""
    scratch_path = f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    if (tracked_paths := _scratch_folders.get()) is not None:
        tracked_paths.append(scratch_path)
    return scratch_path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that ``new_scratch_path`` allocated within the block.

    DataFrames are lazy and may read from those directories, so write results inside the block. Blocks may be nested.
    """
    tracked_paths: list[str] = []
    token = _scratch_folders.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_path in tracked_paths:
            file_system, path = _resolve_hadoop_path(spark, scratch_path)
            file_system.delete(path, True)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    require_safe_to_overwrite(spark, path)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows`` (dynamic partition overwrite).

    The rebalance hint avoids small files and splits large partitions across multiple tasks.
    """
    writer = (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_by).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in shared storage. The result survives executor loss and has accurate size statistics."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches of about 1 GiB per core.

    It accepts files of any age; by default Spark ignores files modified more than a week before the newest one.
    """
    batch_bytes = spark.sparkContext.defaultParallelism << 30
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """List the names directly under a directory that match a glob pattern. A missing directory gives an empty list."""
    return list(list_entries(spark, directory, pattern))


def list_entries(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> dict[str, bool]:
    """Like ``list_names``, but map each name to whether it is a directory."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return {}
    statuses = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return dict(
        sorted(
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )
    )


def read_parquet_columns(spark: SparkSession, uris: Sequence[str]) -> list[set[str]]:
    """Return the lower-cased top-level column names of each Parquet file, reading only its footer."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_path = jvm.org.apache.hadoop.fs.Path
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
    skip_row_groups = (
        jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_column_names(uri: str) -> set[str]:
        schema = (
            reader.readFooter(hadoop_conf, to_path(unquote(uri)), skip_row_groups)
            .getFileMetaData()
            .getSchema()
        )
        return set(
            re.findall(r"^  \w+ \S+ ([^\s;]+)", schema.toString().lower(), re.MULTILINE)
        )

    with ThreadPoolExecutor(max_workers=min(64, 1 + len(uris) // 16)) as pool:
        return list(pool.map(read_column_names, uris))


def get_total_file_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at the given percent-encoded URIs."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (to_path(unquote(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, percent-encoded URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")


def encoded_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` without its scheme, percent-encoded to match the file paths that Spark reports."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return f"{uri.getRawAuthority() or ''}{uri.getRawPath()}".rstrip("/")


def require_safe_to_overwrite(spark: SparkSession, directory: str) -> None:
    """Raise if a directory contains anything other than Spark output, so that a mistyped path cannot destroy data."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return
    spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{part-*,_SUCCESS,_temporary,.*.crc,.spark-*,*=*}"
    )
    if len(file_system.listStatus(path, spark_output_filter)) < len(
        file_system.listStatus(path)
    ):
        raise FileExistsError(
            f"{directory} holds files that are not the output of an earlier run"
        )


def read_marker(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a JSON marker file. Return ``None`` if it is missing or truncated, so that its step is rerun."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, note: dict[str, Any]) -> None:
    """Write ``note`` to a small JSON marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
