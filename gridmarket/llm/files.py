"""Helpers for writing files directly from tasks to shared storage, for formats that have no Spark writer."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gridmarket.session import get_shuffle_partitions
from gridmarket.sources.folders import list_names, qualified_uri, write_table


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Check that an output folder (shared mount, HDFS, S3 or GCS) is empty and return the URI for tasks to write to."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return re.sub(r"^s3[an]:", "s3:", qualified_uri(spark, folder))


def estimate_file_count(
    df: DataFrame, row_bytes: Column, target_file_bytes: int
) -> int:
    """Return the number of files needed to store ``df`` at about ``target_file_bytes`` per file."""
    return max(
        1, math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 0) / target_file_bytes)
    )


def group_by_output_file(df: DataFrame, n_files: int, *keys: str) -> GroupedData:
    """Group rows by a ``file_no`` derived from a hash of the key columns.

    Files are assigned to tasks round-robin. Hash partitioning on ``file_no`` would give some tasks several files and
    others none.
    """
    numbered_df = df.withColumn(
        "file_no", F.pmod(F.xxhash64(*keys), F.lit(n_files)).cast("int")
    )
    return numbered_df.repartitionById(
        min(n_files, get_shuffle_partitions(df.sparkSession)), "file_no"
    ).groupBy("file_no")


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and rename it to ``name`` once the write completes.

    A failed task leaves no partial file visible to readers, and a retried task overwrites the file with the same content.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Trigger the job that writes the files and save their manifest. Its presence marks the folder as complete."""
    return write_table(files, f"{folder}/manifest")


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return ``(file, content)`` for each file in ``folder`` whose name matches the glob ``pattern``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(F.col("_metadata.file_name").alias("file"), "content")
