"""Exactly-once ingestion of landed reports into typed tables partitioned by month.

Parsing a data line requires its file's headers, which may be read by another task. The stream therefore only records
newly landed files in a journal under the current load ID, and a batch job then parses just those files, so the cost
scales with the new data only. An interrupted load is rerun together with any files that have landed since, and
overwrites its own partitions.

The store has the layout of a data directory: its two dispatch tables can be read by name and used by the other jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.clock import year_month
from gridmarket.reports.loading import LoadedRecords, load_records
from gridmarket.reports.records import FULL_DISPATCH_RECORDS
from gridmarket.sources.catalog import DISPATCH_PRICE, DISPATCH_REGIONSUM
from gridmarket.sources.folders import (
    list_names,
    new_scratch_path,
    read_marker,
    replace_partitions,
    scratch_space,
    write_note,
    write_table,
)
from gridmarket.sources.landing import read_landed_files, stream_landed_files
from gridmarket.streaming.sink import read_committed_rows, start_append_stream

# Maps each report table name to its target table and value column.
TARGETS = {
    "PRICE": (DISPATCH_PRICE, "rrp"),
    "REGIONSUM": (DISPATCH_REGIONSUM, "totaldemand"),
}


def ingest(spark: SparkSession, landing_dir: str, store_dir: str) -> int:
    """Load the reports that have landed since the last completed run and return the number of files.

    Each table is partitioned by month and load ID and includes ``file_name``. Rows without a timestamp get ``ym`` 0.
    """
    load_id = _next_load_id(spark, store_dir)
    journal_dir = f"{store_dir}/landed"
    landed_files = stream_landed_files(spark, landing_dir).withColumn(
        "load", F.lit(load_id)
    )
    start_append_stream(
        landed_files, journal_dir, partition_by=["load"]
    ).awaitTermination()
    new_files = read_committed_rows(spark, journal_dir, "uri string, load int").filter(
        F.col("load") == load_id
    )
    # Safe to collect: one row per new file, no more than the file listing Spark has just built.
    uris = [row.uri for row in new_files.collect()]
    if uris or load_id == 0:
        with scratch_space(spark):
            lines = read_landed_files(spark, landing_dir, uris)
            _store(
                load_records(
                    lines, FULL_DISPATCH_RECORDS, new_scratch_path(spark, "report-rows")
                ),
                store_dir,
                load_id,
            )
        write_note(
            spark,
            f"{store_dir}/loads/{load_id:09d}.json",
            {"load": load_id, "n_files": len(uris)},
        )
    return len(uris)


def read(spark: SparkSession, store_dir: str) -> LoadedRecords:
    """Return the typed rows (with the value column as ``reading``) and the rejected lines from all loads so far."""
    price, demand = (
        spark.read.schema(
            table.schema().add("file_name", "string").add("ym", "integer")
        )
        .parquet(table.path(store_dir))
        .withColumns({"table_name": F.lit(name), "reading": F.col(value_col)})
        .select(
            "file_name",
            "table_name",
            "settlementdate",
            "regionid",
            "intervention",
            "reading",
            "ym",
        )
        for name, (table, value_col) in TARGETS.items()
    )
    rejected = spark.read.schema(
        "file_name string, reason string, line_text string"
    ).parquet(f"{store_dir}/rejected")
    return LoadedRecords(price.union(demand), rejected.drop("load"))


def summarize_accepted_rows(accepted: DataFrame) -> DataFrame:
    """Return the row count and the minimum and maximum reading per file, table and month."""
    return accepted.groupBy("file_name", "table_name", "ym").agg(
        F.count("*").alias("n_rows"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )


def _next_load_id(spark: SparkSession, store_dir: str) -> int:
    markers = (
        read_marker(spark, f"{store_dir}/loads/{name}")
        for name in list_names(spark, f"{store_dir}/loads")[::-1]
    )
    return next((marker["load"] + 1 for marker in markers if marker), 0)


def _store(records: LoadedRecords, store_dir: str, load: int) -> None:
    partition_cols = {
        "ym": F.coalesce(year_month("settlementdate"), F.lit(0)),
        "load": F.lit(load),
    }
    for name, (table, value_col) in TARGETS.items():
        df = records.accepted.filter(F.col("table_name") == name).withColumnRenamed(
            "reading", value_col
        )
        df = df.select(*table.columns, "file_name")
        replace_partitions(
            df.withColumns(partition_cols), table.path(store_dir), *partition_cols
        )
        if not list_names(df.sparkSession, table.path(store_dir), "ym=*"):
            # Write an empty partition, since a table needs at least one file to be readable.
            write_table(df.limit(0), f"{table.path(store_dir)}/ym=0/load={load}")
    write_table(records.rejected, f"{store_dir}/rejected/load={load}")
