"""Resumable backfill that extracts the full history of all regions into one CSV partition per month."""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.clock import year_month
from gridmarket.operators.readings import INTERVAL
from gridmarket.operators.selection import exclude_intervention
from gridmarket.plans.extraction import merge_with_tie_breaker, read_demand, read_prices
from gridmarket.sources.catalog import DISPATCH_PRICE
from gridmarket.sources.csv_files import csv_writer, read_csv
from gridmarket.sources.folders import (
    exists,
    new_scratch_path,
    qualified_uri,
    read_marker,
    scratch_space,
    write_note,
    write_table,
)

logger = logging.getLogger(__name__)

_COLUMNS = (*INTERVAL, "rrp", "totaldemand")


def backfill(
    spark: SparkSession, data_dir: str, output_dir: str, months_per_job: int = 12
) -> dict[int, int]:
    """Write ``<output_dir>/months/ym=<month>`` for each incomplete month, and return the row count of every month.

    A month is complete once its partition has a marker file, which is written after the data files. A partition without
    a marker is overwritten. ``months_per_job`` trades the work lost on an interruption against the number of jobs. The
    tables are joined once for all jobs. An output directory is tied to one data directory; any other raises an error.
    """
    _claim_output_dir(spark, data_dir, output_dir)
    months_df = (
        read_prices(spark, data_dir)
        .select(year_month("settlementdate").alias("ym"))
        .distinct()
        .dropna()
    )
    markers = {
        row.ym: read_marker(spark, _marker_path(output_dir, row.ym))
        for row in months_df.collect()
    }
    rows_by_month = {
        month: marker["n_rows"] for month, marker in markers.items() if marker
    }
    pending_months = sorted(markers.keys() - rows_by_month.keys())
    with scratch_space(spark):
        jobs = list(batched(pending_months, months_per_job))
        merged_df = _materialize_merged_rows(spark, data_dir, jobs) if jobs else None
        for job_index, months in enumerate(jobs):
            written_counts = _write_months(
                merged_df.filter(F.col("job") == job_index), months, output_dir
            )
            for month, n_rows in written_counts.items():
                write_note(spark, _marker_path(output_dir, month), {"n_rows": n_rows})
                logger.info("Wrote %d rows for month %d", n_rows, month)
            rows_by_month |= written_counts
    return dict(sorted(rows_by_month.items()))


def read_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all monthly partitions, including the ``ym`` partition column."""
    schema = (
        DISPATCH_PRICE.schema([*INTERVAL, "rrp"])
        .add("totaldemand", "double")
        .add("ym", "integer")
    )
    path = f"{output_dir}/months"
    return (
        read_csv(spark, path, schema)
        if exists(spark, path)
        else spark.createDataFrame([], schema)
    )


def _claim_output_dir(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    source = {"data_dir": qualified_uri(spark, data_dir)}
    recorded_source = read_marker(spark, f"{output_dir}/source.json")
    if recorded_source is None:
        write_note(spark, f"{output_dir}/source.json", source)
    elif recorded_source != source:
        raise ValueError(
            f"{output_dir} holds a backfill of {recorded_source['data_dir']}, not of {data_dir}"
        )


def _materialize_merged_rows(
    spark: SparkSession, data_dir: str, jobs: Sequence[Sequence[int]]
) -> DataFrame:
    """Materialize the jobs' merged rows, partitioned by ``job``, so neither a job nor its sort recomputes the join."""
    first_month, last_month = (
        datetime(*divmod(month, 100), day=1) for month in (jobs[0][0], jobs[-1][-1])
    )
    months = [month for job in jobs for month in job]
    price_df, demand_df = (
        exclude_intervention(read_fn(spark, data_dir, (first_month, last_month)))
        .filter(year_month("settlementdate").isin(months))
        .drop("intervention")
        for read_fn in (read_prices, read_demand)
    )
    merged_df = merge_with_tie_breaker(price_df, demand_df).withColumn(
        "ym", year_month("settlementdate")
    )
    job_index = sum(((F.col("ym") >= job[0]).cast("int") for job in jobs[1:]), F.lit(0))
    return write_table(
        merged_df.withColumn("job", job_index),
        new_scratch_path(spark, "merged-months"),
        "job",
    )


def _write_months(
    merged_df: DataFrame, months: Sequence[int], output_dir: str
) -> dict[int, int]:
    ym = F.col("ym")
    sorted_df = merged_df.orderBy(ym, *INTERVAL, "tie_breaker")
    observation = Observation()
    observed_df = sorted_df.observe(
        observation, *(F.count_if(ym == month).alias(str(month)) for month in months)
    )
    output_df = observed_df.select(
        *(F.col(name).alias(name.upper()) for name in _COLUMNS), ym
    )
    writer = (
        csv_writer(output_df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("ym").save(f"{output_dir}/months")
    return {int(month): n_rows for month, n_rows in observation.get.items()}


def _marker_path(output_dir: str, month: int) -> str:
    return f"{output_dir}/months/ym={month}/_finished.json"
