"""Nightly forecasting workflow: run once per midnight, log the issued forecasts and backfill missed runs."""

import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY, step_of, step_to_timestamp
from gridmarket.functions.numeric import nan_to_null, int_div
from gridmarket.models import nightly
from gridmarket.operators.readings import SERIES_KEYS, union_metrics
from gridmarket.sources.folders import (
    list_names,
    materialize,
    read_marker,
    scratch_space,
    write_note,
    write_table,
)
from gridmarket.sources.market import MarketData
from gridmarket.sources.sizing import bounded_tasks, estimate_task_count

logger = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "issued_at timestamp_ntz, metric string, regionid string, settlementdate timestamp_ntz, "
    "n_known long, baseline double, predicted double"
)


def run_nightly(
    market: MarketData,
    store_dir: str,
    first: date = date.min,
    last: date = date.max,
    runs_per_job: int = 366,
) -> list[date]:
    """Execute the pending start-of-day runs from ``first`` to ``last`` inclusive, and return their dates.

    Each run uses only data published by its midnight, so a backfill gives the same result as an on-time run. For live
    tables, pass today as ``last``. Each job writes its models and forecasts to its own directories, then a completion
    marker listing its runs, so earlier runs are never modified and the output of an interrupted job is ignored.
    """
    spark = market.spark
    finished_runs = {
        run for runs in _list_finished_jobs(spark, store_dir).values() for run in runs
    }
    published = _read_published_rows(market)
    with scratch_space(spark), bounded_tasks(published):
        versions = materialize(
            nightly.published_versions(published), "published-versions"
        )
        active_series = nightly.live_series(versions).filter(
            F.col("run").between(_date_to_run(first), _date_to_run(last))
        )
        active_series = materialize(active_series, "live-series")
        pending_runs = sorted(
            {row.run for row in active_series.select("run").distinct().collect()}
            - finished_runs
        )
        for runs in batched(pending_runs, runs_per_job):
            job = f"from-{_run_to_date(runs[0])}"
            models = nightly.fit(
                versions,
                active_series.filter(F.col("run").isin(*runs)),
                runs[0],
                runs[-1],
            )
            write_table(
                nightly.predict(write_table(models, f"{store_dir}/models/{job}")),
                f"{store_dir}/log/{job}",
            )
            write_note(
                spark,
                f"{store_dir}/finished/{job}",
                {"days": [_run_to_date(run).isoformat() for run in runs]},
            )
            logger.info("Finished %d runs from %s", len(runs), _run_to_date(runs[0]))
    return [_run_to_date(run) for run in pending_runs]


def read_forecast_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the forecasts of all finished runs."""
    log_paths = [
        f"{store_dir}/log/{job}" for job in _list_finished_jobs(spark, store_dir)
    ]
    return spark.read.schema(_LOG_SCHEMA).parquet(*log_paths)


def with_actuals(forecast_log: DataFrame, market: MarketData) -> DataFrame:
    """Add an ``actual`` column to the output of ``read_forecast_log``: the value after all revisions, or null if missing.

    The join key uses the day rather than the interval, so a run's rows stay together in the shuffle and compress well.
    """
    step = F.col("step")
    join_keys = ["day", *SERIES_KEYS]
    keyed_log = forecast_log.withColumn("step", step_of("settlementdate")).withColumn(
        "day", int_div(step, STEPS_PER_DAY)
    )
    repartitioned = keyed_log.drop("settlementdate").repartition(
        estimate_task_count(forecast_log), *join_keys
    )
    joined = repartitioned.join(
        nightly.get_final_daily_readings(_read_published_rows(market)).hint("merge"),
        join_keys,
        "left",
    ).withColumns(
        {
            "settlementdate": step_to_timestamp(step),
            "actual": nan_to_null(
                F.get("readings", (step % STEPS_PER_DAY).cast("int"))
            ),
        }
    )
    return joined.select(*forecast_log.drop("predicted").columns, "actual", "predicted")


def _read_published_rows(market: MarketData) -> DataFrame:
    return union_metrics(market.price_rows(), market.demand_rows())


def _list_finished_jobs(spark: SparkSession, store_dir: str) -> dict[str, list[int]]:
    markers = {
        job: read_marker(spark, f"{store_dir}/finished/{job}")
        for job in list_names(spark, f"{store_dir}/finished")
    }
    return {
        job: [_date_to_run(date.fromisoformat(day)) for day in marker["days"]]
        for job, marker in markers.items()
        if marker
    }


def _date_to_run(day: date) -> int:
    return day.toordinal() - 1


def _run_to_date(run: int) -> date:
    return date.fromordinal(run + 1)
