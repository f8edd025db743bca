"""Batch upserts into the tables of current demand rows and of each model's latest forecasts.

Rejected rows are written to ``<store_dir>/refused/delivery=<name>``. Upserts are idempotent: replaying a batch under
the same name creates no duplicates in the table or in the rejected rows.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.evaluation.forecasts import FRESHNESS, is_usable_forecast
from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import nan_to_null
from gridmarket.sources.catalog import DISPATCH_REGIONSUM, FORECAST_LOG
from gridmarket.sources.folders import write_table
from gridmarket.sources.keyed import KeyedTable


def demand_store(store_dir: str) -> KeyedTable:
    """Return the table of the latest demand row per time, region and intervention flag, even if its value is null."""
    return KeyedTable(
        store_dir,
        DISPATCH_REGIONSUM,
        key=("settlementdate", "regionid", "intervention"),
        precedence=("lastchanged", "totaldemand", "availablegeneration"),
    )


def forecast_store(store_dir: str) -> KeyedTable:
    """Return the table of the latest issued forecast per model, metric, region and interval."""
    key_columns = ("settlementdate", "regionid", "metric", "model_name")
    return KeyedTable(store_dir, FORECAST_LOG, key=key_columns, precedence=FRESHNESS)


def upsert_demand_rows(batch_df: DataFrame, store_dir: str, batch_name: str) -> None:
    """Upsert new, late and revised demand rows. NaN is stored as null, and rows with a null key column are rejected."""
    store = demand_store(store_dir)
    cleaned_df = batch_df.withColumns(
        {name: nan_to_null(name) for name in ("totaldemand", "availablegeneration")}
    )
    _upsert_valid_rows(store, cleaned_df, all_not_null(*store.key), batch_name)


def upsert_forecasts(batch_df: DataFrame, store_dir: str, batch_name: str) -> None:
    """Upsert forecast runs. Invalid rows are rejected, so they never overwrite a stored forecast."""
    _upsert_valid_rows(
        forecast_store(store_dir), batch_df, is_usable_forecast(), batch_name
    )


def _upsert_valid_rows(
    store: KeyedTable, batch_df: DataFrame, is_valid: Column, batch_name: str
) -> None:
    if not re.fullmatch(r"[\w-]+", batch_name):
        raise ValueError(
            f"A delivery's name may hold only letters, digits, '-' and '_', got {batch_name!r}"
        )
    store.source.check(batch_df.schema)
    rejected_df = batch_df.filter(~F.coalesce(is_valid, F.lit(False)))
    write_table(rejected_df, f"{store.folder}/refused/delivery={batch_name}")
    store.merge(batch_df.filter(is_valid))
