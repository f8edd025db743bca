"""Ingest reports from the landing directory and read a table by name in a single call."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmarket.functions.clock import TimestampLike
from gridmarket.sources.catalog import SchemaError, get_time_series_table
from gridmarket.sources.monthly import scan_table
from gridmarket.streaming import ingest


def fetch_table(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    table_name: str,
    start: TimestampLike,
    end: TimestampLike,
    columns: Sequence[str] | None = None,
    allowed_values: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Ingest new reports into the store and return DISPATCHPRICE or DISPATCHREGIONSUM rows in ``(start, end]``.

    All accepted lines of both tables are ingested regardless of the request, so later calls only need to read them.
    ``allowed_values`` maps filter columns, which need not be selected, to the values to keep. Table and column names
    are validated before anything is ingested.
    """
    table = get_time_series_table(table_name)
    if table not in [target for target, _ in ingest.TARGETS.values()]:
        raise SchemaError(f"{table_name} is not loaded from dispatch reports")
    table.schema([name.lower() for name in (*(columns or ()), *(allowed_values or ()))])
    ingest.ingest(spark, landing_dir, store_dir)
    return scan_table(spark, store_dir, table_name, start, end, columns, allowed_values)
