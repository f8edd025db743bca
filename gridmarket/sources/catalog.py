"""Market table definitions and their declared schemas."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridmarket.functions.clock import (
    Period,
    month_partition_filter,
    get_year_month_range,
)
from gridmarket.sources.folders import exists, file_stream_reader, read_parquet_columns

_TIME = TimestampNTZType()
_TEXT = StringType()
_NUMBER = DoubleType()
_INT, _ID = IntegerType(), LongType()


class SchemaError(ValueError):
    """Raised when a table or column is unknown, missing or of the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table stored at ``<data_dir>/<name>.parquet``, as either a single file or a directory of files."""

    name: str
    columns: Mapping[str, DataType]
    time_column: str | None = None

    def schema(self, columns: Sequence[str] | None = None) -> StructType:
        """Return the declared schema, optionally restricted to ``columns``."""
        unknown_columns = [name for name in columns or () if name not in self.columns]
        if unknown_columns:
            raise SchemaError(f"{self.name} has no column {', '.join(unknown_columns)}")
        return StructType(
            [StructField(name, self.columns[name]) for name in columns or self.columns]
        )

    def check(
        self, actual_schema: StructType, columns: Sequence[str] | None = None
    ) -> None:
        """Raise ``SchemaError`` unless ``actual_schema`` has the declared columns and types. Extra columns are allowed."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema(columns)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"


DISPATCH_PRICE = Table(
    "dispatch_price",
    {
        "settlementdate": _TIME,
        "regionid": _TEXT,
        "rrp": _NUMBER,
        "intervention": _INT,
        "price_status": _TEXT,
        "lastchanged": _TIME,
    },
    time_column="settlementdate",
)
DISPATCH_REGIONSUM = Table(
    "dispatch_regionsum",
    {
        "settlementdate": _TIME,
        "regionid": _TEXT,
        "totaldemand": _NUMBER,
        "intervention": _INT,
        "availablegeneration": _NUMBER,
        "lastchanged": _TIME,
    },
    time_column="settlementdate",
)
RECOVERY_SPLIT = Table(
    "ancillary_recovery_split",
    {
        "effectivedate": _TIME,
        "versionno": _INT,
        "service": _TEXT,
        "paymenttype": _TEXT,
        "customer_portion": _NUMBER,
        "lastchanged": _TIME,
    },
    time_column="effectivedate",
)
FORECAST_LOG = Table(
    "forecast_log",
    {
        "run_id": _ID,
        "model_name": _TEXT,
        "metric": _TEXT,
        "regionid": _TEXT,
        "issued_at": _TIME,
        "settlementdate": _TIME,
        "predicted": _NUMBER,
    },
    time_column="settlementdate",
)
ENERGY_REQUESTS = Table(
    "energy_requests",
    {
        "request_id": _ID,
        "network": _TEXT,
        "interval_code": _TEXT,
        "date_start": _TEXT,
        "date_end": _TEXT,
        "primary_grouping": _TEXT,
        "regionids": ArrayType(_TEXT),
    },
)
NETWORK_REGIONS = Table("network_regions", {"regionid": _TEXT, "network": _TEXT})
REPORT_FILES = Table(
    "report_files", {"file_id": _ID, "file_name": _TEXT, "landed_at": _TIME}
)
REPORT_LINES = Table(
    "report_lines", {"file_id": _ID, "line_no": _ID, "line_text": _TEXT}
)

TABLES = (
    DISPATCH_PRICE,
    DISPATCH_REGIONSUM,
    RECOVERY_SPLIT,
    FORECAST_LOG,
    ENERGY_REQUESTS,
    NETWORK_REGIONS,
    REPORT_FILES,
    REPORT_LINES,
)

# Tables that can be partitioned and scanned by month, keyed by the name the market uses for them.
TIME_SERIES_TABLES = {
    "DISPATCHPRICE": DISPATCH_PRICE,
    "DISPATCHREGIONSUM": DISPATCH_REGIONSUM,
    "ANCILLARY_RECOVERY_SPLIT": RECOVERY_SPLIT,
    "FORECAST_LOG": FORECAST_LOG,
}


def get_time_series_table(market_name: str) -> Table:
    """Look up a table by its market name."""
    if market_name not in TIME_SERIES_TABLES:
        raise SchemaError(
            f"Unknown table {market_name!r}; choose from {', '.join(TIME_SERIES_TABLES)}"
        )
    return TIME_SERIES_TABLES[market_name]


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    columns: Sequence[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Read a table with its declared schema, validating every file because a missing column would be read as nulls.

    If the table is partitioned by month, partitions outside ``period`` are pruned; the caller must still filter rows.
    Partition large tables this way, because Spark cannot skip Parquet row groups on a ``timestamp_ntz`` predicate.
    """
    path = table.path(data_dir)
    schema = table.schema(columns)
    table.check(spark.read.parquet(path).schema, columns)
    df = spark.read.schema(schema).parquet(path)
    if period and "ym" in df.columns:
        df = df.filter(month_partition_filter(period))
    if len(files := df.inputFiles()) > 1:
        _require_columns_in_files(
            spark,
            [uri for uri in files if _may_overlap_period(uri, period)],
            schema.names,
        )
    return df.select(*schema.names)


def read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a file stream with its declared schema, including files added to any subdirectory.

    Files that already exist at start-up are checked for missing columns.
    """
    if exists(spark, table.path(data_dir)):
        existing_df = spark.read.schema(table.schema()).parquet(
            table.path(data_dir), recursiveFileLookup=True
        )
        _require_columns_in_files(spark, existing_df.inputFiles(), list(table.columns))
    reader = (
        file_stream_reader(spark)
        .schema(table.schema())
        .option("recursiveFileLookup", True)
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def _may_overlap_period(uri: str, period: Period | None) -> bool:
    ym_match = re.search(r"/ym=(\d+)/", uri)
    return (
        not (period and ym_match)
        or get_year_month_range(period)[0]
        <= int(ym_match[1])
        <= get_year_month_range(period)[1]
    )


def _require_columns_in_files(
    spark: SparkSession, uris: Sequence[str], columns: Sequence[str]
) -> None:
    for uri, file_columns in zip(uris, read_parquet_columns(spark, uris), strict=True):
        if missing := [name for name in columns if name not in file_columns]:
            raise SchemaError(f"{uri} has no column {', '.join(missing)}")
