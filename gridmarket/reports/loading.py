"""Load report lines into typed tables, retaining each rejected line with its rejection reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.parsing import parse_time, try_parse_time
from gridmarket.reports.records import (
    DECIMAL,
    DISPATCH_RECORDS,
    INTEGER,
    RECOVERY_SPLIT_RECORDS,
    TIME,
    Field,
    Records,
    bind_fields,
    gather_headers,
    parse_records,
    type_fields,
)
from gridmarket.sources.folders import write_table
from gridmarket.sources.landing import read_landing_folder

# Fields validated for lines of any table, in validation order.
_CHECKED_FIELDS = Records(
    (
        Field("settlementdate", TIME),
        Field("effectivedate", TIME),
        Field("intervention", INTEGER),
        Field("versionno", INTEGER),
        Field("rrp", DECIMAL),
        Field("totaldemand", DECIMAL),
        Field("customer_portion", DECIMAL),
    )
)
_TIME_FIELDS = Records(
    (
        Field("settlementdate", TIME),
        Field("effectivedate", TIME),
        Field("lastchanged", TIME),
    )
)


class HeaderError(ValueError):
    """Raised in strict mode when a data line's header is missing or ambiguous."""


@dataclass(frozen=True)
class LoadedRecords:
    """The result of a load. Every data line of the requested tables is in exactly one of the two DataFrames."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def split(
        cls, df: DataFrame, records: Records, *extra_columns: str
    ) -> "LoadedRecords":
        """Split a table written from ``with_parse_outcome`` into accepted and rejected rows."""
        outcome = F.col("outcome")
        return cls(
            df.filter(outcome == "accepted").select(
                "file_name", "table_name", *records.columns, *extra_columns
            ),
            df.filter(outcome == "rejected").select("file_name", "reason", "line_text"),
        )


def with_parse_outcome(parsed_df: DataFrame, records: Records) -> DataFrame:
    """Project parsed lines onto one schema with an ``outcome`` partition column, to write rows and rejects in one pass."""
    is_rejected = F.col("reason").isNotNull()
    return parsed_df.select(
        "file_name",
        "table_name",
        *(F.when(~is_rejected, F.col(name)).alias(name) for name in records.columns),
        "reason",
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        F.when(is_rejected, "rejected").otherwise("accepted").alias("outcome"),
    )


def load_records(
    lines: DataFrame, records: Records, path: str, strict: bool = False
) -> LoadedRecords:
    """Write typed rows and rejected lines to ``path``.

    With ``strict``, a missing or conflicting header raises ``HeaderError`` before anything is written.
    """
    parsed_df = parse_records(lines, records)
    if strict:
        header_errors = parsed_df.filter(
            F.col("reason").isin("no_header", "header_conflict")
        )
        first_error = header_errors.select("file_name", "reason").first()
        if first_error:
            raise HeaderError(f"{first_error.file_name}: {first_error.reason}")
    return LoadedRecords.split(
        write_table(with_parse_outcome(parsed_df, records), path, "outcome"), records
    )


def read_reports(
    spark: SparkSession, landing_dir: str, output_dir: str, strict: bool = False
) -> LoadedRecords:
    """Load the price and demand lines from the reports in ``landing_dir`` into ``<output_dir>/report_rows``."""
    return load_records(
        read_landing_folder(spark, landing_dir),
        DISPATCH_RECORDS,
        f"{output_dir}/report_rows",
        strict,
    )


def load_recovery_split(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the distinct cost recovery shares, each with its source file count, to ``<output_dir>/shares``."""
    columns = RECOVERY_SPLIT_RECORDS.columns
    accepted = load_records(
        lines, RECOVERY_SPLIT_RECORDS, f"{output_dir}/share_rows"
    ).accepted
    shares = accepted.groupBy(*columns).agg(
        F.count_distinct("file_name").alias("n_files")
    )
    return write_table(shares, f"{output_dir}/shares")


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write every non-empty line that cannot be loaded to ``<output_dir>/quarantine``, partitioned by ``reason``."""
    raw_fields = bind_fields(
        lines.filter(F.col("line_text") != ""),
        gather_headers(lines, _CHECKED_FIELDS),
        _CHECKED_FIELDS,
    )
    rejected = type_fields(raw_fields, _CHECKED_FIELDS).filter(
        F.col("reason").isNotNull()
    )
    quarantine_df = rejected.select("file_name", "line_no", "reason", "line_text").hint(
        "rebalance", "reason"
    )
    return write_table(quarantine_df, f"{output_dir}/quarantine", "reason")


def parse_time_fields(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each time column's distinct raw values with their count, ``status`` (ok, empty or malformed) and timestamp.

    Values are aggregated first, so each is parsed only once. With ``strict``, a malformed value fails the job.
    """
    raw_fields = bind_fields(
        lines.filter(_TIME_FIELDS.matches("D")),
        gather_headers(lines, _TIME_FIELDS),
        _TIME_FIELDS,
    )
    raw_values = (
        raw_fields.filter(F.col("reason").isNull())
        .unpivot([], _TIME_FIELDS.columns, "column_name", "raw_text")
        .dropna()
    )
    value_counts = raw_values.groupBy(
        F.upper("column_name").alias("column_name"), "raw_text"
    ).agg(F.count("*").alias("n_fields"))
    parsed_df = value_counts.withColumn(
        "parsed", (parse_time if strict else try_parse_time)("raw_text")
    )
    status = (
        F.when(F.col("parsed").isNotNull(), "ok")
        .when(F.col("raw_text") == "", "empty")
        .otherwise("malformed")
    )
    return parsed_df.select(
        "column_name", "raw_text", status.alias("status"), "parsed", "n_fields"
    )
