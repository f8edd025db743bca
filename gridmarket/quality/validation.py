"""Split a dispatch table into clean and quarantined rows, assigning a validation status to every row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.clock import is_on_grid
from gridmarket.functions.numeric import is_finite
from gridmarket.operators.ordering import with_source_row_index
from gridmarket.sources.catalog import Table
from gridmarket.sources.folders import write_table

VALIDATION_STATUSES = (
    "null_time",
    "off_grid",
    "unknown_region",
    "bad_flag",
    "bad_value",
    "superseded",
    "ok",
)

_KEY_COLUMNS = ("settlementdate", "regionid", "intervention")
_NUM_SALTS = 1024


def with_validation_status(
    df: DataFrame, value_col: str, networks: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with the first of ``VALIDATION_STATUSES`` that applies to each row.

    The latest published valid row for each key is ``ok``. Superseded rows must be retained, so this uses window ranking
    rather than an aggregation. To avoid skew from a hot key, rows are first ranked within salted buckets (the ``heat``
    column), and only the top row of each bucket is ranked across the whole key.
    """
    failure_reason = (
        F.when(F.col("settlementdate").isNull(), "null_time")
        .when(~is_on_grid("settlementdate"), "off_grid")
        .when(F.col("network").isNull(), "unknown_region")
        .when(
            F.col("intervention").isNull() | ~F.col("intervention").isin(0, 1),
            "bad_flag",
        )
        .when(F.col(value_col).isNull() | ~is_finite(value_col), "bad_value")
    )
    other_columns = [
        name
        for name in df.columns
        if name not in (*_KEY_COLUMNS, "lastchanged", value_col)
    ]
    latest_first = [
        F.desc_nulls_last(name) for name in ("lastchanged", value_col, *other_columns)
    ]

    def is_latest_in(bucket_col: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*_KEY_COLUMNS, "defect", bucket_col).orderBy(
                    *latest_first
                )
            )
            == 1
        )

    return (
        with_source_row_index(df)
        .withColumn("heat", F.col("source_row") % _NUM_SALTS)
        .join(networks, "regionid", "left")
        .withColumn("defect", failure_reason)
        .withColumn("lost_in_heat", F.when(~is_latest_in("heat"), F.col("heat")))
        .withColumn(
            "is_current", F.isnull("lost_in_heat") & is_latest_in("lost_in_heat")
        )
        .withColumn(
            "verdict",
            F.coalesce(
                "defect", F.when(F.col("is_current"), "ok").otherwise("superseded")
            ),
        )
        .select(*df.columns, "verdict")
    )


def validate_table(
    df: DataFrame, table: Table, value_col: str, networks: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``ok`` rows to ``<output_dir>/clean`` and all other rows to ``<output_dir>/quarantine``.

    Both use the data directory layout, so other jobs can read them. Returns the written row count per validation status.
    """
    table.check(df.schema)
    is_ok = F.col("verdict") == "ok"
    validated_df = with_validation_status(df, value_col, networks).persist()
    try:
        clean_df = write_table(
            validated_df.filter(is_ok).drop("verdict"),
            table.path(f"{output_dir}/clean"),
        )
        quarantined_df = write_table(
            validated_df.filter(~is_ok), table.path(f"{output_dir}/quarantine")
        )
    finally:
        validated_df.unpersist()
    written_statuses = quarantined_df.select("verdict").union(
        clean_df.select(F.lit("ok"))
    )
    counts = written_statuses.agg(
        *(
            F.count_if(F.col("verdict") == status).alias(status)
            for status in VALIDATION_STATUSES
        )
    )
    return counts.withColumn("table_name", F.lit(table.name)).unpivot(
        "table_name", VALIDATION_STATUSES, "verdict", "n_rows"
    )
