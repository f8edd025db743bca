"""Upserts into a Parquet table that holds one current row per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmarket.functions.clock import year_month
from gridmarket.operators.joins import MAX_BROADCAST_ROWS
from gridmarket.operators.readings import deduplicate_by_precedence
from gridmarket.sources.catalog import Table
from gridmarket.sources.folders import (
    exists,
    list_names,
    read_marker,
    replace_partitions,
    write_note,
    write_table,
)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table under ``folder``, partitioned by month.

    Rows are deduplicated on ``key``, which must include the source's time column, keeping the highest by ``precedence``
    (nulls rank lowest). The result is independent of arrival order, so batches may be replayed or merged out of order.
    """

    folder: str
    source: Table
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self._stored(spark).drop("ym")

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert rows with non-null keys into the table, rewriting only the month partitions that change.

        Overwriting a partition is not atomic, so the merged partitions are first staged in full and recorded in a
        marker file. If the overwrite is interrupted, the next merge retries it before doing anything else.
        """
        spark = batch_df.sparkSession
        self._publish_staged(spark)
        updates = batch_df.select(
            *self.key, *self.precedence, year_month(self.source.time_column).alias("ym")
        )
        if not list_names(spark, self._rows_dir, "ym=*"):
            replace_partitions(
                deduplicate_by_precedence(updates, [*self.key, "ym"], self.precedence),
                self._rows_dir,
                "ym",
            )
            return
        staged = write_table(self._merged_months(updates), self._staged_dir)
        write_note(
            spark,
            self._note,
            {
                "months": sorted(
                    _count_rows_by_month(staged.filter(~F.col("was_stored")))
                )
            },
        )
        self._publish_staged(spark)

    def _merged_months(self, updates: DataFrame) -> DataFrame:
        """Return the affected months with ``updates`` applied. A small batch shuffles only the stored rows it matches."""
        counts_by_month = _count_rows_by_month(updates)
        stored = self._stored(updates.sparkSession).filter(
            F.col("ym").isin(*counts_by_month)
        )
        stored, updates = stored.withColumn(
            "was_stored", F.lit(True)
        ), updates.withColumn("was_stored", F.lit(False))

        def apply_updates(existing: DataFrame) -> DataFrame:
            return deduplicate_by_precedence(
                existing.unionByName(updates),
                [*self.key, "ym"],
                [*self.precedence, "was_stored"],
            )

        if sum(counts_by_month.values()) > self.max_broadcast_rows:
            return apply_updates(stored)
        keys = F.broadcast(updates.select(*self.key))
        return apply_updates(stored.join(keys, list(self.key), "semi")).unionByName(
            stored.join(keys, list(self.key), "anti")
        )

    def _publish_staged(self, spark: SparkSession) -> None:
        pending_months = (read_marker(spark, self._note) or {}).get("months")
        if pending_months:
            staged = spark.read.schema(self._schema).parquet(self._staged_dir)
            replace_partitions(
                staged.filter(F.col("ym").isin(pending_months)), self._rows_dir, "ym"
            )
            write_note(spark, self._note, {"months": []})

    def _stored(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self._rows_dir):
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).parquet(self._rows_dir)

    @property
    def _schema(self) -> StructType:
        return self.source.schema([*self.key, *self.precedence]).add("ym", "integer")

    @property
    def _rows_dir(self) -> str:
        return f"{self.folder}/rows"

    @property
    def _staged_dir(self) -> str:
        return f"{self.folder}/staged"

    @property
    def _note(self) -> str:
        return f"{self.folder}/unpublished.json"


def _count_rows_by_month(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("ym").count().collect())
