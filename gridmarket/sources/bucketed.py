"""Parquet tables bucketed and sorted by a key, so that joins on that key can avoid shuffling them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gridmarket.sources.folders import qualified_uri, require_safe_to_overwrite

# Without this, Spark re-sorts already sorted buckets before a sort-merge join.
SORTED_BUCKET_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


@dataclass(frozen=True)
class BucketedTable:
    """A table in ``folder`` with one file per bucket. The files omit the bucket spec, so the caller must track it."""

    folder: str
    schema: str
    key: tuple[str, ...]
    n_buckets: int

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must already be repartitioned with ``partition``."""
        spark = df.sparkSession
        require_safe_to_overwrite(spark, self.folder)
        writer = df.write.bucketBy(self.n_buckets, *self.key).sortBy(*self.key)
        with _temporary_catalog_table(spark) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                mode="overwrite",
                path=self._location(spark),
            )

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets."""
        return df.repartition(self.n_buckets, *self.key)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, exposing its bucketing and sort order to the planner."""
        key_columns = ", ".join(self.key)
        location = self._location(spark).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet "
                f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def _location(self, spark: SparkSession) -> str:
        return unquote(qualified_uri(spark, self.folder))


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
