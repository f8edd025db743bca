"""Salted lookup join for skewed keys, such as the fingerprint of a heavily duplicated text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.session import get_shuffle_partitions


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` with a ``lookup_df`` of any size that has one row per ``key``.

    Rows are salted with a hash of ``spread_by``, and each lookup row is replicated only for the salts that occur with
    its key. A hot key is therefore spread across all tasks, while a rare key needs only one copy. ``df`` is read twice,
    so materialize it first.
    """
    salted = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, "salt"]).drop("salt")
