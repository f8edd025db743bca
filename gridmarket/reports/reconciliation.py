"""Reconcile the prices in the raw reports against the stored price table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.columns import all_not_null
from gridmarket.functions.numeric import is_finite
from gridmarket.reports.records import PRICE_RECORDS, parse_records
from gridmarket.sources.folders import materialize

_KEY_COLUMNS = ("settlementdate", "regionid", "intervention")


def reconcile_prices(
    lines: DataFrame, price_rows: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count, per file, the complete price lines that match the table, differ from it in price, or are missing from it.

    Both sides are deduplicated first. Prices are then unioned, sorted within narrow price buckets and compared only
    with their neighbours, so an interval with many versions on both sides is spread across buckets and never needs a
    pairwise comparison.
    """

    def price_bucket(price: Column) -> Column:
        return F.rint(price / (100 * tolerance))

    price = F.col("rrp")
    reported = (
        parse_records(lines, PRICE_RECORDS)
        .filter(F.col("reason").isNull() & all_not_null(*PRICE_RECORDS.columns))
        .groupBy(*_KEY_COLUMNS, price, "file_name")
        .agg(F.count("*").alias("n_lines"))
        .withColumn("cell", price_bucket(price))
    )
    candidate_buckets = F.array_distinct(
        F.array(
            price_bucket(price - 2 * tolerance), price_bucket(price + 2 * tolerance)
        )
    )
    stored = price_rows.filter(all_not_null(*_KEY_COLUMNS)).select(*_KEY_COLUMNS, price)
    bucketed = (
        stored.filter(is_finite(price))
        .distinct()
        .withColumns({"cell": F.explode(candidate_buckets), "stored_rrp": price})
    )

    price_window = Window.partitionBy(*_KEY_COLUMNS, "cell").orderBy(price)
    neighbours = (
        F.expr(f"{offset_fn}(stored_rrp) IGNORE NULLS").over(price_window)
        for offset_fn in ("lag", "lead")
    )
    min_diff = F.least(*(F.abs(neighbour - price) for neighbour in neighbours))
    compared = (
        reported.unionByName(bucketed, allowMissingColumns=True)
        .withColumn("gap", min_diff)
        .filter("n_lines > 0")
    )

    # Materialize the stored keys so they reach the join through a plain shuffle, which lets AQE split a skewed key.
    stored_keys = materialize(
        stored.select(*_KEY_COLUMNS).distinct(), "stored-keys"
    ).withColumn("has_partner", F.lit(True))
    match_status = (
        F.when(F.col("gap") <= tolerance, "matched")
        .when(F.col("has_partner"), "different")
        .otherwise("missing")
    )
    return (
        compared.join(stored_keys, list(_KEY_COLUMNS), "left")
        .groupBy("file_name")
        .agg(
            *(
                F.sum(
                    F.when(match_status == status, F.col("n_lines")).otherwise(0)
                ).alias(f"n_{status}")
                for status in ("matched", "different", "missing")
            )
        )
    )
