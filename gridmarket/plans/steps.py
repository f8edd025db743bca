"""Individual extraction steps applied to full tables, for inspecting what each step keeps and drops."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket import defaults
from gridmarket.operators import joins, ordering, selection
from gridmarket.operators.readings import INTERVAL
from gridmarket.plans import extraction
from gridmarket.sources import csv_files
from gridmarket.sources.catalog import DISPATCH_PRICE, DISPATCH_REGIONSUM, read_table
from gridmarket.sources.folders import new_scratch_path


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four price table columns used by the extraction."""
    return selection.select_columns(
        read_table(spark, data_dir, DISPATCH_PRICE), [*INTERVAL, "rrp", "intervention"]
    )


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price table to the default period."""
    prices = read_table(spark, data_dir, DISPATCH_PRICE)
    return selection.filter_time_range(
        prices, defaults.PERIOD_START, defaults.PERIOD_END
    )


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the demand table to the default regions."""
    return selection.filter_values(
        read_table(spark, data_dir, DISPATCH_REGIONSUM), {"regionid": defaults.REGIONS}
    )


def exclude_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price table to non-intervention rows."""
    return selection.exclude_intervention(read_table(spark, data_dir, DISPATCH_PRICE))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ``intervention`` column from the demand table."""
    return selection.drop_columns(
        read_table(spark, data_dir, DISPATCH_REGIONSUM), ["intervention"]
    )


def dispatch_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read five-minute prices for the default period and regions, excluding intervention runs."""
    return extraction.read_prices_in_scope(spark, data_dir)


def dispatch_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read five-minute demand for the default period and regions, excluding intervention runs."""
    return extraction.read_demand_in_scope(spark, data_dir)


def join_on_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join non-intervention prices and demand for all times and regions, using null-safe equality on the join keys."""
    prices, demand = (
        selection.drop_columns(
            selection.exclude_intervention(reader(spark, data_dir)), ["intervention"]
        )
        for reader in (extraction.read_prices, extraction.read_demand)
    )
    return joins.join_on_interval(prices, demand, null_safe=True)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows of the default extraction without materializing them."""
    return joins.count_join_rows(
        dispatch_prices(spark, data_dir), dispatch_demand(spark, data_dir)
    )


def sort_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all price rows with their global sort position to sorted CSV files, and read them back."""
    prices = extraction.read_prices(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'sort')}/sorted_prices"
    sorted_df = ordering.sort_series(
        ordering.with_sort_position(ordering.with_source_row_index(prices)),
        "source_row",
    )
    return csv_files.write_csv(
        sorted_df.select("sort_position", *prices.columns), path, keep_nan=True
    ).read(spark)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the demand table through a CSV export, which writes NaN as an empty field."""
    demand = read_table(spark, data_dir, DISPATCH_REGIONSUM)
    return csv_files.write_csv(
        demand, new_scratch_path(spark, "export"), upper_case_header=True
    ).read(spark)
