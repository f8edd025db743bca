"""Main extraction job: join five-minute price and demand for a period, then sort, export to CSV and count the rows."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket import defaults
from gridmarket.functions.clock import TimestampLike, Period, parse_moment
from gridmarket.functions.numeric import nan_to_null
from gridmarket.operators.joins import join_on_interval
from gridmarket.operators.ordering import sort_series, with_source_row_index
from gridmarket.operators.readings import INTERVAL, METRIC_COLUMNS
from gridmarket.operators.selection import (
    drop_columns,
    exclude_intervention,
    filter_time_range,
    filter_values,
    select_columns,
    with_typed_time,
)
from gridmarket.reports.loading import read_reports
from gridmarket.sources.catalog import DISPATCH_PRICE, DISPATCH_REGIONSUM, read_table
from gridmarket.sources.csv_files import CsvExport, write_csv
from gridmarket.sources.folders import materialize, scratch_space


@dataclass(frozen=True)
class ExtractionScope:
    """The time range ``(start, end]`` and the regions to extract."""

    start: TimestampLike = defaults.PERIOD_START
    end: TimestampLike = defaults.PERIOD_END
    regions: Collection[str] = defaults.REGIONS

    def __post_init__(self) -> None:
        if parse_moment(self.start) > parse_moment(self.end):
            raise ValueError(
                f"The period ends before it starts: {self.start} to {self.end}"
            )

    def select(self, df: DataFrame, value_col: str) -> DataFrame:
        """Select time, region and ``value_col`` from non-intervention rows in scope, keeping duplicates and revisions."""
        return (
            select_columns(df, [*INTERVAL, value_col, "intervention"])
            .transform(with_typed_time)
            .transform(filter_time_range, self.start, self.end)
            .transform(filter_values, {"regionid": self.regions})
            .transform(exclude_intervention)
            .transform(drop_columns, ["intervention"])
        )


DEFAULT_SCOPE = ExtractionScope()


def read_prices(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the price table columns required by the extraction."""
    return read_table(
        spark, data_dir, DISPATCH_PRICE, [*INTERVAL, "rrp", "intervention"], period
    )


def read_demand(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the demand table columns required by the extraction."""
    return read_table(
        spark,
        data_dir,
        DISPATCH_REGIONSUM,
        [*INTERVAL, "totaldemand", "intervention"],
        period,
    )


def read_prices_in_scope(
    spark: SparkSession, data_dir: str, scope: ExtractionScope = DEFAULT_SCOPE
) -> DataFrame:
    """Read five-minute regional prices within ``scope``, excluding intervention runs."""
    return scope.select(read_prices(spark, data_dir, (scope.start, scope.end)), "rrp")


def read_demand_in_scope(
    spark: SparkSession, data_dir: str, scope: ExtractionScope = DEFAULT_SCOPE
) -> DataFrame:
    """Read five-minute regional demand within ``scope``, excluding intervention runs."""
    return scope.select(
        read_demand(spark, data_dir, (scope.start, scope.end)), "totaldemand"
    )


def merge_price_demand(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Join prices and demand on time and region, keeping every matching pair and replacing NaN with null."""
    return join_on_interval(prices, demand).withColumns(
        {name: nan_to_null(name) for name in METRIC_COLUMNS.values()}
    )


def merge_with_tie_breaker(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Run ``merge_price_demand`` and add a ``tie_breaker`` column so a sort can split a skewed key across tasks."""
    merged = merge_price_demand(
        with_source_row_index(prices, "price_row"),
        with_source_row_index(demand, "demand_row"),
    )
    return merged.withColumn(
        "tie_breaker", F.col("price_row") + F.col("demand_row")
    ).drop("price_row", "demand_row")


def export_price_demand(
    prices: DataFrame, demand: DataFrame, output_dir: str
) -> CsvExport:
    """Join, sort and write to ``<output_dir>/price_demand``, overwriting the previous output."""
    with scratch_space(prices.sparkSession):
        # Materialize to avoid recomputing the join: a sort scans its input twice, to sample it and to shuffle it.
        merged = materialize(merge_with_tie_breaker(prices, demand), "merged-rows")
        sorted_df = sort_series(merged, "tie_breaker").drop("tie_breaker")
        return write_csv(
            sorted_df, f"{output_dir}/price_demand", upper_case_header=True
        )


def extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    scope: ExtractionScope = DEFAULT_SCOPE,
) -> CsvExport:
    """Run the extraction from the dispatch tables."""
    prices = read_prices_in_scope(spark, data_dir, scope)
    demand = read_demand_in_scope(spark, data_dir, scope)
    return export_price_demand(prices, demand, output_dir)


def extract_from_reports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    scope: ExtractionScope = DEFAULT_SCOPE,
) -> CsvExport:
    """Run the extraction from raw reports, writing typed rows and rejected lines to ``<output_dir>/report_rows``."""
    loaded = read_reports(spark, landing_dir, output_dir)
    prices, demand = (
        scope.select(
            loaded.accepted.filter(F.col("table_name") == table).withColumnRenamed(
                "reading", value_col
            ),
            value_col,
        )
        for table, value_col in (("PRICE", "rrp"), ("REGIONSUM", "totaldemand"))
    )
    return export_price_demand(prices, demand, output_dir)
