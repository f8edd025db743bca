"""Expose the tables in a data directory as input DataFrames for the jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gridmarket.functions.clock import TimestampLike, Period
from gridmarket.operators import readings
from gridmarket.sources import catalog
from gridmarket.sources.landing import join_archived_lines

_VERSION_COLUMNS = ("settlementdate", "regionid", "intervention", "lastchanged")


@dataclass(frozen=True)
class MarketData:
    """Reader for the tables under ``data_dir``. All returned DataFrames are lazy."""

    spark: SparkSession
    data_dir: str
    period: Period | None = None

    def around(self, start: TimestampLike, end: TimestampLike) -> "MarketData":
        """Return a copy that prunes month-partitioned tables to the months overlapping the given period."""
        return replace(self, period=(start, end))

    def table(self, table: catalog.Table, *columns: str) -> DataFrame:
        """Read a table as stored, selecting the given columns or, by default, all declared columns."""
        return catalog.read_table(
            self.spark, self.data_dir, table, columns, self.period
        )

    def price_rows(self) -> DataFrame:
        """Return all published price rows."""
        return self.table(catalog.DISPATCH_PRICE, *_VERSION_COLUMNS, "rrp")

    def demand_rows(self) -> DataFrame:
        """Return all published demand rows."""
        return self.table(catalog.DISPATCH_REGIONSUM, *_VERSION_COLUMNS, "totaldemand")

    def prices(self) -> DataFrame:
        """Return the current price for each region and interval, as ``reading``."""
        return readings.get_current_readings(self.price_rows(), "rrp")

    def demand(self) -> DataFrame:
        """Return the current demand for each region and interval, as ``reading``."""
        return readings.get_current_readings(self.demand_rows(), "totaldemand")

    def readings(self) -> DataFrame:
        """Return price and demand readings in long format, distinguished by ``metric``."""
        return readings.get_metric_readings(self.price_rows(), self.demand_rows())

    def paired_readings(self) -> DataFrame:
        """Return ``rrp`` and ``totaldemand`` in wide format, for every region and interval that has either."""
        return readings.paired_readings(self.price_rows(), self.demand_rows())

    def networks(self) -> DataFrame:
        """Return the region-to-network lookup table."""
        return self.table(catalog.NETWORK_REGIONS)

    def report_lines(self) -> DataFrame:
        """Return the lines of the archived reports."""
        return join_archived_lines(
            self.table(catalog.REPORT_FILES), self.table(catalog.REPORT_LINES)
        )
