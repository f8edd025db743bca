"""Export a denormalized CSV for dashboard tools, with each actual value joined to its latest forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.evaluation.forecasts import is_usable_forecast
from gridmarket.operators.joins import join_per_series
from gridmarket.operators.readings import INTERVAL, REGION_KEYS
from gridmarket.sources.csv_files import CsvExport, write_csv
from gridmarket.sources.sizing import bounded_tasks

_KEY_COLUMNS = [*INTERVAL, "metric"]


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest usable forecast for each series and interval.

    Ties are broken by highest run ID, then highest predicted value, then lowest model name.
    """
    # Strings cannot be negated, so invert the other sort fields and take the minimum.
    # The aggregation also handles duplicates, so the input does not need deduplicating first.
    sort_key = F.struct(
        (F.col("settlementdate") - F.col("issued_at")).alias("lead"),
        F.bitwise_not("run_id").alias("run_order"),
        (-F.col("predicted")).alias("value_order"),
        "model_name",
    )
    latest = (
        forecast_log.filter(is_usable_forecast())
        .groupBy(*_KEY_COLUMNS)
        .agg(F.min(sort_key).alias("chosen"))
    )
    return latest.select(
        *_KEY_COLUMNS,
        (-F.col("chosen.value_order")).alias("predicted"),
        "chosen.model_name",
        (F.col("settlementdate") - F.col("chosen.lead")).alias("issued_at"),
    )


def export_dashboard(
    readings: DataFrame, forecast_log: DataFrame, networks: DataFrame, output_dir: str
) -> CsvExport:
    """Write ``<output_dir>/dashboard``, with a row for each interval that has an actual value or a forecast."""
    joined = readings.withColumnRenamed("reading", "actual").join(
        get_latest_forecasts(forecast_log), _KEY_COLUMNS, "full"
    )
    dashboard_df = join_per_series(
        joined, networks, REGION_KEYS, "left", spread_by="settlementdate"
    ).select(
        "metric",
        "regionid",
        "settlementdate",
        "network",
        "actual",
        "predicted",
        "model_name",
        "issued_at",
    )
    with bounded_tasks(dashboard_df):
        return write_csv(dashboard_df, f"{output_dir}/dashboard")
