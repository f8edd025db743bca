"""Evaluation queries that run against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from gridmarket.evaluation import accuracy, calibration
from gridmarket.sources.catalog import FORECAST_LOG
from gridmarket.sources.market import MarketData
from gridmarket.sources.sizing import materialize_bounded


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scored forecast count, MAE, RMSE and MAPE per model and series."""
    return materialize_bounded(
        accuracy.compute_metrics(*_load_log_and_readings(spark, data_dir)),
        "forecast-metrics",
    )


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's MAE by lead time with a persistence baseline."""
    return accuracy.skill_by_lead(*_load_log_and_readings(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the cases both forecast."""
    return accuracy.head_to_head(*_load_log_and_readings(spark, data_dir))


def forecast_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a model's MAE is more than double its MAE over the previous week."""
    return accuracy.drift_alerts(*_load_log_and_readings(spark, data_dir))


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ensemble forecast, weighting each model by its inverse historical MAE."""
    return calibration.build_ensemble(*_load_log_and_readings(spark, data_dir))


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals from historical errors, and their out-of-sample coverage."""
    return calibration.error_bands(*_load_log_and_readings(spark, data_dir))


def _load_log_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    market = MarketData(spark, data_dir)
    return market.table(FORECAST_LOG), market.readings()
