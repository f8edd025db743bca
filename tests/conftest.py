"""Shared pytest fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gridmarket.session import build_local_session
from gridmarket.sources.market import MarketData
from tests.costs import write_steady_market
from tests.rough_market import generate_dirty_tables, write_market
from tests.support import supplied


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local Spark session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory containing dirty data and edge cases."""
    return write_market(tmp_path_factory.mktemp("rough"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory containing empty tables."""
    return write_market(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def steady_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory containing clean data with no gaps or revisions."""
    return write_steady_market(tmp_path_factory.mktemp("steady"))


@pytest.fixture(params=["rough", "supplied"])
def data_dir(request: pytest.FixtureRequest, rough_dir: str) -> str:
    """Data directory parametrized over the dirty dataset and the supplied sample dataset."""
    return rough_dir if request.param == "rough" else supplied("sf0.01")


@pytest.fixture
def rough(spark: SparkSession, rough_dir: str) -> MarketData:
    """``MarketData`` backed by the dirty dataset."""
    return MarketData(spark, rough_dir)
