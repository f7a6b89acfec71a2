"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelkeeper import Warehouse
from panelkeeper.session import build_session
from tests.market import Market
from tests.odd_market import make_edge_case_market
from tests.worked import QueryTestCase


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        # A DST time zone far from the exchanges exposes any time-zone-dependent timestamp logic.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with sample feeds and a warehouse snapshot for a few hundred securities."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with small versions of the sample tables, full of edge cases and dirty data."""
    return make_edge_case_market(seed=7).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def market() -> Market:
    """A market with three stocks over three days spanning a year end, with no late deliveries."""
    return Market.healthy()


@pytest.fixture
def case(spark: SparkSession, tmp_path: Path) -> QueryTestCase:
    """A query test case with an empty market and one week of trading days."""
    return QueryTestCase(spark, tmp_path)
