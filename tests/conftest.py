import logging

import pytest
from pyspark.sql import SparkSession

from bidhouse.session import build_session
from bidhouse.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def log_level():
    """Restore the library's log level, which the CLI lowers, so later tests are unaffected."""
    logger = logging.getLogger("bidhouse")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), size=3000)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("empty"), size=0)
