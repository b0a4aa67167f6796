from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_sources
from tests.worked_example import write_worked_example


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory containing the generated tables at scale factor 0.01."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def example(tmp_path) -> str:
    """Per-test directory containing the worked example. Tests may add files to it."""
    return write_worked_example(tmp_path / "example")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))
