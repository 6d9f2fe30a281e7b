"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazemill.session import CHECKPOINT_SETTING, build_session
from hazemill.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        help="the folder in TEST_DATA_DIR to test on; default: odd if present, else sf0.01",
    )


@pytest.fixture(scope="session")
def sample(request: pytest.FixtureRequest) -> str:
    """Return the directory of the sample dataset used for end-to-end query tests."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(
        root
        / (
            request.config.getoption("sample", None)
            or ("odd" if (root / "odd").exists() else "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC zone with a DST change on 2025-03-09, to catch time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
