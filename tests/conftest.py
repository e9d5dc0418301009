"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhaul.operators.skew import HOT_ROWS_SETTING
from tallyhaul.session import build_session
from tallyhaul.storage.scratch import CHECKPOINT_SETTING
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.compare import Case


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tables are too small for the optimizing JIT compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("tallyhaul-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session with non-default settings that forces large-table code paths on small tables."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample tables in three sizes."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        str(tmp_path_factory.mktemp("awkward")), **EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def cases(spark, strained, sample_dir, awkward_dir, empty_dir) -> list[Case]:
    """The session and dataset combinations that every query is tested against."""
    return [
        Case("sample tables", spark, sample_dir),
        Case("awkward tables", spark, awkward_dir),
        Case("awkward tables in the strained session", strained, awkward_dir),
        Case("empty tables", spark, empty_dir),
    ]
