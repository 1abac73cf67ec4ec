"""Shared fixtures: a Spark session and the Parquet test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tallyhouse.runtime.session import build_session, settings
from tests import made_up
from tests.support import Tables, refusing_plans_with, write_tables

LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.log.level": "OFF",
    "spark.ui.showConsoleProgress": "false",
}
# For the synthetic tables, disable broadcast joins so that every join takes its large-table path, and use a
# time zone in which some of their timestamps fall into daylight-saving gaps.
ADVERSARIAL_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
# Cross joins, broadcasts that ignore the threshold, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "BatchEvalPython",
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables inside TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("tallyhouse-tests", "local[*]", LOCAL_SPARK_CONF)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request: pytest.FixtureRequest) -> Tables:
    """The sample tables selected by ``--sample``."""
    return Tables(
        os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--sample", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Small edge-case tables with nulls, duplicates, hot keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_all_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Tables with no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.generate_all_tables(), []),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Tables]:
    """Parametrize a test over the sample, edge-case and empty tables."""
    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(settings(spark, ADVERSARIAL_SPARK_CONF))
            stack.enter_context(refusing_plans_with(UNSCALABLE_OPERATORS))
        yield request.getfixturevalue(request.param)
