"""Shared pytest fixtures: a local SparkSession and the test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from duebook.cluster.session import build_session, session_setting
from tests import awkward_tables
from tests.helpers import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "4m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("duebook-tests", "local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write_all_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark):
    with ExitStack() as stack:
        for key, value in LARGE_DATA_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield
