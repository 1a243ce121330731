"""Shared Spark session and test data fixtures."""

import os

import pytest

from deedworks.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.deedworks.buckets": "3",
            "spark.deedworks.statePartitions": "3",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The optimising JIT compiler and whole-stage code generation cost more than they save on hundreds of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.codegen.wholeStage": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with partition coalescing and broadcast joins disabled, so small inputs behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def compiling(spark):
    """Return a factory for sessions with whole-stage code generation enabled, as in production."""

    def create_session():
        session = spark.newSession()
        session.conf.set("spark.sql.codegen.wholeStage", "true")
        return session

    return create_session


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "Set TEST_DATA_DIR to the folder with the sample tables."
    )


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))
