"""Shared fixtures: a Spark session and sample, edge-case and empty source tables."""

import os
from pathlib import Path

import pytest

from searchtide import Sources, Target, build_session
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import NO_BROADCAST_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to verify results don't depend on the session zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir):
    return Sources.from_folder(spark, awkward_dir)


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield
