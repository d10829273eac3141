"""Shared fixtures. Set TEST_DATA_DIR to the directory containing sf0.001, sf0.01 and sf0.1."""

import dataclasses
import os
import uuid
from pathlib import Path

import pytest

from stagewright.plans.run import DRY_RUN_SETTINGS, create_targets
from stagewright.session import build_session
from stagewright.sources.tables import Table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import make_dataframe, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("stagewright tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path):
    """Return a function that writes this test's input tables; omitted tables are empty."""
    return lambda **tables: write_warehouse(tmp_path / "input", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def namespace(spark):
    """Create an empty namespace in the session catalog and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def publishing(spark, output_dir):
    """Return a function that creates the target tables and builds settings that publish to them."""

    def set_up_targets(data_dir, **overrides):
        create_targets(spark, data_dir, output_dir)
        return dataclasses.replace(DRY_RUN_SETTINGS, output_dir=output_dir, **overrides)

    return set_up_targets


@pytest.fixture
def published(spark, output_dir):
    """Return a function that opens a table in this test's output directory by name."""
    return lambda name: Table(spark, f"{output_dir}/{name}")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: make_dataframe(spark, schema, rows)
