"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from boxflow.session import build_session
from boxrows import data_root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="boxflow-tests-")
    session = build_session(
        "local[*]",
        "boxflow-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": f"{work}/shared",
            "spark.sql.warehouse.dir": f"{work}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_folder() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="boxflow-case-")
