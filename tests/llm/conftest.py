"""A session of its own for the text operators, so that this folder runs without the others."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from boxflow.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="boxflow-text-tests-")
    session = build_session(
        "local[*]",
        "boxflow-text-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{work}/shared", "spark.sql.warehouse.dir": f"{work}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """The small copy of the tables with nulls and repeated rows."""
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture(scope="session")
def texts():
    """Builds documents with ids from 0, a null language and columns named like those operators add."""

    def build(spark: SparkSession, rows: list[str | None]):
        data = [(i, t, None, i, "x") for i, t in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, id long, spans string")

    return build
