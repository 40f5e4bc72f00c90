"""Access to the standard tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxflow import fs
from boxflow.session import new_work_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (e.g. ``status_log``) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def store_once(frame: DataFrame, label: str) -> DataFrame:
    """Compute ``frame`` now, into Parquet in the shared folder, and go on from there.

    For rows that several later steps need: each reads only its own columns, a lost executor repeats
    nothing from before, and Spark knows the size, so that it broadcasts what is small and only that.
    The rows are removed when the application ends.
    """
    path = new_work_path(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    fs.delete_on_exit(frame.sparkSession, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
