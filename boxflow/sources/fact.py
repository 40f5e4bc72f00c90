"""Stored event datasets: month-partitioned Parquet with the fixed fact schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow import fs
from boxflow.schema import FACT_COLUMNS, FACT_SCHEMA
from boxflow.sources.versions import live_record, month_path, read_months, record_path


def scan_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read an event dataset with the fixed 27-column schema.

    Works for a store (see :mod:`boxflow.sources.versions`), a month-partitioned folder
    (``activity_month=yyyy-MM/``) and a single Parquet file holding the month as a column;
    the month stays text. An absent or empty dataset gives zero rows with the same columns.
    """
    number, record = live_record(spark, path.rstrip("/"))
    if number:
        return read_months(spark, path.rstrip("/"), record["months"])
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def dataset_version(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint of a dataset: one row per data file with modification time and size.

    Two fingerprints differ exactly when a file was added, removed or rewritten,
    which is when readers should reload. The files are listed by Spark's
    ``binaryFile`` source without their content, so no data row is read and the
    cost follows the number of files, not their size.
    """
    path = path.rstrip("/")
    number, record = live_record(spark, path)
    folders = [month_path(path, m, e) for m, e in record["months"].items()] if number else [path] * fs.has_data_files(spark, path)
    if not folders:
        return spark.createDataFrame([], "file_path string, modified_at timestamp, file_size bigint")
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", True)
        .load(folders)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("file_size"),
        )
    )


def last_refreshed(spark: SparkSession, path: str) -> DataFrame:
    """One row: when the dataset was last refreshed (null when empty), and its number of files.

    That is the newest modification time among its files or, for a store, of the record that made them live: it
    moves with every change, also one that only takes months out.
    """
    files = dataset_version(spark, path)
    number, _ = live_record(spark, path.rstrip("/"))
    recorded = fs.modified_at(spark, record_path(path.rstrip("/"), number)) if number else None
    newest = F.greatest(F.max("modified_at"), F.lit(recorded).cast("timestamp"))
    return files.agg(F.when(F.count("*") > 0, newest).alias("last_refreshed"), F.count("*").alias("files"))


class FactReader:
    """A stored dataset read by dashboards, reloaded only after its files change.

    The fingerprint is the set of (file, modification time, size) of the
    dataset's data files -- metadata whose size follows the number of files,
    not the rows. ``reload_if_changed`` compares it with the one taken at the
    last load and, when it differs, refreshes Spark's cached file listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = self._fingerprint()

    def _fingerprint(self) -> frozenset:
        return frozenset(tuple(r) for r in dataset_version(self.spark, self.path).collect())

    def frame(self) -> DataFrame:
        return scan_fact(self.spark, self.path)

    def reload_if_changed(self) -> bool:
        current = self._fingerprint()
        if current == self.version:
            return False
        self.spark.catalog.refreshByPath(self.path)
        self.version = current
        return True
