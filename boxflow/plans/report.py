"""Branch report job: an overview table and a detail table with one section per branch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from boxflow.operators.filters import Ports
from boxflow.operators.report import report_detail, report_overview

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("cabang", T.StringType()),
        T.StructField("periode", T.StringType()),
        T.StructField("kelompok", T.StringType()),
        T.StructField("aktivitas", T.StringType()),
        T.StructField("transisi_status", T.StringType()),
        T.StructField("kondisi", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("jumlah_event", T.LongType()),
        T.StructField("container_unik", T.LongType()),
        T.StructField("teu", T.LongType()),
    ]
)
DETAIL_COLUMNS = tuple(f.name for f in DETAIL_SCHEMA.fields)


@dataclass(frozen=True)
class ReportLocation:
    overview: str
    detail: str


def write_branch_report(
    spark: SparkSession, fact: DataFrame, ports: Ports, start: str, end: str, output: str
) -> ReportLocation:
    """Write the overview table and the detail table partitioned by branch (``cabang=``)."""
    location = ReportLocation(f"{output.rstrip('/')}/overview", f"{output.rstrip('/')}/detail")
    report_overview(spark, fact, ports, start, end).repartition(1).write.mode("errorifexists").parquet(location.overview)
    detail = report_detail(fact, ports, start, end)
    detail.hint("rebalance", "cabang").write.mode("errorifexists").partitionBy("cabang").parquet(location.detail)
    return location


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read a written detail table back (branch from the folder names, kept as text)."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(path).select(*DETAIL_COLUMNS)


def read_overview(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
