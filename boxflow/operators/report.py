"""Branch (port) reports: activity summary, arrivals, overview and per-branch detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow.functions.labels import month_label, period_label
from boxflow.operators.filters import Ports, filter_events, month_range, normalise_ports
from boxflow.operators.metrics import arrival_condition, kpi_aggregates
from boxflow.schema import ALL_PORTS_LABEL, KPI_ACTIVITIES

ACTIVITY_KEYS = (
    "port",
    "activity_month",
    "activity_group",
    "activity_name",
    "prev_state",
    "curr_state",
    "load_condition",
    "movement_scope",
)


def report_activity(events: DataFrame) -> DataFrame:
    """Events, distinct containers and TEU per port, month, activity and transition.

    Ordered by branch, month, group, activity, then previous and current state.
    """
    summary = events.groupBy(*ACTIVITY_KEYS).agg(
        F.sum("quantity").cast("bigint").alias("jumlah_event"),
        F.count_distinct("container_no").cast("bigint").alias("container_unik"),
        F.sum("teu").cast("bigint").alias("teu"),
    )
    ordered = summary.orderBy("port", "activity_month", "activity_group", "activity_name", "prev_state", "curr_state")
    return ordered.select(
        F.col("port").alias("cabang"),
        F.col("activity_month").alias("periode"),
        F.col("activity_group").alias("kelompok"),
        F.col("activity_name").alias("aktivitas"),
        F.concat_ws(" - ", "prev_state", "curr_state").alias("transisi_status"),
        F.col("load_condition").alias("kondisi"),
        F.col("movement_scope").alias("scope"),
        "jumlah_event",
        "container_unik",
        "teu",
    )


def report_arrivals(events: DataFrame) -> DataFrame:
    """Distinct arriving voyages per branch (a voyage seen in several months counts once)."""
    return (
        events.where(arrival_condition())
        .groupBy("port")
        .agg(F.count_distinct("vessel_voyage").cast("bigint").alias("kedatangan_vessel"))
        .orderBy("port")
        .select(F.col("port").alias("cabang"), "kedatangan_vessel")
    )


def report_branches(spark: SparkSession, fact: DataFrame, ports: Ports) -> DataFrame:
    """Report branches: the chosen ports, or every distinct port of the whole table."""
    chosen = normalise_ports(ports)
    if chosen:
        return spark.createDataFrame([(p,) for p in chosen], "cabang string")
    return fact.select(F.col("port").alias("cabang")).distinct()


def report_overview(spark: SparkSession, fact: DataFrame, ports: Ports, start: str, end: str) -> DataFrame:
    """Per branch the eight KPI TEU totals and vessel arrivals, with period and port labels.

    Branches without events in the range show zeros.
    """
    start, end = month_range(start, end)
    if start is None:
        raise ValueError("report_overview needs start and end months")
    chosen = normalise_ports(ports)
    selected = filter_events(fact, chosen, start, end)
    aggregates = kpi_aggregates()[:-1] + [
        F.count_distinct(F.when(arrival_condition(), F.col("vessel_voyage"))).cast("bigint").alias("kedatangan_vessel")
    ]
    per_port = selected.groupBy(F.col("port").alias("cabang")).agg(*aggregates)
    measures = [k for k, _ in KPI_ACTIVITIES] + ["kedatangan_vessel"]
    joined = report_branches(spark, fact, chosen).join(per_port, "cabang", "left").na.fill(0, measures)
    port_label = ", ".join(chosen) if chosen else ALL_PORTS_LABEL
    return joined.orderBy("cabang").select(
        F.lit(period_label(start, end)).alias("period_label"),
        F.lit(port_label).alias("port_label"),
        "cabang",
        *measures,
    )


def report_detail(fact: DataFrame, ports: Ports, start: str | None, end: str | None) -> DataFrame:
    """The activity summary of each report branch, months shown as labels ('Mei 2026')."""
    activity = report_activity(filter_events(fact, ports, start, end))
    return activity.withColumn("periode", month_label("periode"))
