"""Whole-table views per port and month: the data behind every branch and period view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxflow.operators.metrics import (
    _unpivot,
    arrival_condition,
    change_columns,
    ranking_activity,
    trend_series_sums,
)
from boxflow.schema import KPI_ACTIVITIES, KPI_COLUMNS, TREND_MODES, TREND_SERIES


def kpi_matrix(fact: DataFrame, *more: Column) -> DataFrame:
    """The eight KPI TEU totals, vessel arrivals and any ``more`` aggregates for every (port, month) present."""
    arriving = arrival_condition()
    return fact.groupBy("port", "activity_month").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("activity_name") == name, F.col("teu"))), F.lit(0)).cast("bigint").alias(key)
            for key, name in KPI_ACTIVITIES
        ],
        F.count_distinct(F.when(arriving, F.col("vessel_voyage"))).cast("bigint").alias("vessel_arrivals"),
        *more,
    )


def _month_number(month: str) -> F.Column:
    """Months since year 0 of a yyyy-MM key (consecutive months differ by 1)."""
    return F.substring(F.col(month), 1, 4).cast("int") * 12 + F.substring(F.col(month), 6, 2).cast("int")


def kpi_comparison_all(fact: DataFrame) -> DataFrame:
    """Month-over-month change of every KPI for every (port, month) present.

    One pass over the fact: the KPI matrix is aggregated once, and each cell
    finds the previous calendar month of its port through a range frame of
    exactly one month over the matrix rows. A port's window holds one row per
    month of the matrix, never its events.
    """
    matrix = kpi_matrix(fact).withColumn("_m", _month_number("activity_month"))
    previous = Window.partitionBy("port").orderBy("_m").rangeBetween(-1, -1)
    paired = matrix.select(
        "port", "activity_month", *KPI_COLUMNS,
        *[F.coalesce(F.max(k).over(previous), F.lit(0)).cast("bigint").alias(f"{k}_prev") for k in KPI_COLUMNS],
    )
    rows = [{"kpi": F.lit(k), "current_value": F.col(k), "previous_value": F.col(f"{k}_prev")} for k in KPI_COLUMNS]
    long = _unpivot(paired, ["port", "activity_month"], rows)
    return long.select(
        "port", "activity_month", "kpi", "current_value", "previous_value",
        *change_columns(F.col("current_value"), F.col("previous_value")),
    )


def trend_by_port(fact: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Full/Empty/Transhipment TEU of both directions for every port and every month of the span.

    One pass: the per-(port, month) sums are gathered per port into a map keyed
    by month (one entry per month of data, not per event), and each port's axis
    is the exploded month sequence looked up in that map; gaps read 0.
    """
    sums = []
    for mode in TREND_MODES:
        sums += trend_series_sums(mode, f"_{mode}")
    columns = [f"{s}_{m}" for m in TREND_MODES for s in TREND_SERIES]
    per_month = fact.groupBy("port", "activity_month").agg(*sums)
    by_port = per_month.groupBy("port").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_month", F.struct(*columns)))).alias("_by_month")
    )
    span = F.sequence(F.to_date(F.lit(first_month), "yyyy-MM"), F.to_date(F.lit(last_month), "yyyy-MM"), F.expr("interval 1 month"))
    axis = by_port.select("port", "_by_month", F.explode(span).alias("_m")).select(
        "port", F.date_format("_m", "yyyy-MM").alias("activity_month"), "_by_month"
    )
    cell = F.try_element_at(F.col("_by_month"), F.col("activity_month"))
    grid = axis.select("port", "activity_month", *[F.coalesce(cell[c], F.lit(0)).cast("bigint").alias(c) for c in columns])
    rows = [
        {"mode": F.lit(m), "series": F.lit(s), "teu": F.col(f"{s}_{m}")} for m in TREND_MODES for s in TREND_SERIES
    ]
    return _unpivot(grid, ["port", "activity_month"], rows).select("port", "mode", "activity_month", "series", "teu")


def cargo_ranking_by_port(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Top cargos by TEU of full loading and of full discharge in every port.

    Totals per (port, mode, cargo) are aggregated first; the ranking window then
    runs over one small row per cargo, not over events.
    """
    mode = F.when(F.col("activity_name") == ranking_activity("Muat"), "Muat").otherwise("Bongkar")
    totals = (
        fact.where(F.col("activity_name").isin(ranking_activity("Muat"), ranking_activity("Bongkar")))
        .groupBy("port", mode.alias("mode"), "cargo")
        .agg(F.sum("teu").cast("bigint").alias("teu"))
    )
    order = Window.partitionBy("port", "mode").orderBy(F.col("teu").desc(), F.col("cargo").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= limit).select("port", "mode", "cargo", "teu", "rank")


def unmapped_transitions(fact: DataFrame) -> DataFrame:
    """Status pairs no rule classifies, with volume and first and last month."""
    return (
        fact.where(F.col("activity_name") == "UNMAPPED")
        .groupBy("prev_state", "curr_state")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("teu").cast("bigint").alias("teu"),
            F.min("activity_month").alias("first_month"),
            F.max("activity_month").alias("last_month"),
        )
    )
