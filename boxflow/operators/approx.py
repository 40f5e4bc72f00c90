"""Approximate summaries for very large activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.operators.metrics import arrival_condition, ranking_activity
from boxflow.sources.tables import store_once

# HyperLogLog++ relative standard deviation: 2% keeps about 95% of estimates
# within 4% of the truth, inside a 5% error budget, with ~3 KB of state per group.
DISTINCT_RSD = 0.02


def approx_distinct_containers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact events and estimated distinct containers per (port, month, activity).

    A fixed-size sketch per group replaces the (group, container) shuffle an
    exact distinct count needs.
    """
    return fact.groupBy("port", "activity_month", "activity_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("container_no", rsd).cast("bigint").alias("containers"),
    )


def approx_vessel_arrivals(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct arriving voyages per port over the whole table."""
    return (
        fact.where(arrival_condition())
        .groupBy(F.col("port").alias("cabang"))
        .agg(F.approx_count_distinct("vessel_voyage", rsd).cast("bigint").alias("kedatangan_vessel"))
    )


def approx_cargo_heavy_hitters(fact: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Cargos carrying at least ``min_share`` of a port's full loading or discharge TEU.

    Cargo names are a low-cardinality key, so one partially aggregated pass over
    (port, mode, cargo) gives exact sums for the price of a sketch. They are stored, and the
    total of each port and mode is aggregated from them.
    """
    muat, bongkar = ranking_activity("Muat"), ranking_activity("Bongkar")
    mode = F.when(F.col("activity_name") == muat, "Muat").otherwise("Bongkar")
    sums = store_once(
        fact.where(F.col("activity_name").isin(muat, bongkar))
        .groupBy("port", mode.alias("mode"), "cargo")
        .agg(F.sum("teu").cast("bigint").alias("teu")),
        "cargos",
    )
    totals = sums.groupBy(F.col("port").alias("_port"), F.col("mode").alias("_mode")).agg(F.sum("teu").alias("_total"))
    shared = sums.join(totals, F.col("port").eqNullSafe(F.col("_port")) & (F.col("mode") == F.col("_mode")))
    return (
        shared.where((F.col("_total") > 0) & (F.col("teu") >= F.col("_total") * min_share))
        .select("port", "mode", "cargo", "teu", (F.col("teu") / F.col("_total")).alias("share"))
    )
