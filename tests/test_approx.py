"""Approximate summaries against exact counts on the sf0.01 tables: error bounds and exact key sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxflow import jobs
from boxflow.operators import report


@pytest.fixture(scope="module")
def folder():
    from boxrows import data_root

    return f"{data_root()}/sf0.01"


def share_within(pairs, tolerance):
    good = sum(1 for est, exact in pairs if abs(est - exact) <= tolerance * exact)
    return good / len(pairs)


def test_distinct_containers_within_five_percent(spark, folder):
    fact = jobs.published(spark, folder)
    approx = jobs.approx_distinct_containers(spark, folder)
    exact = fact.groupBy("port", "activity_month", "activity_name").agg(
        F.count(F.lit(1)).alias("exact_events"), F.count_distinct("container_no").alias("exact")
    )
    joined = approx.join(exact, ["port", "activity_month", "activity_name"], "full").collect()
    assert all(r["events"] == r["exact_events"] for r in joined)
    assert share_within([(r["containers"], r["exact"]) for r in joined], 0.05) >= 0.95


def test_vessel_arrivals_within_five_percent(spark, folder):
    approx = {r["cabang"]: r["kedatangan_vessel"] for r in jobs.approx_vessel_arrivals(spark, folder).collect()}
    exact = {r["cabang"]: r["kedatangan_vessel"] for r in report.report_arrivals(jobs.published(spark, folder)).collect()}
    assert set(approx) == set(exact)
    assert share_within([(approx[p], exact[p]) for p in exact], 0.05) >= 0.95


def test_heavy_hitters_keep_every_large_cargo(spark, folder):
    fact = jobs.published(spark, folder)
    found = {(r["port"], r["mode"], r["cargo"]): r for r in jobs.approx_cargo_heavy_hitters(spark, folder).collect()}
    mode = F.when(F.col("activity_name") == "MUAT FULL", "Muat").otherwise("Bongkar")
    exact = (
        fact.where(F.col("activity_name").isin("MUAT FULL", "BONGKAR FULL"))
        .groupBy("port", mode.alias("mode"), "cargo").agg(F.sum("teu").alias("teu"))
        .collect()
    )
    totals = {}
    for r in exact:
        totals[(r["port"], r["mode"])] = totals.get((r["port"], r["mode"]), 0) + r["teu"]
    for r in exact:
        total = totals[(r["port"], r["mode"])]
        key = (r["port"], r["mode"], r["cargo"])
        if total > 0 and r["teu"] >= 0.02 * total:
            assert key in found and abs(found[key]["teu"] - r["teu"]) <= 0.01 * total
        if total > 0 and r["teu"] < 0.01 * total:
            assert key not in found
