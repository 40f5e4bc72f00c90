"""Stored summaries, distinct counts over ranges, and forecasts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxflow import fs
from boxflow.operators.forecast import teu_forecast
from boxflow.operators.presence import monthly_presence, presence_counts
from boxflow.plans.store import MonthStore, replace_dataset
from boxflow.plans.summaries import read_summaries, refresh_summaries, summarise_months
from boxrows import fact_frame, rows_of


def event(month: str, **values) -> dict:
    return {"activity_month": month, "activity_date": dt.datetime(int(month[:4]), int(month[5:]), 3), **values}


def test_presence_answers_any_ports_and_months(spark):
    arrival = {"is_vessel_arrival": True, "activity_group": "Bongkar"}
    rows = [
        event("2026-01", port="AAA", container_no="C1", vessel_voyage="V1", **arrival),
        event("2026-02", port="AAA", container_no="C1", vessel_voyage="V1", **arrival),
        event("2026-02", port="BBB", container_no="C1", vessel_voyage="V1", **arrival),
        event("2026-04", port="BBB", container_no="C2", vessel_voyage="UNKNOWN", **arrival),
    ]
    presence = monthly_presence(fact_frame(spark, rows))
    count = lambda *args: tuple(presence_counts(presence, *args).first())
    assert count("2026-01", "2026-04") == (2, 2)
    assert count("2026-01", "2026-02", ["AAA"]) == (1, 1)
    assert count("2026-03", "2026-04", ["AAA", "BBB"]) == (1, 0)
    assert count("2026-03", "2026-03") == (0, 0)


def test_only_changed_months_are_summarised_again(spark, workdir):
    store, path = f"{workdir}/store", f"{workdir}/summaries"
    rows = [event(m, event_id=f"{m}-{i}", port=p) for m in ("2026-01", "2026-02", "2026-03") for i, p in enumerate(("AAA", "BBB"))]
    replace_dataset(spark, fact_frame(spark, rows), store)
    assert refresh_summaries(spark, store, path) == ["2026-01", "2026-02", "2026-03"]
    assert refresh_summaries(spark, store, path) == []
    assert fs.list_files(spark, f"{path}/_live") == ["00000001.json"]

    MonthStore(spark, store).delete_month("2026-01")
    assert refresh_summaries(spark, store, path) == []
    kept = [r for r in rows if r["activity_month"] != "2026-01"]
    kept[0] = {**kept[0], "cy": None}
    replace_dataset(spark, fact_frame(spark, kept[::-1]), store)  # every month is written anew, one with a change
    before = {r["activity_month"]: r["f"] for r in read_summaries(spark, path).select("activity_month", F.input_file_name().alias("f")).collect()}
    assert refresh_summaries(spark, store, path) == ["2026-02"]
    after = {r["activity_month"]: r["f"] for r in read_summaries(spark, path).select("activity_month", F.input_file_name().alias("f")).collect()}
    assert before["2026-03"] == after["2026-03"] and before["2026-02"] != after["2026-02"]
    assert rows_of(read_summaries(spark, path)) == rows_of(summarise_months(fact_frame(spark, kept)))


def test_forecasts_beat_repeating_the_last_month(spark):
    months = [f"2025-{m:02d}" for m in range(1, 13)] + [f"2026-{m:02d}" for m in range(1, 6)]
    volumes = {"AAA": [50 + 9 * (-1) ** i for i in range(17)], "BBB": [20 + 6 * (i % 3) for i in range(17)]}
    rows = [event(m, port=p, teu=v[i], activity_group="Muat") for p, v in volumes.items() for i, m in enumerate(months) if (p, m) != ("BBB", "2025-04")]
    found = teu_forecast(fact_frame(spark, rows)).collect()
    assert len(found) == 2 * 2 * 6 and all(r["forecast_teu"] >= 0 for r in found)
    assert {r["activity_month"] for r in found} == {"2026-03", "2026-04", "2026-05", "2026-06", "2026-07", "2026-08"}
    known = [r for r in found if r["teu"] is not None]
    assert {(r["port"], r["activity_month"]): r["teu"] for r in known if r["mode"] == "Muat"} == {(p, months[i]): v[i] for p, v in volumes.items() for i in (14, 15, 16)}
    last = {(p, "Muat"): v[13] for p, v in volumes.items()}
    assert sum(abs(r["teu"] - r["forecast_teu"]) for r in known) <= sum(abs(r["teu"] - last.get((r["port"], r["mode"]), 0)) for r in known)


def test_forecasts_of_short_and_empty_histories(spark):
    assert teu_forecast(fact_frame(spark, [])).count() == 0
    found = teu_forecast(fact_frame(spark, [event("2026-12", teu=2)])).where("mode = 'Muat'").orderBy("activity_month").collect()
    assert [(r["activity_month"], r["teu"], r["forecast_teu"]) for r in found] == [("2026-12", 2, 0.0), ("2027-01", None, 2.0), ("2027-02", None, 2.0), ("2027-03", None, 2.0)]
