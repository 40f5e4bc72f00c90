"""Filters and dashboard metrics on small fact rows built here, checked against hand or brute-force results."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boxflow.operators import approx, matrix, metrics, report
from boxflow.operators.filters import filter_events, normalise_ports
from boxflow.plans.dashboard import dashboard_refresh
from boxflow.schema import KPI_COLUMNS
from boxrows import fact_frame

MUAT_FULL = {"activity_name": "MUAT FULL", "activity_group": "Muat", "load_condition": "Full"}
BONGKAR_FULL = {"activity_name": "BONGKAR FULL", "activity_group": "Bongkar", "load_condition": "Full",
                "is_vessel_arrival": True, "curr_state": "FXD", "prev_state": "FOB"}
BONGKAR_MT_TRANS = {"activity_name": "BONGKAR MT TRANSHIPMENT", "activity_group": "Bongkar", "load_condition": "Empty",
                    "is_transshipment": True, "movement_scope": "Transhipment", "is_vessel_arrival": True,
                    "curr_state": "MIT", "prev_state": "MOB"}


def four_rows(spark):
    return fact_frame(
        spark,
        [
            {"activity_month": "2026-05", **MUAT_FULL},
            {"activity_month": "2026-05", "port": "BMS", **MUAT_FULL},
            {"activity_month": "2026-06", **BONGKAR_FULL},
            {"activity_month": "2026-06", "port": "BMS", **BONGKAR_FULL},
        ],
    )


def test_month_range_is_inclusive_and_checked(spark):
    fact = four_rows(spark)
    assert filter_events(fact, None, "2026-05", "2026-06").count() == 4
    assert filter_events(fact, None, "2026-06", "2026-06").count() == 2
    assert filter_events(fact, None, "2026-06").count() == 2
    assert filter_events(fact, "MKS", "2026-05", "2026-06").count() == 2
    assert filter_events(fact, ["MKS", "BMS"], None, None).count() == 4
    with pytest.raises(ValueError):
        filter_events(fact, None, "2026-06", "2026-05")


def test_port_choice_normalisation():
    assert normalise_ports(None) == []
    assert normalise_ports("Semua") == []
    assert normalise_ports(["Semua"]) == []
    assert normalise_ports("MKS") == ["MKS"]
    assert normalise_ports(["MKS", "BMS", "MKS"]) == ["MKS", "BMS"]


def test_filters_reach_the_scan(spark, workdir):
    from boxflow.plans.store import write_fact
    from boxflow.sources.fact import scan_fact

    write_fact(four_rows(spark), f"{workdir}/fact")
    plan = filter_events(scan_fact(spark, f"{workdir}/fact"), "MKS", "2026-05", "2026-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "activity_month" in plan
    assert "PushedFilters" in plan and ("In(port" in plan or "EqualTo(port" in plan)


def test_kpis_and_arrivals_count_each_voyage_once(spark):
    rows = [
        {"activity_month": "2026-05", **BONGKAR_FULL, "teu": 2},
        {"activity_month": "2026-06", **BONGKAR_FULL},
        {"activity_month": "2026-06", **BONGKAR_MT_TRANS, "vessel_voyage": "XYZ-1/2026"},
        {"activity_month": "2026-06", **BONGKAR_FULL, "vessel_voyage": "UNKNOWN"},
        {"activity_month": "2026-06", **MUAT_FULL},
    ]
    got = metrics.kpi_totals(fact_frame(spark, rows)).first().asDict()
    assert got == {
        "muat_full": 1, "muat_empty": 0, "muat_full_trans": 0, "muat_empty_trans": 0,
        "bongkar_full": 4, "bongkar_empty": 0, "bongkar_full_trans": 0, "bongkar_empty_trans": 1,
        "vessel_arrivals": 2,
    }


def test_comparison_windows_and_zero_previous(spark):
    assert metrics.previous_window("2026-05", "2026-06") == ("2026-03", "2026-04")
    assert metrics.previous_window("2026-01", "2026-01") == ("2025-12", "2025-12")
    fact = fact_frame(
        spark,
        [
            {"activity_month": "2026-03", **MUAT_FULL},
            {"activity_month": "2026-05", **MUAT_FULL},
            {"activity_month": "2026-06", **MUAT_FULL},
            {"activity_month": "2026-06", **MUAT_FULL},
        ],
    )
    got = {r["kpi"]: r for r in metrics.kpi_comparison(fact, None, "2026-05", "2026-06").collect()}
    assert set(got) == set(KPI_COLUMNS)
    assert (got["muat_full"]["current_value"], got["muat_full"]["previous_value"]) == (3, 1)
    assert got["muat_full"]["change_pct"] == pytest.approx(200.0)
    assert got["muat_full"]["change_state"] == "positive"
    first = {r["kpi"]: r for r in metrics.kpi_comparison(fact, None, "2026-03").collect()}
    assert all(r["change_pct"] == 0.0 and r["change_state"] == "neutral" for r in first.values())


def test_trend_fills_every_month_and_rejects_unknown_modes(spark):
    fact = four_rows(spark)
    rows = metrics.trend(fact, spark, "Muat", "2026-04", "2026-06").collect()
    assert len(rows) == 9
    by = {(r["activity_month"], r["series"]): r["teu"] for r in rows}
    assert by[("2026-05", "Full")] == 2 and by[("2026-04", "Full")] == 0 and by[("2026-06", "Empty")] == 0
    present = metrics.trend_present(fact, "Bongkar").collect()
    assert {r["activity_month"] for r in present} == {"2026-05", "2026-06"}
    with pytest.raises(ValueError):
        metrics.trend(fact, spark, "Other", "2026-05", "2026-06")
    with pytest.raises(ValueError):
        metrics.trend_present(fact, "muat")


def test_cargo_ranking_top_k_with_ties(spark):
    cargos = {"RICE": 3, "SUGAR": 3, "COAL": 5, "SALT": 1, "WOOD": 2, "IRON": 1, "CORN": 4}
    rows = [{"cargo": c, **MUAT_FULL} for c, n in cargos.items() for _ in range(n)]
    rows += [{"cargo": "FISH", **BONGKAR_FULL}] * 9
    got = [(r["cargo"], r["teu"], r["rank"]) for r in metrics.cargo_ranking(fact_frame(spark, rows), "Muat").orderBy("rank").collect()]
    assert got == [("COAL", 5, 1), ("CORN", 4, 2), ("RICE", 3, 3), ("SUGAR", 3, 4), ("WOOD", 2, 5)]
    other = metrics.cargo_ranking(fact_frame(spark, rows), "anything else").collect()
    assert [(r["cargo"], r["teu"]) for r in other] == [("FISH", 9)]


def test_composition_is_a_full_grid_summing_to_the_state_totals(spark):
    rows = [
        {"curr_state": "FXD", "grade": "A", "size_group": "40", "size_ft": 40, "teu": 2},
        {"curr_state": "FXD", "grade": "Other", "size_group": "Other", "size_ft": None, "teu": 0},
        {"curr_state": "MOB", "grade": "C", "size_group": "20", "teu": 1},
        {"curr_state": "FTL", "grade": "B", "size_group": "20", "teu": 1},
    ]
    fact = fact_frame(spark, rows)
    grade = metrics.composition_grade(fact).collect()
    size = metrics.composition_size(fact).collect()
    assert len(grade) == 16 and len(size) == 12
    assert sum(r["teu"] for r in grade) == sum(r["teu"] for r in size) == 3
    assert {(r["curr_state"], r["bucket_label"]): r["teu"] for r in grade}[("FXD", "Grade A")] == 2


def test_stuffing_balance(spark):
    names = ["STUFFING DALAM", "STUFFING LUAR", "STUFFING LUAR", "STRIPPING DALAM"]
    fact = fact_frame(spark, [{"activity_name": n, "activity_group": n.split()[0].title()} for n in names])
    got = {r["activity_group"]: (r["inside_teu"], r["outside_teu"], r["total_teu"]) for r in metrics.stuffing_stripping(fact).collect()}
    assert got == {"Stuffing": (1, 2, 3), "Stripping": (1, 0, 1)}


def test_vessel_detail_matches_a_brute_force_count(spark):
    rows = []
    for i in range(60):
        base = [MUAT_FULL, BONGKAR_FULL, BONGKAR_MT_TRANS][i % 3]
        rows.append({
            **base,
            "port": ["MKS", "BMS"][i % 2],
            "vessel_voyage": ["V-1/2026", "V-2/2026", "UNKNOWN"][i % 5 % 3],
            "activity_month": ["2026-05", "2026-06"][i % 4 // 2],
            "size_ft": [20, 40, None, 45][i % 4],
            "teu": [1, 2, 0, 2][i % 4],
        })
    want = defaultdict(lambda: defaultdict(int))
    names = {"MUAT FULL": "muat_{}_fl", "BONGKAR FULL": "bongkar_{}_fl", "BONGKAR MT TRANSHIPMENT": "bongkar_trans_{}_mt"}
    for r in rows:
        if r["vessel_voyage"] == "UNKNOWN":
            continue
        key = (r["port"], r["vessel_voyage"], r["activity_month"])
        size = "40" if (r["size_ft"] or 0) >= 40 else "20"
        want[key][names[r["activity_name"]].format(size)] += 1
        want[key]["total"] += 1
    detail = metrics.vessel_detail(fact_frame(spark, rows)).collect()
    assert len(detail) == len(want)
    for d in detail:
        expected = want[(d["port"], d["vessel_voyage"], d["activity_month"])]
        assert {c: d[c] for c in metrics.vessel_detail_columns() + ["total"] if d[c]} == dict(expected)
    months = [d["activity_month"] for d in detail]
    assert months == sorted(months, reverse=True)
    found = metrics.vessel_search(metrics.vessel_detail(fact_frame(spark, rows)), " JUN ").collect()
    assert {d["activity_month"] for d in found} == {"2026-06"}
    assert metrics.vessel_search(metrics.vessel_detail(fact_frame(spark, rows)), "").count() == len(want)


def test_report_tables(spark):
    fact = four_rows(spark)
    activity = report.report_activity(fact).collect()
    assert sum(r["jumlah_event"] for r in activity) == 4 and {r["transisi_status"] for r in activity} == {"FTL - FOB", "FOB - FXD"}
    arrivals = {r["cabang"]: r["kedatangan_vessel"] for r in report.report_arrivals(fact).collect()}
    assert arrivals == {"MKS": 1, "BMS": 1}
    overview = report.report_overview(spark, fact, ["MKS", "SUB"], "2026-05", "2026-06").collect()
    by = {r["cabang"]: r for r in overview}
    assert set(by) == {"MKS", "SUB"} and by["SUB"]["muat_full"] == 0 and by["MKS"]["bongkar_full"] == 1
    assert by["MKS"]["period_label"] == "Mei 2026 - Jun 2026"


def test_kpi_matrix_sums_to_the_totals(spark):
    fact = four_rows(spark)
    cells = matrix.kpi_matrix(fact).collect()
    totals = metrics.kpi_totals(fact).first()
    for k in KPI_COLUMNS[:-1]:
        assert sum(c[k] for c in cells) == totals[k]


def test_dashboard_panels_equal_the_single_metrics(spark):
    fact = four_rows(spark)
    panels = dashboard_refresh(spark, fact, None, "2026-05", "2026-06")
    kpi = {r["item"]: r["value"] for r in panels.where(F.col("panel") == "kpi").collect()}
    assert kpi == metrics.kpi_totals(fact).first().asDict()
    counts = {r["panel"]: r["count"] for r in panels.groupBy("panel").count().collect()}
    assert counts["composition_grade"] == 16 and counts["composition_size"] == 12 and counts["trend_muat"] == 6


def test_approximate_counts_stay_close_to_exact(spark):
    rows = [{"container_no": f"C{i % 700:07d}", "activity_month": "2026-06", **BONGKAR_FULL,
             "vessel_voyage": f"V-{i % 300}/2026"} for i in range(3000)]
    fact = fact_frame(spark, rows)
    got = approx.approx_distinct_containers(fact).first()
    assert got["events"] == 3000 and abs(got["containers"] - 700) <= 0.05 * 700
    arrivals = approx.approx_vessel_arrivals(fact).first()
    assert abs(arrivals["kedatangan_vessel"] - 300) <= 0.05 * 300
    heavy = approx.approx_cargo_heavy_hitters(fact_frame(spark, [{"cargo": "A", **MUAT_FULL}] * 99 + [{"cargo": "B", **MUAT_FULL}]))
    assert [(r["cargo"], r["teu"]) for r in heavy.collect()] == [("A", 99)]


def test_dashboard_panels_equal_metrics_over_the_events(spark, small_folder):
    from boxflow.sources.fact import scan_fact

    fact = scan_fact(spark, f"{small_folder}/published_events.parquet")
    months = [r[0] for r in fact.select("activity_month").distinct().orderBy("activity_month").collect()]
    start, end = months[len(months) // 2], months[-1]
    ports = [r[0] for r in fact.groupBy("port").count().orderBy(F.desc("count"), "port").limit(3).collect()]
    panels = dashboard_refresh(spark, fact, ports, start, end).cache()
    events = filter_events(fact, ports, start, end)

    def panel(name):
        return {(r["item"], r["series"]): (r["value"], r["previous"], r["change_pct"]) for r in panels.where(F.col("panel") == name).collect()}

    comparison = metrics.kpi_comparison(fact, ports, start, end).collect()
    assert panel("kpi") == {(r["kpi"], r["change_state"]): (r["current_value"], r["previous_value"], r["change_pct"]) for r in comparison}
    for mode in ("Muat", "Bongkar"):
        trend = metrics.trend(events, spark, mode, start, end).collect()
        assert panel(f"trend_{mode.lower()}") == {(r["activity_month"], r["series"]): (r["teu"], None, None) for r in trend}
        ranking = metrics.cargo_ranking(events, mode).collect()
        assert panel(f"cargo_{mode.lower()}") == {(r["cargo"], str(r["rank"])): (r["teu"], None, None) for r in ranking}
    grade = metrics.composition_grade(events).collect()
    assert panel("composition_grade") == {(r["curr_state"], r["bucket_label"]): (r["teu"], None, None) for r in grade}
    size = metrics.composition_size(events).collect()
    assert panel("composition_size") == {(r["curr_state"], r["bucket_label"]): (r["teu"], None, None) for r in size}
    stuffing = metrics.stuffing_stripping(events).collect()
    assert panel("stuffing_inside") == {(r["activity_group"], "inside"): (r["inside_teu"], None, None) for r in stuffing}
    detail = metrics.vessel_detail(events).collect()
    want = {("|".join([r["port"], r["vessel_voyage"], r["activity_month"]]), c): (r[c], None, None)
            for r in detail for c in metrics.vessel_detail_columns() + ["total"]}
    assert panel("vessel_detail") == want
    panels.unpersist()


def test_successors_of_a_hot_container_spread_over_partitions(spark):
    import datetime as dt

    from boxflow.operators.dwell import EVENT_ORDER, container_dwell, next_events

    rows = []
    for i in range(300):
        rows.append({"container_no": "HOT0000001", "event_id": f"H{i}", "activity_date": dt.datetime(2026, 1, 1) + dt.timedelta(days=i // 3),
                     "updated_at": dt.datetime(2026, 1, 1, i % 24), **(BONGKAR_FULL if i % 2 else MUAT_FULL)})
    for i in range(40):
        rows.append({"container_no": f"C{i % 7:09d}", "event_id": f"K{i}", "port": ["MKS", "BMS"][i % 2],
                     "activity_date": dt.datetime(2026, 2, 1) + dt.timedelta(days=i), **(BONGKAR_FULL if i % 3 else MUAT_FULL)})
    rows.append({"container_no": "UNKNOWN", "event_id": "U1", **BONGKAR_FULL})
    fact = fact_frame(spark, rows).withColumn("activity_month", F.date_format("activity_date", "yyyy-MM"))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        events = fact.where(F.col("container_no") != "UNKNOWN").select(*EVENT_ORDER, "activity_month")
        got = {r["event_id"]: r["next_activity_date"] for r in next_events(events, ("activity_date",)).collect()}
        dwell = {(r["port"], r["activity_month"]): (r["discharges"], r["moved"], r["total_dwell_days"]) for r in container_dwell(fact).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    local = sorted((r for r in fact.collect() if r["container_no"] != "UNKNOWN"), key=lambda r: tuple(r[c] for c in EVENT_ORDER))
    want = {}
    for a, b in zip(local, local[1:] + [None]):
        same = b is not None and (a["port"], a["container_no"]) == (b["port"], b["container_no"])
        want[a["event_id"]] = b["activity_date"] if same else None
    assert got == want
    expected = {}
    for r in local:
        if r["activity_group"] == "Bongkar":
            d, m, t = expected.get((r["port"], r["activity_month"]), (0, 0, 0))
            nxt = want[r["event_id"]]
            expected[(r["port"], r["activity_month"])] = (d + 1, m + (nxt is not None), t + ((nxt - r["activity_date"]).days if nxt else 0))
    assert dwell == {k: (d, m, t if m else None) for k, (d, m, t) in expected.items()}


def test_vessel_calls_count_only_vessel_moves_of_known_voyages(spark):
    import datetime as dt

    rows = [
        {**MUAT_FULL, "activity_date": dt.datetime(2026, 6, 1), "teu": 2},
        {**MUAT_FULL, "activity_date": dt.datetime(2026, 6, 3)},
        {**BONGKAR_FULL, "activity_date": dt.datetime(2026, 6, 2)},
        {**BONGKAR_FULL, "vessel_voyage": "UNKNOWN"},
        {"activity_name": "STUFFING DALAM", "activity_group": "Stuffing", "activity_date": dt.datetime(2026, 6, 20)},
    ]
    calls = metrics.vessel_calls(fact_frame(spark, rows)).collect()
    assert len(calls) == 1
    call = calls[0]
    assert (call["port"], call["vessel_voyage"], call["call_days"]) == ("MKS", "KLM-47/2026", 3)
    assert (call["boxes_loaded"], call["boxes_discharged"], call["teu_loaded"], call["teu_discharged"]) == (2, 1, 3, 1)
    assert call["boxes_per_day"] == pytest.approx(1.0)
