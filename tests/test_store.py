"""Month store jobs in temporary folders: import, duplicate month, publish, delete, bulk import, restart,
replace, fingerprints, CSV round trip and streaming ingest. All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from boxflow import fs
from boxflow.operators.catalogue import monthly_summary
from boxflow.operators.matrix import kpi_matrix
from boxflow.operators.status import container_status, latest_events
from boxflow.operators.validate import CheckFailed, DuplicateMonthError, import_check, schema_check
from boxflow.operators.classify import changed_rules
from boxflow.plans.store import MonthStore, replace_dataset, stored_months, write_fact
from boxflow.schema import FACT_SCHEMA, RAW_COLUMNS
from boxflow.sources.fact import dataset_version, last_refreshed, scan_fact
from boxflow.sources.raw import export_headers, scan_raw_csv
from boxflow.sources.versions import live_record
from boxflow.streaming import ingest
from boxflow.streaming.ingest import IngestTargets, current_status, run_ingest
from boxrows import fact_frame, raw_event, raw_frame, rows_of, rules_frame

STAMP = dt.datetime(2026, 7, 1, 9, 0, 0)


def month_rows(month: int, count: int, prefix: str) -> list[dict]:
    return [
        raw_event(
            NO_HISTORY=f"{prefix}{i}",
            NO_CONTAINER=f"TEST{i:07d}",
            CTGLSTATUS=f"{i % 28 + 1:02d}/{month:02d}/2026",
            CTSTAMP=f"{i % 28 + 1:02d}/{month:02d}/2026 08:00:00",
        )
        for i in range(count)
    ]


def deliveries_of(spark, names):
    rows = [(n, dt.datetime(2026, 7, 1, 10, i), 1000, "TRM") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, byte_size bigint, sender string")


def test_store_round_trip(spark, small_folder, workdir):
    rules = rules_frame(spark, small_folder)
    raw = raw_frame(spark, month_rows(6, 25, "H"), "2026-06.csv")
    deliveries = deliveries_of(spark, ["2026-06.csv"])
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")

    summary = store.import_month(raw, deliveries, rules, "2026-06.csv", STAMP)
    assert (summary.month, summary.month_label, summary.events, summary.containers) == ("2026-06", "Jun 2026", 25, 25)
    catalogue = monthly_summary(store.events(), store.published_events()).collect()
    assert [(r["month"], r["events"], r["refresh_status"]) for r in catalogue] == [("2026-06", 25, "Belum refresh")]
    assert catalogue[0]["ingested_at_text"] == "01 Jul 2026 09:00"

    with pytest.raises(DuplicateMonthError):
        store.import_month(raw, deliveries, rules, "2026-06.csv", STAMP)
    assert store.events().count() == 25

    published = store.publish()
    assert published["events"] == 25 and published["months"] == 1
    catalogue = monthly_summary(store.events(), store.published_events()).collect()
    assert [(r["month"], r["refresh_status"], r["is_published"]) for r in catalogue] == [("2026-06", "Sudah refresh", True)]

    assert store.delete_month("2026-06") == 25
    assert store.events().count() == 0 and store.months() == []
    assert monthly_summary(store.events(), store.published_events()).count() == 0
    with pytest.raises(ValueError):
        store.delete_month("2026-06")
    with pytest.raises(ValueError):
        store.publish()
    assert store.published_events().count() == 25


def test_bulk_import_is_all_or_nothing_and_restartable(spark, small_folder, workdir):
    rules = rules_frame(spark, small_folder)
    raw = raw_frame(spark, month_rows(5, 10, "A"), "2026-05.csv").unionByName(
        raw_frame(spark, month_rows(6, 12, "B"), "2026-06.csv")
    )
    bad = raw.unionByName(raw_frame(spark, month_rows(7, 3, "A"), "2026-07.csv"))
    deliveries = deliveries_of(spark, ["2026-05.csv", "2026-06.csv", "2026-07.csv"])
    names = ["2026-05.csv", "2026-06.csv"]

    clean = MonthStore(spark, f"{workdir}/a/managed", f"{workdir}/a/published")
    result = clean.import_months(raw, deliveries, rules, files=names, ingested_at=STAMP)
    assert result["added_events"] == 22 and result["total_events"] == 22 and result["months"] == ["2026-05", "2026-06"]
    assert result["rows_removed"] == 0
    assert clean.published_events().count() == 22

    failing = MonthStore(spark, f"{workdir}/b/managed", f"{workdir}/b/published")
    with pytest.raises(CheckFailed):
        failing.import_months(bad, deliveries, rules, files=names + ["2026-07.csv"], ingested_at=STAMP)
    assert failing.events().count() == 0 and failing.months() == []

    stopped = MonthStore(spark, f"{workdir}/c/managed", f"{workdir}/c/published")
    finish = stopped._finish

    def stop_once(plan, mode):
        raise RuntimeError("stopped")

    stopped._finish = stop_once
    with pytest.raises(RuntimeError):
        stopped.import_months(raw, deliveries, rules, files=names, ingested_at=STAMP)
    assert stopped.events().count() == 0
    stopped._finish = finish
    stopped.import_months(raw, deliveries, rules, files=names, ingested_at=STAMP)
    assert rows_of(stopped.events()) == rows_of(clean.events())
    assert rows_of(stopped.published_events()) == rows_of(clean.events())

    replaced = clean.import_months(raw_frame(spark, month_rows(8, 4, "C"), "2026-08.csv"), deliveries_of(spark, ["2026-08.csv"]),
                                   rules, files=["2026-08.csv"], mode="replace", ingested_at=STAMP)
    assert replaced["total_events"] == 4 and clean.months() == ["2026-08"]


def test_reload_month_keeps_other_months(spark, small_folder, workdir):
    rules = rules_frame(spark, small_folder)
    store = MonthStore(spark, f"{workdir}/managed")
    raw = raw_frame(spark, month_rows(5, 10, "A"), "2026-05.csv").unionByName(raw_frame(spark, month_rows(6, 12, "B"), "2026-06.csv"))
    store.import_months(raw, deliveries_of(spark, ["2026-05.csv", "2026-06.csv"]), rules, ingested_at=STAMP)
    again = raw_frame(spark, month_rows(6, 7, "N"), "2026-06-fixed.csv")
    summary = store.reload_month(again, deliveries_of(spark, ["2026-06-fixed.csv"]), rules, "2026-06-fixed.csv", STAMP)
    assert summary.events == 7
    counts = {r["activity_month"]: r["count"] for r in store.events().groupBy("activity_month").count().collect()}
    assert counts == {"2026-05": 10, "2026-06": 7}


def test_replace_dataset_and_fingerprints(spark, workdir):
    path = f"{workdir}/fact"
    first = fact_frame(spark, [{"activity_month": "2026-05"}, {"activity_month": "2026-06"}])
    assert last_refreshed(spark, path).first()["last_refreshed"] is None
    assert write_fact(first, path) == 2
    before = {tuple(r) for r in dataset_version(spark, path).collect()}
    assert len(before) == 2 and stored_months(spark, path) == ["2026-05", "2026-06"]
    second = fact_frame(spark, [{"activity_month": "2026-07", "event_id": f"N{i}"} for i in range(3)])
    assert replace_dataset(spark, second, path) == 3
    assert rows_of(scan_fact(spark, path)) == rows_of(second)
    after = {tuple(r) for r in dataset_version(spark, path).collect()}
    assert before.isdisjoint(after)
    assert last_refreshed(spark, path).first()["last_refreshed"] is not None
    assert stored_months(spark, path) == ["2026-07"]
    assert scan_fact(spark, f"{workdir}/absent").count() == 0 and tuple(scan_fact(spark, f"{workdir}/absent").schema) == tuple(FACT_SCHEMA)


def test_schema_check_lists_differences(spark):
    same = schema_check(spark, FACT_SCHEMA, FACT_SCHEMA)
    assert same.count() == 0
    from pyspark.sql import types as T

    changed = T.StructType([f if f.name != "teu" else T.StructField("teu", T.IntegerType()) for f in FACT_SCHEMA.fields][:-1])
    diffs = {(r["position"], r["stored_type"], r["batch_type"]) for r in schema_check(spark, FACT_SCHEMA, changed).collect()}
    assert diffs == {(21, "tinyint", "int"), (27, "boolean", None)}


def test_csv_files_read_back_with_line_numbers(spark, workdir):
    folder = f"{workdir}/csv"
    os.makedirs(folder)
    expected = []
    for name, count in (("a.csv", 5), ("b.csv", 3)):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(list(RAW_COLUMNS) + ["REMARKS"])
            for i in range(count):
                row = raw_event(NO_HISTORY=f"{name}-{i}", CARGOALIAS="Beras, putih" if i == 1 else "")
                writer.writerow([row[c] for c in RAW_COLUMNS] + ["note"])
                expected.append((name, i + 2, f"{name}-{i}", "Beras, putih" if i == 1 else None))
    frame = scan_raw_csv(spark, folder)
    got = sorted((r["source_file"], r["source_line"], r["NO_HISTORY"], r["CARGOALIAS"]) for r in frame.collect())
    assert got == sorted(expected)
    assert "REMARKS" not in frame.columns


def test_streaming_ingest_applies_each_file_once(spark, small_folder, workdir):
    rules = rules_frame(spark, small_folder)
    store_path = f"{workdir}/store"
    write_fact(fact_frame(spark, [{"activity_month": "2026-04", "event_id": "OLD1"}]), store_path)
    files = {
        "2026-05.csv": month_rows(5, 6, "A"),
        "2026-06.csv": month_rows(6, 4, "B"),
        "2026-06-again.csv": month_rows(6, 3, "C"),
    }
    raw = None
    for name, rows in files.items():
        part = raw_frame(spark, rows, name)
        raw = part if raw is None else raw.unionByName(part)
    raw = raw.cache()
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    for i, name in enumerate(files):
        path = f"{landing}/delivery-{i}.json"
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(json.dumps({"file_name": name, "received_at": f"2026-07-01T10:0{i}:00", "byte_size": 10, "sender": "TRM"}) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    targets = IngestTargets(store_path, f"{workdir}/kpi", f"{workdir}/latest", f"{workdir}/quarantine", f"{workdir}/ledger", f"{workdir}/checkpoint")

    def rows_for(name):
        return raw.where(F.col("source_file") == name)

    run_ingest(spark, landing, rows_for, rules, targets, STAMP)
    first = rows_of(scan_fact(spark, store_path))
    run_ingest(spark, landing, rows_for, rules, targets, STAMP)
    assert rows_of(scan_fact(spark, store_path)) == first
    counts = {r["activity_month"]: r["count"] for r in scan_fact(spark, store_path).groupBy("activity_month").count().collect()}
    assert counts == {"2026-04": 1, "2026-05": 6, "2026-06": 4}
    quarantined = [json.loads(open(f"{workdir}/quarantine/{n}").read()) for n in os.listdir(f"{workdir}/quarantine") if n.endswith(".json")]
    assert [(q["file_name"], q["verdict"]) for q in quarantined] == [("2026-06-again.csv", "month_stored")]
    kpi = spark.read.parquet(targets.kpi)
    assert rows_of(kpi.select(*sorted(kpi.columns))) == rows_of(kpi_matrix(scan_fact(spark, store_path)).select(*sorted(kpi.columns)))
    assert rows_of(current_status(spark, targets)) == rows_of(container_status(scan_fact(spark, store_path)))
    assert fs.exists(spark, targets.checkpoint)


def test_reader_reloads_only_after_a_change(spark, workdir):
    from boxflow.sources.fact import FactReader

    path = f"{workdir}/fact"
    write_fact(fact_frame(spark, [{"activity_month": "2026-05"}]), path)
    reader = FactReader(spark, path)
    assert reader.frame().count() == 1 and reader.reload_if_changed() is False
    replace_dataset(spark, fact_frame(spark, [{"activity_month": "2026-06", "event_id": f"N{i}"} for i in range(4)]), path)
    assert reader.reload_if_changed() is True
    assert reader.frame().count() == 4 and reader.reload_if_changed() is False


def test_build_dataset_summary(spark, small_folder, workdir):
    from boxflow.plans.store import build_dataset

    raw = raw_frame(spark, month_rows(5, 3, "A"), "2026-05.csv")
    summary = build_dataset(spark, raw, rules_frame(spark, small_folder), f"{workdir}/built", STAMP)
    assert summary.rows == 3 and summary.stored_bytes > 0
    assert summary.first_date == dt.datetime(2026, 5, 1) and summary.last_date == dt.datetime(2026, 5, 3)


def test_csv_exports_import_with_a_listed_delivery_list(spark, small_folder, workdir):
    from boxflow.sources.raw import deliveries_from_files

    folder = f"{workdir}/exports"
    os.makedirs(folder)
    for name, month, prefix in (("2026-05.csv", 5, "A"), ("2026-06.csv", 6, "B"), ("notes.txt", 6, "C")):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(list(RAW_COLUMNS))
            for row in month_rows(month, 4, prefix):
                writer.writerow([row[c] for c in RAW_COLUMNS])
    deliveries = deliveries_from_files(spark, folder)
    assert sorted(r["file_name"] for r in deliveries.collect()) == ["2026-05.csv", "2026-06.csv", "notes.txt"]
    raw = scan_raw_csv(spark, [f"{folder}/2026-05.csv", f"{folder}/2026-06.csv"])
    store = MonthStore(spark, f"{workdir}/managed")
    verdicts = {r["source_file"]: r["verdict"] for r in store.verdicts(raw, deliveries).collect()}
    assert verdicts == {"2026-05.csv": "ok", "2026-06.csv": "ok", "notes.txt": "unsupported"}
    result = store.import_months(raw, deliveries, rules_frame(spark, small_folder), files=["2026-05.csv", "2026-06.csv"], ingested_at=STAMP)
    assert result["total_events"] == 8 and store.months() == ["2026-05", "2026-06"]


def test_command_line_build_import_publish_delete(spark, small_folder, workdir):
    from boxflow.cli import run

    folder = f"{workdir}/exports"
    os.makedirs(folder)
    for name, month, prefix in (("2026-05.csv", 5, "A"), ("2026-06.csv", 6, "B")):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(list(RAW_COLUMNS))
            for row in month_rows(month, 3, prefix):
                writer.writerow([row[c] for c in RAW_COLUMNS])
    rules = f"{small_folder}/activity_rules.parquet"
    built = run(spark, ["build", "--rules", rules, "--output", f"{workdir}/built", folder])
    assert built["rows"] == 6 and built["stored_bytes"] > 0
    imported = run(spark, ["import", "--rules", rules, "--managed", f"{workdir}/managed", "--published", f"{workdir}/published",
                           f"{folder}/2026-05.csv", f"{folder}/2026-06.csv"])
    assert imported["total_events"] == 6 and imported["months"] == ["2026-05", "2026-06"] and imported["published_events"] == 6
    assert run(spark, ["delete-month", "--managed", f"{workdir}/managed", "--month", "2026-05"]) == {"month": "2026-05", "events": 3}
    assert run(spark, ["publish", "--managed", f"{workdir}/managed", "--published", f"{workdir}/published"])["events"] == 3


def test_csv_line_numbers_hold_across_splits(spark, workdir):
    folder = f"{workdir}/split"
    os.makedirs(folder)
    expected = {}
    for name, count in (("big.csv", 400), ("small.csv", 7)):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(list(RAW_COLUMNS))
            for i in range(count):
                row = raw_event(NO_HISTORY=f"{name}-{i}")
                writer.writerow([row[c] for c in RAW_COLUMNS])
                expected[(name, i + 2)] = f"{name}-{i}"
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        frame = scan_raw_csv(spark, folder)
        assert frame.rdd.getNumPartitions() > 5
        got = {(r["source_file"], r["source_line"]): r["NO_HISTORY"] for r in frame.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_bulk_import_counts_rows_removed_as_repeats(spark, small_folder, workdir):
    # Made-up export: two id-less copies of one event (the later one has the nearer previous date) and one more row.
    rows = [
        raw_event(PREV_TGLSTATUS="01/06/2026"),
        raw_event(NO_CONTAINER=" bxfu4821390 ", PREV_TGLSTATUS="09/06/2026"),
        raw_event(NO_HISTORY="H77", NO_CONTAINER="TEST7654321"),
    ]
    raw = raw_frame(spark, rows, "2026-06.csv")
    store = MonthStore(spark, f"{workdir}/managed")
    result = store.import_months(raw, deliveries_of(spark, ["2026-06.csv"]), rules_frame(spark, small_folder), ingested_at=STAMP)
    assert (result["added_events"], result["rows_removed"], result["total_events"]) == (2, 1, 2)
    kept = {r["event_id"][:4]: r["container_no"] for r in store.events().collect()}
    assert kept == {"SYN-": "bxfu4821390", "H77": "TEST7654321"}


def test_bulk_import_without_a_good_file_only_publishes(spark, small_folder, workdir):
    # Two made-up exports of one month: neither may go in.
    raw = raw_frame(spark, month_rows(6, 3, "A"), "one.csv").union(raw_frame(spark, month_rows(6, 3, "B"), "two.csv"))
    exports = (raw, deliveries_of(spark, ["one.csv", "two.csv"]), rules_frame(spark, small_folder))
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    with pytest.raises(CheckFailed):
        store.import_months(*exports, ingested_at=STAMP)
    write_fact(fact_frame(spark, [{"activity_month": "2026-05"}]), store.managed)
    for _ in range(2):
        result = store.import_months(*exports, ingested_at=STAMP)
        assert (result["added_events"], result["total_events"], result["published_events"], result["months"]) == (0, 1, 1, [])
    with pytest.raises(CheckFailed):
        store.import_months(*exports, mode="replace", ingested_at=STAMP)
    assert store.months() == ["2026-05"]


def test_files_that_arrive_together_are_judged_in_one_pass(spark, monkeypatch):
    # Two made-up exports of one month and a file without rows.
    raw = raw_frame(spark, month_rows(6, 3, "A"), "one.csv").union(raw_frame(spark, month_rows(6, 3, "B"), "two.csv"))
    deliveries = [r.asDict() for r in deliveries_of(spark, ["one.csv", "two.csv", "none.csv"]).collect()]
    passes = []
    monkeypatch.setattr(ingest, "import_check", lambda *args: passes.append(args) or import_check(*args))
    judged = ingest.judge_files(spark, deliveries, lambda name: raw.where(F.col("source_file") == name))
    assert len(passes) == 1
    assert {name: ingest.verdict_now(row, []) for name, row in judged.items()} == {"one.csv": "ok", "two.csv": "ok", "none.csv": "empty"}
    assert ingest.verdict_now(judged["two.csv"], ["2026-06"]) == "month_stored"
    scans = []
    together = ingest.judge_files(spark, deliveries, None, lambda names: scans.append(names) or raw.where(F.col("source_file").isin(names)))
    assert together == judged and scans == [["none.csv", "one.csv", "two.csv"]]


def test_importing_again_after_a_delete_works(spark, small_folder, workdir):
    rules = rules_frame(spark, small_folder)
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    again = (raw_frame(spark, month_rows(6, 10, "A"), "2026-06.csv"), deliveries_of(spark, ["2026-06.csv"]), rules, ["2026-06.csv"])
    for _ in range(2):
        assert store.import_months(*again, ingested_at=STAMP)["total_events"] == 10
        assert store.delete_month("2026-06") == 10
    store.import_months(*again, ingested_at=STAMP)
    with pytest.raises(DuplicateMonthError):
        store.import_months(*again, ingested_at=STAMP)


def test_a_restart_goes_on_from_the_months_already_written(spark, small_folder, workdir, monkeypatch):
    from boxflow.plans import store as plans

    exports = (raw_frame(spark, month_rows(6, 4, "A"), "2026-06.csv"), deliveries_of(spark, ["2026-06.csv"]), rules_frame(spark, small_folder))
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopping:
        stopping.setattr(store, "_finish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.import_months(*exports, ["2026-06.csv"], ingested_at=STAMP)
    assert store.months() == stored_months(spark, store.published) == []
    for step in ("import_check", "build_fact", "write_months"):
        monkeypatch.setattr(plans, step, stop)
    result = store.import_months(*exports, ["2026-06.csv"], ingested_at=STAMP)
    assert (result["added_events"], result["total_events"], result["published_events"], result["months"]) == (4, 4, 4, ["2026-06"])


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_a_stop_at_any_step_shows_old_or_new_months(spark, small_folder, workdir, monkeypatch, mode):
    from boxflow.plans import store as plans

    rules = rules_frame(spark, small_folder)
    raw = raw_frame(spark, month_rows(5, 3, "A"), "2026-05.csv").unionByName(raw_frame(spark, month_rows(6, 4, "B"), "2026-06.csv"))
    deliveries = deliveries_of(spark, ["2026-05.csv", "2026-06.csv"])
    old, new = ["2026-04"], ["2026-05", "2026-06"] if mode == "replace" else ["2026-04", "2026-05", "2026-06"]
    true_step = plans.make_live
    for stop_at in range(6):
        store = MonthStore(spark, f"{workdir}/{stop_at}/managed", f"{workdir}/{stop_at}/published")
        write_fact(fact_frame(spark, [{"activity_month": "2026-04", "event_id": "OLD"}]), store.managed)
        store.publish()
        steps = iter(range(100))

        def step(*args, **notes):
            """Stops before (even) or after (odd) a change becomes live."""
            at = next(steps)
            if stop_at == 2 * at:
                raise RuntimeError("stopped")
            true_step(*args, **notes)
            if stop_at == 2 * at + 1:
                raise RuntimeError("stopped")

        monkeypatch.setattr(plans, "make_live", step)
        with pytest.raises(RuntimeError, match="stopped"):
            store.import_months(raw, deliveries, rules, ["2026-05.csv", "2026-06.csv"], mode, STAMP)
        monkeypatch.setattr(plans, "make_live", true_step)
        assert store.months() == stored_months(spark, store.published) == (old if stop_at < 4 else new)
        if stop_at < 5:
            store.import_months(raw, deliveries, rules, ["2026-05.csv", "2026-06.csv"], mode, STAMP)
        assert store.months() == stored_months(spark, store.published) == new
        assert rows_of(store.events()) == rows_of(store.published_events())
        assert store.events().count() == (7 if mode == "replace" else 8)


def test_changed_rules_reach_stored_events_but_not_the_published_copy(spark, small_folder, workdir):
    rules = rules_frame(spark, small_folder)
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    files = ["2026-05.csv", "2026-06.csv"]
    raw = raw_frame(spark, month_rows(5, 3, "A"), files[0]).union(raw_frame(spark, month_rows(6, 4, "B"), files[1]))
    store.import_months(raw, deliveries_of(spark, files), rules, files, ingested_at=STAMP)
    before = rows_of(store.published_events())
    states = store.events().select("prev_state", "curr_state").distinct()
    change = states.selectExpr("*", "'CHECKED' activity_name", "'Other' activity_group", "'Empty' load_condition", "true is_transshipment")
    for _ in range(2):
        store.reclassify(changed_rules(rules, change))
        found = store.events().groupBy("activity_month", "activity_name", "movement_scope", "is_vessel_arrival").count()
        assert sorted(map(tuple, found.collect())) == [("2026-05", "CHECKED", "Transhipment", False, 3), ("2026-06", "CHECKED", "Transhipment", False, 4)]
        assert rows_of(store.published_events()) == before


def test_latest_event_of_a_container_wins_in_any_order(spark):
    day = dt.datetime(2026, 6, 10)
    events = fact_frame(spark, [
        {"container_no": "bxfu1", "port": "OLD", "activity_date": dt.datetime(2026, 5, 1), "activity_month": "2026-05"},
        {"container_no": "BXFU1", "port": "NEW", "activity_date": day},
        {"container_no": "BXFU2", "port": "AAA", "event_id": "H8"},
        {"container_no": "BXFU2", "port": "BBB", "event_id": "H9"},
        {"container_no": "BXFU2", "port": "BBB", "event_id": "H9"},
        {"container_no": "unknown"},
    ])
    assert {(r["container_no"], r["port"]) for r in container_status(events).collect()} == {("BXFU1", "NEW"), ("BXFU2", "BBB")}
    assert rows_of(container_status(latest_events(events, "activity_month"))) == rows_of(container_status(events))
    assert container_status(events.limit(0)).count() == 0


def write_export(path: str, rows: list[dict], columns: tuple[str, ...] = RAW_COLUMNS) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.DictWriter(handle, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_a_folder_tree_goes_in_at_any_depth(spark, small_folder, workdir):
    root, rules = f"{workdir}/exports", rules_frame(spark, small_folder)
    write_export(f"{root}/2026-05.csv", month_rows(5, 3, "A"))
    write_export(f"{root}/north/late/2026-06 (1).csv", month_rows(6, 4, "B"))
    write_export(f"{root}/north/header only.csv", [])
    write_export(f"{root}/north/cut.csv", month_rows(7, 2, "C"), RAW_COLUMNS[:5])
    write_export(f"{root}/south/two.csv", month_rows(7, 2, "D") + month_rows(8, 2, "E"))
    write_export(f"{root}/south/notes.txt", [])
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    found = store.import_folder(root, rules, STAMP)
    assert {tuple(r) for r in found.collect()} == {
        ("", "2026-05.csv", 3, "2026-05", "ok", 3),
        ("north/late", "2026-06 (1).csv", 4, "2026-06", "ok", 4),
        ("north", "header only.csv", 0, None, "empty", 0),
        ("north", "cut.csv", 0, None, "missing_columns", 0),
        ("south", "two.csv", 4, None, "several_months", 0),
        ("south", "notes.txt", 0, None, "unsupported", 0),
    }
    assert rows_of(store.events()) == rows_of(store.published_events()) and store.months() == ["2026-05", "2026-06"]
    again = {r["source_file"]: r["verdict"] for r in store.import_folder(root, rules, STAMP).collect()}
    assert again["2026-05.csv"] == "month_stored" and store.events().count() == 7

    write_export(f"{root}/south/2026-05.csv", month_rows(9, 1, "F"))
    with pytest.raises(ValueError, match="two exports have the name 2026-05.csv"):
        store.import_folder(root, rules, STAMP)


def test_headers_of_many_files_need_no_job_each(spark, workdir):
    os.makedirs(f"{workdir}/in")
    texts = {
        "plain.csv": "a,b\n1,2\n",
        "late.csv": '\n  \n"a, b",,"c ""d"""\n',
        "twice.csv": "a,b,A\n",
        "break.csv": '"a\nb",c\n1,2\n',
        "none.csv": "",
    }
    for name, text in texts.items():
        with open(f"{workdir}/in/{name}", "w", encoding="utf-8") as handle:
            handle.write(text)
    with gzip.open(f"{workdir}/in/packed.csv.gz", "wt", encoding="utf-8") as handle:
        handle.write("\ufeffa,ü\n1,2\n")
    files = [f"{workdir}/in/{name}" for name in [*texts, "packed.csv.gz"]]
    spark.sparkContext.setJobGroup("headers", "headers")
    found = export_headers(spark, files, line_breaks=True)
    assert list(found) == files
    assert list(found.values()) == [("a", "b"), ("a, b", "_c1", 'c "d"'), ("a0", "b", "A2"), ("a\nb", "c"), (), ("a", "ü")]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")


def test_an_emptied_store_is_not_restored(spark, workdir):
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    write_fact(fact_frame(spark, [{}]), store.published)
    assert store.restore_managed() and store.delete_month("2026-06") == 1
    assert not store.restore_managed() and store.months() == []


def test_every_publish_moves_the_refresh_time(spark, workdir):
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    replace_dataset(spark, fact_frame(spark, [{}, {"activity_month": "2026-05"}]), store.managed)
    store.publish()
    before = last_refreshed(spark, store.published).first()
    store.delete_month("2026-05")
    store.publish()
    after = last_refreshed(spark, store.published).first()
    assert after["last_refreshed"] > before["last_refreshed"] and (before["files"], after["files"]) == (2, 1)


def test_merging_replaces_older_events_once(spark, workdir):
    day = lambda d, month=6: {"updated_at": dt.datetime(2026, month, d), "activity_month": f"2026-{month:02d}"}
    stored = [
        {"event_id": "A", **day(1)}, {"event_id": "A", **day(2, 5)},  # one id in two months
        {"event_id": "B", **day(9)}, {"event_id": "C", **day(1, 4)}, {"event_id": "UNKNOWN", **day(1)}, {"event_id": "K", **day(3, 3)},
    ]
    incoming = [
        {"event_id": "A", "cy": "NEW", **day(3)}, {"event_id": "A", "cy": "OLD", **day(2)}, {"event_id": "B", "cy": "LATE", **day(9)},
        {"event_id": "C", "cy": "MOVED", **day(2, 7)}, {"event_id": "D", "cy": "A", **day(1)}, {"event_id": "D", "cy": "B", **day(1)},
        {"event_id": "UNKNOWN", **day(20)}, {"event_id": " ", **day(20)},
    ]
    store = MonthStore(spark, f"{workdir}/managed", f"{workdir}/published")
    replace_dataset(spark, fact_frame(spark, stored), store.managed)
    store.publish()
    untouched = live_record(spark, store.managed)[1]["months"]["2026-03"]
    result = store.merge(fact_frame(spark, incoming), f"{workdir}/quarantine")
    assert result == {"merged": 3, "replaced": 3, "months": 4}
    found = sorted((r["event_id"], r["activity_month"], r["cy"]) for r in store.events().collect())
    assert found == [("A", "2026-06", "NEW"), ("B", "2026-06", "CY1"), ("C", "2026-07", "MOVED"), ("D", "2026-06", "B"), ("K", "2026-03", "CY1"), ("UNKNOWN", "2026-06", "CY1")]
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 2 and store.published_events().count() == 6
    number, record = live_record(spark, store.managed)
    assert record["months"]["2026-03"] == untouched
    assert store.merge(fact_frame(spark, incoming[::-1]), f"{workdir}/again") == {"merged": 0, "replaced": 0, "months": 0}
    assert live_record(spark, store.managed)[0] == number
