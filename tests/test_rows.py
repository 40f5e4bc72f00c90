"""Row-level rules on small export rows built here: cleaning, dates, sizes, ids, identity, classification."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from boxflow.functions.labels import period_label
from boxflow.operators.classify import classify_activity
from boxflow.operators.clean import clean_events, container_size, parse_event_dates
from boxflow.operators.fact import build_fact, validate_events
from boxflow.operators.identity import event_identity, synthetic_event_id_rows
from boxflow.schema import RAW_COLUMNS, FACT_COLUMNS
from boxflow.sources.raw import MissingColumnsError, check_header
from boxrows import raw_event, raw_frame, rules_frame


def by_line(frame, *columns):
    return {r["source_line"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_clean_text_voyage_grade_cargo(spark):
    raw = raw_frame(
        spark,
        [
            raw_event(VVOY_="KLM-47/2026 MKS-BPN", CONTGRADE="A", CARGOALIAS="RICE", CURRPORT=" mks "),
            raw_event(VVOY_="", CONTGRADE=" b ", CARGOALIAS="", CURRPORT="-"),
            raw_event(VVOY_="-", CONTGRADE="D", CARGOALIAS="NULL", CURRPORT="N/A"),
            raw_event(VVOY_="   KZO-23/2025 DHZ-EGH", CONTGRADE="", CARGOALIAS=" Beras ", CURRPORT=" SUB　"),
            raw_event(VVOY_=None, CONTGRADE=None, CARGOALIAS=None, CURRPORT=None),
        ],
    )
    got = by_line(clean_events(raw), "vessel_voyage", "grade", "cargo", "port")
    assert got == {
        2: ("KLM-47/2026", "A", "RICE", "mks"),
        3: ("UNKNOWN", "B", "UNKNOWN CARGO", "UNKNOWN"),
        4: ("UNKNOWN", "Other", "UNKNOWN CARGO", "UNKNOWN"),
        5: ("KZO-23/2025", "Other", "Beras", "SUB"),
        6: ("UNKNOWN", "Other", "UNKNOWN CARGO", "UNKNOWN"),
    }


def test_container_size_examples(spark):
    codes = ["20DC", "21RF", "10X", "40HC", "45HC", "4OHC", "XX", "-", None, "99999DC", " 40hc ", "0DC"]
    raw = raw_frame(spark, [raw_event(CONT_TYPE=c) for c in codes])
    got = [by_line(container_size(raw), "size_ft", "teu", "size_group")[i + 2] for i in range(len(codes))]
    assert got == [
        (20, 1, "20"),
        (21, 1, "20"),
        (10, 1, "20"),
        (40, 2, "40"),
        (45, 2, "40"),
        (4, 1, "20"),
        (None, 0, "Other"),
        (None, 0, "Other"),
        (None, 0, "Other"),
        (None, 0, "Other"),
        (40, 2, "40"),
        (0, 1, "20"),
    ]


def test_day_first_and_iso_dates(spark):
    texts = [
        "10/06/2026",
        "2026-06-10",
        "1/6/2026 7:05",
        "10/06/2026 23:59:59",
        "31/02/2026",
        "00/00/0000",
        "NULL",
        "",
        "10/06/2026 24:00",
        " 2026-6-1 1:2:3 ",
        "10-06-2026",
    ]
    raw = raw_frame(spark, [raw_event(CTGLSTATUS=t) for t in texts])
    got = by_line(parse_event_dates(raw), "activity_date", "activity_month")
    assert [got[i + 2] for i in range(len(texts))] == [
        (dt.datetime(2026, 6, 10), "2026-06"),
        (dt.datetime(2026, 6, 10), "2026-06"),
        (dt.datetime(2026, 6, 1, 7, 5), "2026-06"),
        (dt.datetime(2026, 6, 10, 23, 59, 59), "2026-06"),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (dt.datetime(2026, 6, 1, 1, 2, 3), "2026-06"),
        (None, None),
    ]


def expected_synthetic(container: str, state: str, stamp: str, date: str) -> str:
    key = "\u001f".join([container.strip().upper(), state.strip().upper(), stamp, date])
    return "SYN-" + hashlib.sha256(key.encode("utf-8")).hexdigest()


def test_synthetic_id_is_sha256_of_the_key(spark):
    raw = raw_frame(
        spark,
        [
            raw_event(),
            raw_event(NO_CONTAINER=" bxfu4821390 ", CURRSTATE="fob", PREV_STATE="MTA", PREV_TGLSTATUS="01/06/2026"),
            raw_event(NO_HISTORY="-"),
            raw_event(NO_HISTORY="NULL", NO_CONTAINER=""),
            raw_event(NO_HISTORY="   ", CTSTAMP="31/02/2026"),
        ],
    )
    got = by_line(synthetic_event_id_rows(raw), "event_id", "valid")
    want = expected_synthetic("BXFU4821390", "FOB", "2026-06-10T12:00:00", "2026-06-10")
    assert got == {2: (want, True), 3: (want, True), 5: (None, False), 6: (None, False)}


# Previous dates of rows that are one event of 18 March, and which of the rows is kept.
IDENTITY_CASES = {
    "the nearest of the dates before": (["02/02/2026", "17/03/2026", "05/03/2026", ""], 1),
    "an old date before a near one after": (["19/03/2026", "", "01/01/2025"], 2),
    "the nearest after, if none is before": (["", "30/03/2026", "21/03/2026"], 2),
    "the first line of equally near ones": (["17/03/2026", "18/03/2026", "18/03/2026"], 1),
    "the first line, if no date is known": (["", "32/01/2026", "NULL"], 0),
}


@pytest.mark.parametrize("case", IDENTITY_CASES)
def test_best_row_per_synthetic_id(spark, case):
    dates, kept = IDENTITY_CASES[case]
    event = {"NO_CONTAINER": "QRSU7000415", "CURRSTATE": "FXD", "CTGLSTATUS": "18/03/2026", "CTSTAMP": "20/03/2026 06:45:10"}
    found = event_identity(raw_frame(spark, [raw_event(**event, PREV_TGLSTATUS=d) for d in dates])).collect()
    expected = expected_synthetic("QRSU7000415", "FXD", "2026-03-20T06:45:10", "2026-03-18")
    assert [(r["source_line"], r["event_id"]) for r in found] == [(kept + 2, expected)]


def test_identity_folds_case_in_the_key_only(spark, small_folder):
    raw = raw_frame(spark, [raw_event(NO_CONTAINER="bxfu4821390", PREV_TGLSTATUS="09/06/2026"), raw_event(PREV_TGLSTATUS="01/06/2026")])
    fact = build_fact(raw, rules_frame(spark, small_folder), dt.datetime(2026, 7, 1))
    rows = fact.collect()
    assert len(rows) == 1 and rows[0]["container_no"] == "bxfu4821390"


def test_identity_handles_each_file_alone_and_rejects_bad_files(spark):
    rows = [
        raw_event(source_file="a.csv", NO_HISTORY="H1"),
        raw_event(source_file="a.csv", NO_HISTORY=" H2 "),
        raw_event(source_file="a.csv", NO_HISTORY="-"),
        raw_event(source_file="a.csv"),
        raw_event(source_file="b.csv"),
        raw_event(source_file="c.csv", NO_HISTORY="H1"),
        raw_event(source_file="c.csv", NO_HISTORY="H1 "),
        raw_event(source_file="d.csv"),
        raw_event(source_file="d.csv", CURRSTATE=""),
    ]
    raw = raw_frame(spark, [{**r, "source_line": i + 2} for i, r in enumerate(rows)])
    ids = sorted((r["source_file"], r["event_id"]) for r in event_identity(raw).collect())
    syn = expected_synthetic("BXFU4821390", "FOB", "2026-06-10T12:00:00", "2026-06-10")
    assert ids == [("a.csv", "H1"), ("a.csv", "H2"), ("a.csv", syn), ("a.csv", "UNKNOWN"), ("b.csv", syn)]
    checks = {(r["source_file"], r["check_id"]) for r in validate_events(raw).collect()}
    assert ("c.csv", "V4") in checks and ("d.csv", "V3") in checks
    assert not any(f in ("a.csv", "b.csv") for f, _ in checks)


def test_unparseable_event_date_is_reported(spark):
    raw = raw_frame(spark, [raw_event(NO_HISTORY="H1", CTGLSTATUS="31/02/2026"), raw_event(NO_HISTORY="H2")])
    checks = {r["check_id"]: r["violations"] for r in validate_events(raw).collect()}
    assert checks == {"V2": 1}


def test_classification_is_exact_and_case_sensitive(spark, small_folder):
    pairs = [("FTL", "FOB"), ("FOB", "FIT"), ("ZZZ", "FOB"), ("ftl", "FOB"), ("FOB", "FXD"), ("MTA", "MTA")]
    raw = raw_frame(spark, [raw_event(PREV_STATE=p, CURRSTATE=c) for p, c in pairs])
    got = by_line(
        classify_activity(raw, rules_frame(spark, small_folder)),
        "activity_name",
        "activity_group",
        "load_condition",
        "is_transshipment",
        "movement_scope",
        "is_vessel_arrival",
    )
    assert [got[i + 2] for i in range(len(pairs))] == [
        ("MUAT FULL", "Muat", "Full", False, "Regular", False),
        ("BONGKAR FULL TRANSHIPMENT", "Bongkar", "Full", True, "Transhipment", True),
        ("UNMAPPED", "Unmapped", "Unknown", False, "Regular", False),
        ("UNMAPPED", "Unmapped", "Unknown", False, "Regular", False),
        ("BONGKAR FULL", "Bongkar", "Full", False, "Regular", True),
        ("RELOKASI EMPTY AVAILABLE", "Relocation", "Empty", False, "Regular", False),
    ]


def test_build_fact_projects_the_stored_schema(spark, small_folder):
    stamp = dt.datetime(2026, 7, 1, 8, 30, 15, 999)
    raw = raw_frame(spark, [raw_event(NO_HISTORY="H9", CONT_TYPE="40HC", CONTGRADE=" c ")])
    fact = build_fact(raw, rules_frame(spark, small_folder), stamp)
    assert tuple(fact.columns) == FACT_COLUMNS
    row = fact.first()
    assert row["event_id"] == "H9" and row["teu"] == 2 and row["grade"] == "C" and row["quantity"] == 1
    assert row["ingested_at"] == dt.datetime(2026, 7, 1, 8, 30, 15)
    assert row["source_file"] == "2026-06.csv" and row["activity_month"] == "2026-06"
    assert row["previous_date"] == dt.datetime(2026, 6, 9)


def test_required_columns_are_checked():
    with pytest.raises(MissingColumnsError, match="CTSTAMP, VVOY_"):
        check_header(c for c in RAW_COLUMNS if c not in ("VVOY_", "CTSTAMP"))


def test_month_labels(spark):
    frame = spark.createDataFrame([("2026-05",), ("2026-08",), ("2025-12",), (None,)], "m string")
    from boxflow.functions.labels import month_label

    assert [r[0] for r in frame.select(month_label(F.col("m"))).collect()] == ["Mei 2026", "Agu 2026", "Des 2025", None]
    assert period_label("2026-01", "2026-01") == "Jan 2026"
    assert period_label("2026-05", "2026-05") == "Mei 2026"
    assert period_label("2026-05", "2026-06") == "Mei 2026 - Jun 2026"


def test_late_rows_name_the_other_months_of_a_file(spark):
    from boxflow.operators.quality import late_rows
    from boxrows import fact_frame

    rows = (
        [raw_event(source_file="a.csv", CTGLSTATUS="10/06/2026")] * 3
        + [raw_event(source_file="a.csv", CTGLSTATUS="30/05/2026")] * 2
        + [raw_event(source_file="a.csv", CTGLSTATUS="31/02/2026")]
        + [raw_event(source_file="b.csv", CTGLSTATUS="01/07/2026"), raw_event(source_file="b.csv", CTGLSTATUS="01/08/2026")]
        + [raw_event(source_file="c.csv", CTGLSTATUS="01/07/2026")]
    )
    raw = raw_frame(spark, [{**r, "source_line": i + 2} for i, r in enumerate(rows)])
    store = fact_frame(spark, [{"activity_month": "2026-05"}])
    got = sorted(tuple(r) for r in late_rows(raw, store).collect())
    assert got == [("a.csv", "2026-06", "2026-05", 2, True), ("b.csv", "2026-07", "2026-08", 1, False)]


def test_dates_with_longer_years_are_rejected(spark):
    from boxflow.functions.dates import parse_event_time

    rows = spark.createDataFrame([("1/6/2026",), ("1/6/20265",), ("1/6/2026 5:07",), ("1/6/2026x",)], "t string")
    got = [r[0] for r in rows.select(parse_event_time("t")).collect()]
    assert got == [dt.datetime(2026, 6, 1), None, dt.datetime(2026, 6, 1, 5, 7), None]


def test_synthetic_ids_ignore_the_session_zone(spark):
    from boxflow.functions.identity import synthetic_event_id

    # 02:30 does not exist in New York on this day.
    rows = spark.createDataFrame([("BXFU4821390", "FOB", "08/03/2026 02:30", "08/03/2026")], "c string, s string, t string, d string")
    ids = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ids.append(rows.select(synthetic_event_id(F.col("c"), F.col("s"), F.col("t"), F.col("d"))).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ids[0] == ids[1]


def test_csv_values_are_found_by_name(spark, workdir):
    import csv

    from boxflow.sources.raw import scan_raw_csv

    values = {**raw_event(CARGOALIAS='BERAS "SUPER", PUTIH'), "REMARKS": 'two\nlines, "quoted"'}
    for name, columns in (("a.csv", list(values)), ("b.csv", list(values)[::-1])):
        with open(f"{workdir}/{name}", "w", newline="") as file:
            out = csv.DictWriter(file, columns)
            out.writeheader()
            out.writerows([values, values])
    got = scan_raw_csv(spark, workdir, line_breaks=True).collect()
    assert sorted((r["source_file"], r["source_line"]) for r in got) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)]
    assert all((r[c] or "") == values[c] for r in got for c in RAW_COLUMNS)
    with open(f"{workdir}/c.csv", "w") as file:
        file.write("NO_HISTORY,BOOKNO\n")
    with pytest.raises(MissingColumnsError, match="c.csv"):
        scan_raw_csv(spark, workdir)


def test_comparison_reads_every_month():
    from boxflow.jobs import comparison_window

    assert comparison_window("2023-12", "2025-06") == ("2024-09", "2025-06")
    assert comparison_window("2025-01", "2025-04") == ("2025-03", "2025-04")
    assert comparison_window("2025-01", "2025-01") == ("2025-01", "2025-01")
