"""Builders of small made-up rows, and comparison of frames with SQL results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from boxflow.schema import FACT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

TABLES = ("status_log", "source_files", "managed_events", "published_events", "activity_rules", "delivery_notes", "container_states")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def rows_of(frame: DataFrame) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in frame.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def raw_frame(spark: SparkSession, rows: list[dict], source_file: str = "2026-06.csv") -> DataFrame:
    """Export rows from dicts of raw column values; unset columns are blank, lines numbered from 2."""
    data = []
    for i, r in enumerate(rows):
        values = [r.get("source_file", source_file), r.get("source_line", i + 2)]
        values += [r.get(c, "") for c in RAW_COLUMNS]
        data.append(tuple(values))
    return spark.createDataFrame(data, RAW_SCHEMA)


def raw_event(**overrides) -> dict:
    """One complete export row of a full loading (made up for the tests)."""
    base = {
        "NO_HISTORY": "",
        "NO_CONTAINER": "BXFU4821390",
        "BOOKNO": "BK12",
        "CTGLSTATUS": "10/06/2026",
        "CTSTAMP": "10/06/2026 12:00:00",
        "PREV_TGLSTATUS": "09/06/2026",
        "PREV_STATE": "FTL",
        "CURRSTATE": "FOB",
        "CURRPORT": "MKS",
        "CURRCY": "CY1",
        "CONT_TYPE": "20DC",
        "CONTGRADE": "A",
        "CARGOALIAS": "RICE",
        "VVOY_": "KLM-47/2026 MKS-BPN",
    }
    base.update(overrides)
    return base


def fact_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows from dicts; unset columns take the values of a full loading in 2026-06."""
    defaults = {
        "event_id": None,
        "container_no": "BXFU4821390",
        "booking_no": "BK1",
        "activity_date": dt.datetime(2026, 6, 10),
        "activity_month": "2026-06",
        "updated_at": dt.datetime(2026, 6, 10, 12),
        "ingested_at": dt.datetime(2026, 7, 1),
        "source_file": "2026-06.csv",
        "previous_date": dt.datetime(2026, 6, 9),
        "port": "MKS",
        "cy": "CY1",
        "vessel_voyage": "KLM-47/2026",
        "prev_state": "FTL",
        "curr_state": "FOB",
        "cargo": "RICE",
        "container_type": "20DC",
        "size_ft": 20,
        "size_group": "20",
        "grade": "A",
        "quantity": 1,
        "teu": 1,
        "activity_name": "MUAT FULL",
        "activity_group": "Muat",
        "load_condition": "Full",
        "is_transshipment": False,
        "movement_scope": "Regular",
        "is_vessel_arrival": False,
    }
    data = []
    for i, r in enumerate(rows):
        row = {**defaults, **r}
        if row["event_id"] is None:
            row["event_id"] = f"H{i + 1}"
        data.append(tuple(row[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(data, FACT_SCHEMA)


def rules_frame(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/activity_rules.parquet")
