"""Row-wise derivations of export rows: cleaned text, parsed times, container size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxflow.functions.dates import month_key, parse_event_time
from boxflow.functions.size import size_ft, size_group, teu_weight
from boxflow.functions.text import clean_text, grade, voyage_code
from boxflow.schema import UNKNOWN_CARGO

LINEAGE = ("source_file", "source_line")


def cleaned_columns() -> dict[str, Column]:
    """Stored form of the text columns, keyed by fact column name."""
    return {
        "container_no": clean_text("NO_CONTAINER"),
        "booking_no": clean_text("BOOKNO"),
        "port": clean_text("CURRPORT"),
        "cy": clean_text("CURRCY"),
        "vessel_voyage": voyage_code("VVOY_"),
        "prev_state": clean_text("PREV_STATE"),
        "curr_state": clean_text("CURRSTATE"),
        "cargo": clean_text("CARGOALIAS", UNKNOWN_CARGO),
        "container_type": clean_text("CONT_TYPE"),
        "grade": grade("CONTGRADE"),
    }


def time_columns() -> dict[str, Column]:
    """Parsed event date, update time and previous-event date, plus the month key."""
    activity_date = parse_event_time("CTGLSTATUS")
    return {
        "activity_date": activity_date,
        "updated_at": parse_event_time("CTSTAMP"),
        "previous_date": parse_event_time("PREV_TGLSTATUS"),
        "activity_month": month_key(activity_date),
    }


def size_columns() -> dict[str, Column]:
    """Length in feet, TEU weight and size bucket from CONT_TYPE."""
    size = size_ft("CONT_TYPE")
    return {"size_ft": size, "teu": teu_weight(size), "size_group": size_group(size)}


def _project(raw: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return raw.select(*LINEAGE, *[expr.alias(name) for name, expr in columns.items()])


def clean_events(raw: DataFrame) -> DataFrame:
    """Cleaned text fields of every export row, keyed by (source_file, source_line)."""
    return _project(raw, cleaned_columns())


def parse_event_dates(raw: DataFrame) -> DataFrame:
    """Parsed times of every export row; unparseable values are null."""
    return _project(raw, time_columns())


def container_size(raw: DataFrame) -> DataFrame:
    """Size in feet, TEU and size bucket of every export row."""
    return _project(raw, size_columns())


def file_months(raw: DataFrame) -> DataFrame:
    """Rows per (export file, event month); a file with several rows breaks one-month-per-file.

    Months of unparseable event dates show as null.
    """
    return (
        raw.select("source_file", time_columns()["activity_month"].alias("activity_month"))
        .groupBy("source_file", "activity_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
