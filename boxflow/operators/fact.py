"""Export rows -> the 27-column event fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.operators.classify import attach_activity
from boxflow.operators.clean import cleaned_columns, size_columns
from boxflow.operators.identity import file_violations, keep_identified, parsed_time_columns, prepare_rows, rejected_files
from boxflow.schema import FACT_COLUMNS, FACT_SCHEMA
from boxflow.sources.tables import store_once


def ingestion_time(now: dt.datetime | None = None) -> dt.datetime:
    """One ingestion timestamp for a run, whole seconds."""
    return (now or dt.datetime.now()).replace(microsecond=0)


def validate_events(raw: DataFrame) -> DataFrame:
    """Offending rows per export file and check (V2 dates, V3 keys, V4 repeated ids).

    A clean set of files gives no rows; a file listed here is not built.
    """
    return file_violations(prepare_rows(raw))


def build_fact(raw: DataFrame, rules: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """The event fact of all export rows of files that pass :func:`validate_events`.

    The export is read and parsed once: every column is derived row by row and stored. From there
    rejected files are found with small per-file aggregates, identity is resolved (only id-less
    rows are shuffled), and activities come from a broadcast of the rule table.
    """
    stamp = ingestion_time(ingested_at)
    payload = {**cleaned_columns(), **parsed_time_columns(), **size_columns()}
    prepared = store_once(prepare_rows(raw, payload), "prepared")
    kept = keep_identified(prepared, rejected_files(prepared, ("V2", "V3", "V4")), list(payload))
    classified = attach_activity(kept, rules)
    typed = {f.name: f.dataType for f in FACT_SCHEMA.fields}
    values = {
        **{c: F.col(c) for c in classified.columns},
        "ingested_at": F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"),
        "quantity": F.lit(1),
    }
    return classified.select(*[values[c].cast(typed[c]).alias(c) for c in FACT_COLUMNS])
