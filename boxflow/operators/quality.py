"""Data-quality profile of export files, for the team that chases senders about bad exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.functions.dates import parse_event_time
from boxflow.functions.size import size_ft
from boxflow.functions.text import is_missing_text, strip_text
from boxflow.operators.classify import attach_activity
from boxflow.operators.clean import file_months

# Raw columns whose missing values are counted, with the output column name.
PROFILED_TEXT = (
    ("missing_container", "NO_CONTAINER"),
    ("missing_port", "CURRPORT"),
    ("missing_voyage", "VVOY_"),
    ("missing_cargo", "CARGOALIAS"),
    ("missing_grade", "CONTGRADE"),
)


def export_quality(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Per export file: rows and how many of them carry each kind of defect.

    Counted per row: missing container, port, voyage, cargo and grade; a
    previous date that is given but does not parse; a previous date after the
    event date; a size-type code without a length; a status pair no rule
    classifies. One partially aggregated pass: a file holding a third of all
    rows still leaves each task as one small row per file.
    """
    states = {c: F.when(is_missing_text(strip_text(c)), F.lit("UNKNOWN")).otherwise(strip_text(c)) for c in ("PREV_STATE", "CURRSTATE")}
    rows = raw.select(
        "source_file",
        *[is_missing_text(strip_text(c)).alias(name) for name, c in PROFILED_TEXT],
        (~is_missing_text(strip_text("PREV_TGLSTATUS")) & parse_event_time("PREV_TGLSTATUS").isNull()).alias("bad_previous_date"),
        (parse_event_time("PREV_TGLSTATUS") > parse_event_time("CTGLSTATUS")).alias("previous_after_event"),
        size_ft("CONT_TYPE").isNull().alias("no_size"),
        states["PREV_STATE"].alias("prev_state"),
        states["CURRSTATE"].alias("curr_state"),
    )
    classified = attach_activity(rows, rules)
    flags = [name for name, _ in PROFILED_TEXT] + ["bad_previous_date", "previous_after_event", "no_size"]
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in flags],
        F.count_if(F.col("activity_name") == "UNMAPPED").alias("unmapped_transitions"),
    )


def late_rows(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Rows of each export file that belong to another month than the file's own.

    A file's own month is the month most of its rows carry (the earlier one on
    a tie). For every other month found in the file: its rows and whether the
    store already holds that month -- those rows would otherwise block the
    import as 'several_months'. Rows without a parseable event date are left
    to the row checks. Works on one row per (file, month).
    """
    per_month = file_months(raw).where(F.col("activity_month").isNotNull())
    own = per_month.groupBy("source_file").agg(
        F.min_by("activity_month", F.struct(-F.col("rows"), F.col("activity_month"))).alias("file_month")
    )
    stored = store.select("activity_month").distinct().withColumn("month_stored", F.lit(True))
    return (
        per_month.join(own, "source_file")
        .where(F.col("activity_month") != F.col("file_month"))
        .join(stored, "activity_month", "left")
        .select(
            "source_file", "file_month", "activity_month", "rows",
            F.coalesce(F.col("month_stored"), F.lit(False)).alias("month_stored"),
        )
    )


def delivery_completeness(deliveries: DataFrame, notes: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows received of each export file against the number its terminal declared.

    Only a file's latest delivery counts, with the note (``file_name``, ``received_at``,
    ``declared_rows``) of that very delivery. The verdict is ``undeclared`` without a number,
    ``truncated`` if rows are missing, ``surplus`` if there are more than declared, else
    ``complete``, however small the file is.
    """
    latest = deliveries.groupBy("file_name").agg(F.max(F.struct("received_at", "sender")).alias("last")).select("file_name", "last.*")
    declared = notes.groupBy("file_name", "received_at").agg(F.max("declared_rows").alias("declared_rows"))
    received = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    missing = F.col("missing_rows")
    return (
        latest.join(declared, ["file_name", "received_at"], "left")
        .join(received, "file_name", "left")
        .select("file_name", "received_at", "sender", "declared_rows", F.coalesce("rows", F.lit(0)).alias("rows"))
        .withColumn("missing_rows", F.col("declared_rows") - F.col("rows"))
        .withColumn("verdict", F.when(missing > 0, "truncated").when(missing < 0, "surplus").when(missing == 0, "complete").otherwise("undeclared"))
    )
