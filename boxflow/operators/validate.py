"""Data-quality checks of stores and of files about to be imported.

Each check returns its violations as a DataFrame (no rows = passes); callers that
must stop on a violation use :func:`raise_if_any`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxflow.functions.dates import month_key
from boxflow.functions.text import strip_text
from boxflow.operators.identity import prepare_rows
from boxflow.schema import MAX_UPLOAD_BYTES, UNKNOWN, UPLOAD_EXTENSIONS


class CheckFailed(ValueError):
    """A data-quality check found violations."""


class DuplicateMonthError(CheckFailed):
    """A month is already stored, or delivered by two files of one run."""


def raise_if_any(violations: DataFrame, message: str, sample: int = 5, error: type[CheckFailed] = CheckFailed) -> None:
    """Raise ``error`` listing a few violations when the check found any."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in rows)
        raise error(f"{message}: {shown}")


def unusable_id(column: str) -> Column:
    """Whether an event id is missing, blank or 'UNKNOWN'."""
    return F.col(column).isNull() | (strip_text(column) == "") | (F.col(column) == UNKNOWN)


def validate_dataset(fact: DataFrame) -> DataFrame:
    """Event-id problems of a store: V8 missing or UNKNOWN ids, V9 ids on several rows."""
    counts = fact.groupBy("event_id").agg(F.count(F.lit(1)).alias("occurrences"))
    check = F.when(unusable_id("event_id"), "V8").when(F.col("occurrences") > 1, "V9")
    return counts.select(check.alias("check_id"), "event_id", "occurrences").where(F.col("check_id").isNotNull())


def upload_check(deliveries: DataFrame) -> DataFrame:
    """Screen each delivered file like a single upload: size limit, then readable format."""
    extension = F.lower(F.regexp_extract("file_name", r"(\.[^.]*)$", 1))
    verdict = (
        F.when(F.col("byte_size") > MAX_UPLOAD_BYTES, "too_large")
        .when(~extension.isin(*UPLOAD_EXTENSIONS), "unsupported")
        .otherwise("ok")
    )
    return deliveries.select("file_name", "received_at", verdict.alias("verdict"))


def schema_check(spark: SparkSession, stored: T.StructType, batch: T.StructType) -> DataFrame:
    """Positions where a batch's columns differ from the stored ones in name, order or type."""
    rows = []
    for i in range(max(len(stored.fields), len(batch.fields))):
        left = stored.fields[i] if i < len(stored.fields) else None
        right = batch.fields[i] if i < len(batch.fields) else None
        pair = [(f.name, f.dataType.simpleString()) if f else (None, None) for f in (left, right)]
        if pair[0] != pair[1]:
            rows.append((i + 1, *pair[0], *pair[1]))
    schema = "position int, stored_column string, stored_type string, batch_column string, batch_type string"
    return spark.createDataFrame(rows, schema)


def duplicate_event_ids(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Event ids of a batch that repeat inside it or already exist in the store.

    Batch ids (with their file) and store ids are stacked and grouped once by
    id, so the batch is derived a single time. Partial aggregation collapses a
    much repeated id before the shuffle; the file list of an id is bounded by
    the number of files.
    """
    stacked = batch.select("event_id", F.lit(1).alias("_in_batch"), "source_file").unionByName(
        store.select("event_id", F.lit(0).alias("_in_batch"), F.lit(None).cast("string").alias("source_file"))
    )
    counts = stacked.groupBy("event_id").agg(
        F.sum("_in_batch").cast("bigint").alias("batch_rows"),
        F.sum(1 - F.col("_in_batch")).cast("bigint").alias("stored_rows"),
        F.array_join(F.sort_array(F.collect_set("source_file")), ", ").alias("files"),
    )
    flagged = (F.col("batch_rows") > 1) | ((F.col("batch_rows") > 0) & (F.col("stored_rows") > 0))
    return counts.where(flagged).select("event_id", "batch_rows", "stored_rows", "files")


VERDICT_ORDER = (
    "unsupported",
    "empty",
    "invalid_rows",
    "several_months",
    "month_stored",
    "bad_event_id",
    "id_stored",
    "month_repeated",
    "ok",
)


def import_check(raw: DataFrame, deliveries: DataFrame, store: DataFrame) -> DataFrame:
    """Verdict for every delivered export file: may it be imported into ``store``?

    Checks in order: unsupported (not .csv), empty, invalid_rows (row checks),
    several_months, month_stored, bad_event_id ('UNKNOWN' or blank id),
    id_stored (an id already in the store), month_repeated (two otherwise
    good files of one month: all of them), else ok.

    The export rows are read and parsed once and reduced to one row per (file, id),
    which gives both the repeated supplied ids and the set of ids the file would store,
    whichever duplicate row identity resolution keeps. It carries the row count, the
    row-level validity and the first and last event time along; a file holds one
    month when these two lie in the same. That id set meets the store's distinct ids
    (a much repeated stored id collapses map-side, so it cannot pile up in one join task)
    in one outer join whose result is reduced to one row per file; everything after is
    joins of one small row per file.
    """
    prepared = prepare_rows(raw)
    missing = F.col("_missing")
    row_invalid = F.col("_event_time").isNull() | F.col("_update_time").isNull() | (missing & ~F.col("_key_valid"))
    per_id = prepared.groupBy(
        "source_file", missing.alias("_id_missing"), F.when(missing, F.col("_synthetic")).otherwise(F.col("_supplied")).alias("_id")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(row_invalid).alias("_row_invalid"),
        F.min("_event_time").alias("_first"),
        F.max("_event_time").alias("_last"),
    )
    stored_ids = store.select(F.col("event_id").alias("_stored_id")).distinct().withColumn("_stored", F.lit(True))
    supplied = ~F.col("_id_missing")
    per_file = (
        per_id.withColumn("_event_id", F.when(supplied & (F.col("_id") == "-"), F.lit(UNKNOWN)).otherwise(F.col("_id")))
        .join(stored_ids, F.col("_event_id") == F.col("_stored_id"), "left")
        .groupBy("source_file")
        .agg(
            F.sum("_n").alias("rows"),
            F.max(F.col("_row_invalid") | (supplied & (F.col("_n") > 1))).alias("_invalid"),
            F.max(supplied & (F.col("_event_id") == UNKNOWN)).alias("_bad_id"),
            F.max(F.coalesce(F.col("_stored"), F.lit(False))).alias("_id_stored"),
            month_key(F.min("_first")).alias("_first_month"),
            month_key(F.max("_last")).alias("_last_month"),
        )
    )
    stored_months = store.select(F.col("activity_month").alias("month")).distinct().withColumn("_month_stored", F.lit(True))
    delivered = deliveries.select(F.col("file_name").alias("source_file")).distinct()
    files = (
        delivered.join(per_file, "source_file", "full")
        .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
        .withColumn("month", F.when(F.col("_first_month") == F.col("_last_month"), F.col("_first_month")))
    )
    files = files.join(stored_months, "month", "left")
    early = (
        F.when(~F.lower("source_file").endswith(".csv"), "unsupported")
        .when(F.col("rows") == 0, "empty")
        .when(F.col("_invalid"), "invalid_rows")
        .when(F.col("_first_month") != F.col("_last_month"), "several_months")
        .when(F.coalesce(F.col("_month_stored"), F.lit(False)), "month_stored")
        .when(F.coalesce(F.col("_bad_id"), F.lit(False)), "bad_event_id")
        .when(F.coalesce(F.col("_id_stored"), F.lit(False)), "id_stored")
    )
    judged = files.select("source_file", "rows", "month", early.alias("_early"))
    # Files still in the running for a month, counted per month over the
    # per-file rows (a month holds one row per file, never events).
    contenders = F.count(F.when(F.col("_early").isNull(), F.lit(1))).over(Window.partitionBy("month"))
    verdict = F.coalesce(F.col("_early"), F.when(contenders > 1, "month_repeated"), F.lit("ok"))
    return judged.select("source_file", "rows", "month", verdict.alias("verdict"))
