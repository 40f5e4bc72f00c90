"""Dataset catalogue: months, ports, sizes, per-month counts, previews, publish state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxflow.functions.dates import time_text
from boxflow.functions.labels import month_label
from boxflow.operators.clean import cleaned_columns
from boxflow.operators.identity import keep_identified, parsed_time_columns, prepare_rows, rejected_files
from boxflow.schema import LEGACY_SOURCE, PUBLISHED_STATUS, UNPUBLISHED_STATUS
from boxflow.sources.tables import store_once

ENGLISH_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_labels(fact: DataFrame) -> DataFrame:
    """Each distinct month with its Indonesian label."""
    months = fact.select("activity_month").distinct()
    return months.select("activity_month", month_label("activity_month").alias("month_label"))


def _ranked(values: DataFrame, ascending: bool) -> DataFrame:
    # The input is a set of distinct months or ports: a few hundred rows at most.
    order = F.col("value").asc() if ascending else F.col("value").desc()
    return values.withColumn("position", F.row_number().over(Window.orderBy(order)))


def dataset_values(fact: DataFrame) -> DataFrame:
    """Filter choices: ports ascending and months newest first, with their positions.

    One scan: each row offers its port and its month as (kind, value) pairs,
    which are made distinct (map-side first) and ranked per kind -- a few
    hundred values per kind at most.
    """
    pairs = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("port").alias("kind"), F.col("port").alias("value")),
                F.struct(F.lit("month").alias("kind"), F.col("activity_month").alias("value")),
            )
        ).alias("p")
    ).select("p.*").distinct()
    order = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "port", F.col("value")).asc(), F.when(F.col("kind") == "month", F.col("value")).desc()
    )
    return pairs.select("kind", "value", F.row_number().over(order).alias("position"))


def dataset_months(fact: DataFrame) -> DataFrame:
    """Distinct stored months, ascending, with their positions."""
    months = fact.select(F.col("activity_month").alias("value")).distinct()
    return _ranked(months, True).select(F.col("value").alias("activity_month"), "position")


def dataset_stats(fact: DataFrame) -> DataFrame:
    """One row: row count, first and last event date, number of months."""
    return fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("activity_date").alias("min_date"),
        F.max("activity_date").alias("max_date"),
        F.count_distinct("activity_month").alias("month_count"),
    )


def month_counts(fact: DataFrame) -> DataFrame:
    """Stored events per month (repeated rows counted)."""
    return fact.groupBy("activity_month").agg(F.count(F.lit(1)).alias("events"))


def _day_and_time(column: str) -> Column:
    """A zone-less time as '07 Aug 2025 19:26', whatever the session's time zone."""
    text = time_text(F.col(column), "second")
    month = F.element_at(F.lit(list(ENGLISH_MONTHS)), F.substring(text, 6, 2).cast("int"))
    return F.concat(F.substring(text, 9, 2), F.lit(" "), month, F.lit(" "), F.substring(text, 1, 4), F.lit(" "), F.substring(text, 12, 5))


def monthly_summary(managed: DataFrame, published: DataFrame) -> DataFrame:
    """Month catalogue of the editable store and whether the published copy matches.

    'Published' means the published copy holds the same number of rows for the
    month. Lists of ports and files are bounded by the ports and files of a month.
    """
    months = managed.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("container_no").alias("containers"),
        F.array_join(F.sort_array(F.collect_set("port")), ", ").alias("ports"),
        F.sort_array(F.collect_set("source_file")).alias("_files"),
        F.max("ingested_at").alias("_ingested"),
    )
    published_counts = published.groupBy("activity_month").agg(F.count(F.lit(1)).alias("_published"))
    joined = months.join(published_counts, "activity_month", "left")
    is_published = F.coalesce(F.col("_published") == F.col("events"), F.lit(False))
    return joined.orderBy(F.col("activity_month").desc()).select(
        F.col("activity_month").alias("month"),
        month_label("activity_month").alias("month_label"),
        "events",
        "containers",
        "ports",
        F.when(F.size("_files") > 0, F.array_join("_files", ", ")).otherwise(F.lit(LEGACY_SOURCE)).alias("source_file"),
        F.coalesce(_day_and_time("_ingested"), F.lit("-")).alias("ingested_at_text"),
        is_published.alias("is_published"),
        F.when(is_published, PUBLISHED_STATUS).otherwise(UNPUBLISHED_STATUS).alias("refresh_status"),
    )


PREVIEW_COLUMNS = (
    "event_id",
    "date_text",
    "container_no",
    "transition",
    "activity_name",
    "port",
    "vessel_voyage",
    "container_type",
    "teu",
)


def preview_month(fact: DataFrame, month: str, limit: int = 50) -> DataFrame:
    """The first ``limit`` events of a month by (activity date, event id), formatted for display."""
    formatted = fact.where(F.col("activity_month") == month).select(
        "activity_date",
        "event_id",
        F.date_format("activity_date", "dd/MM/yyyy").alias("date_text"),
        "container_no",
        F.concat_ws(" → ", "prev_state", "curr_state").alias("transition"),
        "activity_name",
        "port",
        "vessel_voyage",
        "container_type",
        F.col("teu").cast("int").alias("teu"),
    )
    # Ties on (date, id) are broken by the displayed columns so the cut is stable.
    order = ["activity_date", "event_id", *PREVIEW_COLUMNS[2:]]
    return formatted.orderBy(*order).limit(limit).select(*PREVIEW_COLUMNS)


def publish_diff(managed: DataFrame, published: DataFrame) -> DataFrame:
    """Per month, rows in the editable and the published store and what a publish would change."""
    left = managed.groupBy("activity_month").agg(F.count(F.lit(1)).alias("managed_events_count"))
    right = published.groupBy("activity_month").agg(F.count(F.lit(1)).alias("published_events_count"))
    joined = left.join(right, "activity_month", "full")
    m, p = F.col("managed_events_count"), F.col("published_events_count")
    state = (
        F.when(p.isNull(), "only_managed")
        .when(m.isNull(), "only_published")
        .when(m == p, "same")
        .otherwise("changed")
    )
    return joined.select(
        "activity_month",
        F.coalesce(m, F.lit(0)).alias("managed_events_count"),
        F.coalesce(p, F.lit(0)).alias("published_events_count"),
        state.alias("state"),
    )


def single_month(months: F.Column) -> F.Column:
    """The one month of a set of distinct month keys, null when there are none or several."""
    return F.when(F.size(months) == 1, F.element_at(months, 1))


def import_stats(raw: DataFrame) -> DataFrame:
    """Per export file: rows read, repeated rows removed, events kept, containers, its month.

    A file rejected by the identity rules keeps no events and removes nothing.
    """
    payload = {"container_no": cleaned_columns()["container_no"], "activity_month": parsed_time_columns()["activity_month"]}
    prepared = store_once(prepare_rows(raw, payload), "imported")
    kept = keep_identified(prepared, rejected_files(prepared, ("V3", "V4")), ["container_no"])
    per_file = prepared.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.collect_set("activity_month").alias("_months"),
    )
    kept_stats = kept.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("container_no").alias("containers")
    )
    # A file with rows keeps at least one event unless it was rejected whole,
    # so a file without kept events is a rejected one.
    joined = per_file.join(kept_stats, "source_file", "left").withColumn("_rejected", F.col("events").isNull())
    events = F.coalesce(F.col("events"), F.lit(0))
    month = single_month(F.col("_months"))
    return joined.select(
        "source_file",
        month.alias("month"),
        month_label(month).alias("month_label"),
        "rows_in",
        F.when(F.col("_rejected"), F.lit(0)).otherwise(F.col("rows_in") - events).cast("bigint").alias("rows_removed"),
        events.cast("bigint").alias("events"),
        F.coalesce(F.col("containers"), F.lit(0)).cast("bigint").alias("containers"),
    )
