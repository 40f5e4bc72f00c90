"""Where every container is now: its latest event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.schema import UNKNOWN

# What decides which of a container's events is the latest, the most important first.
RECENCY = ("activity_date", "updated_at", "event_id", "port", "cy", "vessel_voyage", "curr_state", "load_condition")


def latest_events(events: DataFrame, *within: str) -> DataFrame:
    """The latest event of each container (``container_no`` in upper case; unknown ones are left out).

    With further columns ``within``, the latest for each of their values. Works on its own results too: the latest of several months' latest events is the latest of all.
    """
    named = events.select(F.upper("container_no").alias("container_no"), *within, F.struct(*RECENCY).alias("_event"))
    known = named.where(F.col("container_no") != UNKNOWN)
    return known.groupBy("container_no", *within).agg(F.max("_event").alias("_event")).select("container_no", *within, "_event.*")


def container_status(events: DataFrame) -> DataFrame:
    """Current port, yard, voyage and status of each container."""
    return latest_events(events).select(
        "container_no", "port", "cy", "vessel_voyage", "curr_state", "load_condition", F.col("activity_date").alias("status_date"), "updated_at"
    )
