"""How far bookings have got."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.schema import UNKNOWN


def booking_progress(events: DataFrame) -> DataFrame:
    """Per booking, how many of its containers wait, are under way or have arrived.

    A container's latest loading or discharge within the booking decides: it has arrived after a discharge at its
    destination, is under way after a loading or a transhipment discharge, and waits if it has neither. A
    container's events are reduced before they are shuffled, so a booking of any size is fine.
    """
    known = events.where((F.col("booking_no") != UNKNOWN) & (F.col("container_no") != UNKNOWN))
    loaded = F.col("activity_group") == "Muat"
    discharged = F.col("activity_group") == "Bongkar"
    landed = discharged & ~F.col("is_transshipment")
    move = F.struct("activity_date", "updated_at", "event_id", "activity_group", "is_transshipment")
    containers = known.groupBy("booking_no", F.upper("container_no").alias("container")).agg(
        F.max(F.when(loaded | discharged, move)).alias("latest"),
        F.min(F.when(loaded, F.col("activity_date"))).alias("first_loading"),
        F.max(F.when(landed, F.col("activity_date"))).alias("last_arrival"),
    )
    arrived = (F.col("latest.activity_group") == "Bongkar") & ~F.col("latest.is_transshipment")
    return containers.groupBy("booking_no").agg(
        F.count("*").alias("containers"),
        F.count_if(F.col("latest").isNull()).alias("waiting"),
        F.count_if(F.col("latest").isNotNull() & ~arrived).alias("under_way"),
        F.count_if(arrived).alias("arrived"),
        F.min("first_loading").alias("first_loading"),
        F.max("last_arrival").alias("last_arrival"),
    )
