"""Where containers stand, where they travel and whether their recorded history is whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxflow.operators.dwell import positioned
from boxflow.schema import UNKNOWN


def _container() -> Column:
    """The container's number; numbers that differ only in letter case are one container."""
    return F.upper("container_no")


def _month_number(date: str) -> Column:
    """Months since year 0, so that consecutive months are consecutive numbers."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_text(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def yard_inventory(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Containers on terminal at each month's end, per port, load condition and size bucket.

    A container keeps the status of its latest event until a later one, through months
    without events too, up to the last month of ``fact``. It counts while that status is on
    terminal in ``states`` (``state``, ``on_terminal``). Containers without a number
    (``UNKNOWN``) are left out.

    Events are first reduced to the last one per container and month, before anything is
    shuffled, so the window over a container sees one row per month at most. Stays are
    counted by first and last month, and only those counts are spread over the months.
    """
    last_month = fact.agg(F.max(_month_number("activity_date"))).scalar()
    latest = F.max(F.struct("activity_date", "updated_at", "event_id", "port", "curr_state", "load_condition", "size_group"))
    per_month = (
        fact.where(_container() != UNKNOWN)
        .groupBy(_container().alias("container"), _month_number("activity_date").alias("since"))
        .agg(latest.alias("last"))
    )
    following = F.lead("since").over(Window.partitionBy("container").orderBy("since"))
    stays = per_month.select("since", (following - 1).alias("until"), "last.port", "last.curr_state", "last.load_condition", "last.size_group")
    on_terminal = states.where("on_terminal").select(F.col("state").alias("curr_state"))
    counted = stays.join(on_terminal, "curr_state", "left_semi").groupBy("since", "until", "port", "load_condition", "size_group").count()
    months = F.explode(F.sequence("since", F.coalesce("until", last_month))).alias("month")
    return (
        counted.select(months, "port", "load_condition", "size_group", "count")
        .groupBy("month", "port", "load_condition", "size_group")
        .agg(F.sum("count").alias("containers"))
        .select(_month_text("month").alias("activity_month"), "port", "load_condition", "size_group", "containers")
    )


def status_continuity(fact: DataFrame) -> DataFrame:
    """Per port and month, events that continue their container's history and events that don't.

    An event is linked if its previous status is the one the container's preceding event, at
    whatever port, left it in; broken if it is another; first if nothing precedes it. Repeated
    rows count once, and containers without a number (``UNKNOWN``) are left out.

    Predecessors come from consecutive positions in one global order, so a container
    number that carries a large share of all events is spread over many tasks.
    """
    order = ("container", "activity_date", "updated_at", "event_id", "prev_state", "curr_state", "port")
    events = fact.distinct().withColumn("container", _container()).where(F.col("container") != UNKNOWN).select(*order)
    numbered = positioned(events, order)
    before = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col("container").alias("_container"), F.col("curr_state").alias("_left_in"))
    paired = numbered.join(before, "_pos", "left")
    first = ~F.col("container").eqNullSafe(F.col("_container"))
    linked = ~first & F.col("prev_state").eqNullSafe(F.col("_left_in"))
    return paired.groupBy("port", _month_number("activity_date").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(first).alias("first_events"),
        F.count_if(linked).alias("linked_events"),
        F.count_if(~first & ~linked).alias("broken_events"),
    ).select("port", _month_text("month").alias("activity_month"), "events", "first_events", "linked_events", "broken_events")


def port_flows(fact: DataFrame) -> DataFrame:
    """Trips between ports, with TEU and mean days under way, per month and load condition of the loading.

    A trip is a loading whose container is discharged next, at whatever port; loadings and
    discharges without such a partner belong to no trip. Containers without a number
    (``UNKNOWN``) are left out. Events equal in all compared columns count once: of such
    loadings only the last could be followed by a discharge.
    """
    order = ("container", "activity_date", "updated_at", "event_id", "activity_group", "port", "load_condition", "teu")
    moves = fact.withColumn("container", _container()).where((F.col("container") != UNKNOWN) & F.col("activity_group").isin("Muat", "Bongkar"))
    numbered = positioned(moves.select(*order).distinct(), order)
    loaded = numbered.where("activity_group = 'Muat'")
    discharged = numbered.where("activity_group = 'Bongkar'").select(
        (F.col("_pos") - 1).alias("_pos"), "container", F.col("port").alias("destination_port"), F.col("activity_date").alias("_arrived")
    )
    trips = loaded.join(discharged, ["_pos", "container"])
    return trips.groupBy(_month_number("activity_date").alias("month"), F.col("port").alias("origin_port"), "destination_port", "load_condition").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("teu").cast("bigint").alias("teu"),
        F.avg(F.datediff("_arrived", "activity_date")).alias("mean_days"),
    ).select(_month_text("month").alias("activity_month"), "origin_port", "destination_port", "load_condition", "trips", "teu", "mean_days")
