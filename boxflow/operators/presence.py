"""Distinct containers and vessel arrivals over any months and ports, from one small row per container or voyage.

Monthly distinct counts can't be added up: a container that comes every month would count every time. So a summary
keeps in which months each container had events at each port, and in which months each voyage arrived.
Any range of months and set of ports is answered from it without reading events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxflow.operators.metrics import arrival_condition
from boxflow.schema import ALL_PORTS_WORD

CONTAINER, ARRIVAL = "container", "arrival"


def monthly_presence(events: DataFrame) -> DataFrame:
    """One row per port and container, and per port and arriving voyage: ``port``, ``kind``, ``item``, its ``months`` in order."""
    items = F.array(
        F.struct(F.lit(CONTAINER).alias("kind"), F.col("container_no").alias("item")),
        F.when(arrival_condition(), F.struct(F.lit(ARRIVAL).alias("kind"), F.col("vessel_voyage").alias("item"))),
    )
    seen = events.select("port", "activity_month", F.inline(F.array_compact(items)))
    return seen.groupBy("port", "kind", "item").agg(F.sort_array(F.collect_set("activity_month")).alias("months"))


def presence_counts(presence: DataFrame, start: str, end: str, ports: list[str] | None = None) -> DataFrame:
    """One row: distinct ``containers`` and ``vessel_arrivals`` of some ports (default: all) from ``start`` to ``end``."""
    chosen = presence.where(F.exists("months", lambda m: m.between(start, end)))
    chosen = chosen if ports is None else chosen.where(F.col("port").isin(ports))
    return chosen.agg(
        F.count_distinct(F.when(F.col("kind") == CONTAINER, F.col("item"))).alias("containers"),
        F.count_if(F.col("kind") == ARRIVAL).alias("vessel_arrivals"),
    )


def _first_months(presence: DataFrame, port: Column, months: str) -> DataFrame:
    """How many items of a port come in month ``now`` and were there in ``before`` last (empty: never)."""
    earlier = F.concat(F.array(F.lit("")), F.slice(months, 1, F.size(months) - 1))
    pairs = presence.select(port.alias("port"), "kind", F.inline(F.arrays_zip(earlier.alias("before"), F.col(months).alias("now"))))
    return pairs.groupBy("port", "kind", "before", "now").agg(F.count("*").alias("items"))


def range_counts(presence: DataFrame) -> DataFrame:
    """Distinct containers and vessel arrivals of every port, and of all ports together, for every range of months.

    In a range, an item counts in the first month in which it appears, that is where its month before lies
    ahead of the range. So items are first reduced to counts per pair of such months, and ranges are
    made of these: their number depends on ports and months only.
    """
    anywhere = presence.where(F.col("kind") == CONTAINER).groupBy("kind", "item").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("months")))).alias("months"))
    arrivals = presence.where(F.col("kind") == ARRIVAL)  # a voyage is counted once per port
    counts = (
        _first_months(presence.where(F.col("port") != ALL_PORTS_WORD), F.col("port"), "months")
        .unionByName(_first_months(anywhere, F.lit(ALL_PORTS_WORD), "months"))
        .unionByName(_first_months(arrivals, F.lit(ALL_PORTS_WORD), "months"))
    )
    months = F.lit([r[0] for r in presence.select(F.explode("months").alias("month")).distinct().orderBy("month").collect()]).cast("array<string>")
    started = counts.select("*", F.explode(F.filter(months, lambda m: (m > F.col("before")) & (m <= F.col("now")))).alias("start_month"))
    first = started.groupBy("port", "kind", "start_month", "now").agg(F.sum("items").alias("items"))
    ended = first.select("*", F.explode(F.filter(months, lambda m: m >= F.col("now"))).alias("end_month"))
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("items"))), F.lit(0)).alias(name) for kind, name in ((CONTAINER, "containers"), (ARRIVAL, "vessel_arrivals"))]
    return ended.groupBy("port", "start_month", "end_month").agg(*sums)
