"""Container dwell: how long a discharged container stays at a port before its next move there.

Finding each event's successor needs the events of a container in time order.
A window partitioned by container would put every event of one container into
one task, and one container number (a placeholder used by a sender, say) may
carry a large share of all rows. Instead the events are range-partitioned by
(port, container, time) -- so a hot container is cut into several partitions by
time -- sorted within each partition, and numbered with consecutive global
positions; the successor of a row is then the row at the next position, found
by an equi-join on that unique position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxflow.schema import UNKNOWN
from boxflow.session import shared_folder

# Total order of a container's events at a port; rows equal in all of these are
# interchangeable for the dwell figures.
EVENT_ORDER = ("port", "container_no", "activity_date", "updated_at", "event_id", "activity_group", "load_condition")


def positioned(events: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``events`` with ``_pos``: consecutive positions 0, 1, 2, ... in ``order``.

    Positions come from the partition index and the row's place in its sorted
    partition, shifted by the row counts of the earlier partitions. That offset
    table has one row per partition (a bound set by the partition count), so it
    is broadcast. The sorted rows with their partition and row numbers are
    checkpointed to the session's shared folder first: range boundaries are
    sampled anew by every exchange, so counting and numbering must read the
    same materialised partitions.
    """
    spark = events.sparkSession
    shared_folder(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ordered = events.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    located = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ).checkpoint(eager=True)
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return located.join(F.broadcast(offsets), "_part").select(
        *events.columns, (F.col("_row") - F.col("_first") + F.col("_offset")).alias("_pos")
    )


def next_events(events: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Each event with the ``carried`` columns of the next event of the same container at the same port.

    ``next_<column>`` is null for a container's last event at a port.
    """
    numbered = positioned(events, EVENT_ORDER)
    following = numbered.select(
        (F.col("_pos") - 1).alias("_pos"),
        F.col("port").alias("_next_port"),
        F.col("container_no").alias("_next_container"),
        *[F.col(c).alias(f"next_{c}") for c in carried],
    )
    paired = numbered.join(following, "_pos", "left")
    same = (F.col("_next_port") == F.col("port")) & (F.col("_next_container") == F.col("container_no"))
    return paired.select(*events.columns, *[F.when(same, F.col(f"next_{c}")).alias(f"next_{c}") for c in carried])


def container_dwell(fact: DataFrame) -> DataFrame:
    """Per port, month and load condition of the discharge: discharges, how many moved
    again at that port, and the days until that next move (total, mean, longest).

    Containers without a number (``UNKNOWN``) have no history and are left out.
    """
    events = fact.where(F.col("container_no") != UNKNOWN).select(*EVENT_ORDER, "activity_month")
    paired = next_events(events, ("activity_date",))
    days = F.datediff(F.col("next_activity_date"), F.col("activity_date"))
    return (
        paired.where(F.col("activity_group") == "Bongkar")
        .groupBy("port", "activity_month", "load_condition")
        .agg(
            F.count(F.lit(1)).alias("discharges"),
            F.count("next_activity_date").alias("moved"),
            F.sum(days).cast("bigint").alias("total_dwell_days"),
            F.avg(days).alias("mean_dwell_days"),
            F.max(days).alias("longest_dwell_days"),
        )
    )
