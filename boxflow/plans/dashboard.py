"""One dashboard refresh: every panel for one port set and month range, in long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow.operators import metrics
from boxflow.operators.filters import Ports, filter_events, month_range
from boxflow.session import shared_folder

PANEL_SCHEMA = "panel string, item string, series string, value bigint, previous bigint, change_pct double"


def _panel(frame: DataFrame, panel: str, item: Column, series: Column, value: Column,
           previous: Column | None = None, change: Column | None = None) -> DataFrame:
    return frame.select(
        F.lit(panel).alias("panel"),
        item.cast("string").alias("item"),
        series.cast("string").alias("series"),
        value.cast("bigint").alias("value"),
        (previous if previous is not None else F.lit(None)).cast("bigint").alias("previous"),
        (change if change is not None else F.lit(None)).cast("double").alias("change_pct"),
    )


# Event columns the dashboard panels group or filter on; every panel only sums
# TEU and boxes or counts distinct values of these, so it gives the same result
# over one row per distinct combination as over the events themselves.
PANEL_KEYS = (
    "activity_month",
    "port",
    "vessel_voyage",
    "activity_name",
    "activity_group",
    "load_condition",
    "is_transshipment",
    "is_vessel_arrival",
    "curr_state",
    "grade",
    "size_group",
    "size_ft",
    "cargo",
)


def panel_cells(events: DataFrame) -> DataFrame:
    """Events reduced to one row per distinct panel key, with summed TEU and boxes."""
    return events.groupBy(*PANEL_KEYS).agg(
        F.sum("teu").cast("bigint").alias("teu"), F.sum("quantity").cast("bigint").alias("quantity")
    )


def dashboard_refresh(spark: SparkSession, fact: DataFrame, ports: Ports, start: str, end: str | None = None) -> DataFrame:
    """KPIs with comparison, both trends, both cargo rankings, both compositions,
    the stuffing balance and the vessel detail, as one long table of panel values.

    The selected events (chosen ports, the range and the equally long range
    before it, pruned at the scan) are read once and reduced to panel cells,
    which are checkpointed to the session's shared folder; every panel is then
    an aggregation over those cells. One scan of the fact instead of one per
    panel, and the panels survive a lost executor without re-reading it.
    """
    start, end = month_range(start, end)
    if start is None:
        raise ValueError("dashboard_refresh needs a start month")
    shared_folder(spark)
    prev_start, _ = metrics.previous_window(start, end)
    cells = panel_cells(filter_events(fact, ports, prev_start, end)).checkpoint(eager=True)
    selected = cells.where(F.col("activity_month") >= start)
    comparison = metrics.kpi_comparison(cells, None, start, end)
    panels = [
        _panel(comparison, "kpi", F.col("kpi"), F.col("change_state"), F.col("current_value"),
               F.col("previous_value"), F.col("change_pct")),
    ]
    for mode in ("Muat", "Bongkar"):
        t = metrics.trend(selected, spark, mode, start, end)
        panels.append(_panel(t, f"trend_{mode.lower()}", F.col("activity_month"), F.col("series"), F.col("teu")))
        r = metrics.cargo_ranking(selected, mode)
        panels.append(_panel(r, f"cargo_{mode.lower()}", F.col("cargo"), F.col("rank"), F.col("teu")))
    g = metrics.composition_grade(selected)
    panels.append(_panel(g, "composition_grade", F.col("curr_state"), F.col("bucket_label"), F.col("teu")))
    s = metrics.composition_size(selected)
    panels.append(_panel(s, "composition_size", F.col("curr_state"), F.col("bucket_label"), F.col("teu")))
    st = metrics.stuffing_stripping(selected)
    panels.append(_panel(st, "stuffing_inside", F.col("activity_group"), F.lit("inside"), F.col("inside_teu")))
    panels.append(_panel(st, "stuffing_outside", F.col("activity_group"), F.lit("outside"), F.col("outside_teu")))
    detail = metrics.vessel_detail(selected)
    key = F.concat_ws("|", "port", "vessel_voyage", "activity_month")
    long = detail.select(key.alias("k"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("s"), F.col(c).alias("v")) for c in metrics.vessel_detail_columns() + ["total"]
    ])).alias("x"))
    panels.append(_panel(long, "vessel_detail", F.col("k"), F.col("x.s"), F.col("x.v")))
    result = panels[0]
    for p in panels[1:]:
        result = result.unionByName(p)
    return result
