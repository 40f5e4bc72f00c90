"""Dashboard metrics over (filtered) events.

Every metric is one aggregation over the selected rows, written as conditional
sums so a single scan feeds all of its numbers; fixed grids (KPI keys,
composition buckets, trend series) are produced by exploding a literal array of
the aggregated values instead of joining against a generated grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxflow.functions.labels import month_label
from boxflow.operators.filters import Ports, filter_events, month_range
from boxflow.schema import (
    COMPOSITION_STATES,
    GRADE_BUCKETS,
    KPI_ACTIVITIES,
    KPI_COLUMNS,
    SIZE_BUCKETS,
    TREND_MODES,
    TREND_SERIES,
    UNKNOWN,
)


def _sum_if(condition: Column, value: str = "teu") -> Column:
    """Sum of ``value`` over rows meeting ``condition``; 0 (never null) otherwise."""
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("bigint")


def _unpivot(frame: DataFrame, keep: list[str], rows: list[dict[str, Column]]) -> DataFrame:
    """Turn one row of aggregated values into several rows (a literal array of structs)."""
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return frame.select(*keep, F.explode(F.array(*structs)).alias("_r")).select(*keep, "_r.*")


def arrival_condition() -> Column:
    """Rows that count towards vessel arrivals: a discharge with a known voyage."""
    return F.col("is_vessel_arrival") & (F.col("vessel_voyage") != UNKNOWN)


def kpi_aggregates(condition: Column | None = None, suffix: str = "") -> list[Column]:
    """The eight KPI TEU sums and the distinct (port, voyage) arrival count."""
    scope = condition if condition is not None else F.lit(True)
    sums = [
        _sum_if(scope & (F.col("activity_name") == name)).alias(f"{key}{suffix}") for key, name in KPI_ACTIVITIES
    ]
    arriving = scope & arrival_condition()
    arrivals = F.count_distinct(F.when(arriving, F.col("port")), F.when(arriving, F.col("vessel_voyage")))
    return sums + [arrivals.cast("bigint").alias(f"vessel_arrivals{suffix}")]


def activity_teu(events: DataFrame) -> DataFrame:
    """TEU per activity name among the given events."""
    return events.groupBy("activity_name").agg(F.sum("teu").cast("bigint").alias("teu"))


def kpi_totals(events: DataFrame) -> DataFrame:
    """One row: eight loading/discharge TEU totals and distinct vessel arrivals."""
    return events.agg(*kpi_aggregates())


def vessel_arrivals(events: DataFrame) -> DataFrame:
    """One row: distinct (port, voyage) pairs with a discharge event, over the whole selection."""
    arriving = arrival_condition()
    return events.agg(
        F.count_distinct(F.when(arriving, F.col("port")), F.when(arriving, F.col("vessel_voyage")))
        .cast("bigint")
        .alias("vessel_arrivals")
    )


def _add_months(key: str, months: int) -> str:
    year, month = (int(x) for x in key.split("-"))
    index = year * 12 + (month - 1) + months
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def _months_between(start: str, end: str) -> int:
    sy, sm = (int(x) for x in start.split("-"))
    ey, em = (int(x) for x in end.split("-"))
    return (ey * 12 + em) - (sy * 12 + sm)


def previous_window(start: str, end: str) -> tuple[str, str]:
    """The equally long window ending the month before ``start``."""
    length = _months_between(start, end) + 1
    return _add_months(start, -length), _add_months(start, -1)


def change_columns(current: Column, previous: Column) -> list[Column]:
    """Percentage change (0.0 when there is no previous value) and its direction."""
    pct = F.when(previous == 0, F.lit(0.0)).otherwise((current - previous) / previous * 100).cast("double")
    state = F.when(pct > 0, "positive").when(pct < 0, "negative").otherwise("neutral")
    return [pct.alias("change_pct"), state.alias("change_state")]


def kpi_comparison(fact: DataFrame, ports: Ports, start: str, end: str | None = None) -> DataFrame:
    """The nine KPIs of a month range next to the equally long range just before it.

    One scan over both windows: each KPI is aggregated twice with a window flag.
    """
    start, end = month_range(start, end)
    if start is None:
        raise ValueError("kpi_comparison needs a start month")
    prev_start, prev_end = previous_window(start, end)
    both = filter_events(fact, ports, prev_start, end)
    current = F.col("activity_month") >= start
    totals = both.agg(*kpi_aggregates(current, "_cur"), *kpi_aggregates(~current, "_prev"))
    rows = [
        {"kpi": F.lit(k), "current_value": F.col(f"{k}_cur"), "previous_value": F.col(f"{k}_prev")}
        for k in KPI_COLUMNS
    ]
    pairs = _unpivot(totals, [], rows)
    return pairs.select("kpi", "current_value", "previous_value", *change_columns(F.col("current_value"), F.col("previous_value")))


def _check_mode(mode: str) -> str:
    if mode not in TREND_MODES:
        raise ValueError(f"mode must be one of {', '.join(TREND_MODES)}, got {mode!r}")
    return mode


def trend_series_sums(mode: str, suffix: str = "") -> list[Column]:
    """Full, Empty and Transhipment TEU sums of one direction (activity group)."""
    in_mode = F.col("activity_group") == mode
    regular = in_mode & ~F.col("is_transshipment")
    return [
        _sum_if(regular & (F.col("load_condition") == "Full")).alias(f"Full{suffix}"),
        _sum_if(regular & (F.col("load_condition") == "Empty")).alias(f"Empty{suffix}"),
        _sum_if(in_mode & F.col("is_transshipment")).alias(f"Transhipment{suffix}"),
    ]


def month_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every month key from ``start`` to ``end`` inclusive, generated on the JVM."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start), "yyyy-MM"), F.to_date(F.lit(end), "yyyy-MM"), F.expr("interval 1 month"))
        ).alias("_m")
    ).select(F.date_format("_m", "yyyy-MM").alias("activity_month"))


def _series_rows(mode: str) -> list[dict[str, Column]]:
    return [{"series": F.lit(s), "teu": F.col(s)} for s in TREND_SERIES]


def trend(events: DataFrame, spark: SparkSession, mode: str, start: str, end: str) -> DataFrame:
    """Monthly Full/Empty/Transhipment TEU of one direction over every month of the range."""
    _check_mode(mode)
    start, end = month_range(start, end)
    if start is None:
        raise ValueError("trend needs start and end months")
    per_month = events.groupBy("activity_month").agg(*trend_series_sums(mode))
    axis = month_spine(spark, start, end).join(per_month, "activity_month", "left").na.fill(0, list(TREND_SERIES))
    long = _unpivot(axis, ["activity_month"], _series_rows(mode))
    return long.select(F.lit(mode).alias("mode"), "activity_month", month_label("activity_month").alias("month_label"), "series", "teu")


def trend_present(events: DataFrame, mode: str) -> DataFrame:
    """Like :func:`trend`, but the axis is the months present among the events (any activity)."""
    _check_mode(mode)
    per_month = events.groupBy("activity_month").agg(*trend_series_sums(mode))
    long = _unpivot(per_month, ["activity_month"], _series_rows(mode))
    return long.select(F.lit(mode).alias("mode"), "activity_month", month_label("activity_month").alias("month_label"), "series", "teu")


def ranking_activity(mode: str) -> str:
    """Activity ranked for a mode: 'Muat' ranks MUAT FULL, anything else BONGKAR FULL."""
    return "MUAT FULL" if mode == "Muat" else "BONGKAR FULL"


def cargo_ranking(events: DataFrame, mode: str, limit: int = 5) -> DataFrame:
    """Top ``limit`` cargos by TEU of full loading or full discharge (ties: cargo ascending).

    The top-k is a TakeOrderedAndProject: each partition keeps its best
    ``limit`` rows, so only ``limit`` rows per partition move.
    """
    totals = (
        events.where(F.col("activity_name") == ranking_activity(mode))
        .groupBy("cargo")
        .agg(F.sum("teu").cast("bigint").alias("teu"))
    )
    top = totals.orderBy(F.col("teu").desc(), F.col("cargo").asc()).limit(limit)
    order = Window.orderBy(F.col("teu").desc(), F.col("cargo").asc())
    return top.select(F.lit(mode).alias("mode"), "cargo", "teu", F.row_number().over(order).alias("rank"))


def _composition(events: DataFrame, column: str, buckets: tuple[tuple[str, str], ...]) -> DataFrame:
    selected = events.where(F.col("curr_state").isin(*COMPOSITION_STATES))
    sums = [
        _sum_if((F.col("curr_state") == state) & (F.col(column) == bucket)).alias(f"{state}_{bucket}")
        for state in COMPOSITION_STATES
        for bucket, _ in buckets
    ]
    rows = [
        {
            "curr_state": F.lit(state),
            "bucket": F.lit(bucket),
            "bucket_label": F.lit(label),
            "teu": F.col(f"{state}_{bucket}"),
        }
        for state in COMPOSITION_STATES
        for bucket, label in buckets
    ]
    return _unpivot(selected.agg(*sums), [], rows)


def composition_grade(events: DataFrame) -> DataFrame:
    """TEU in FXD/MXD/FOB/MOB by grade A, B, C, Other: always 16 rows."""
    return _composition(events, "grade", GRADE_BUCKETS)


def composition_size(events: DataFrame) -> DataFrame:
    """TEU in FXD/MXD/FOB/MOB by size bucket 20, 40, Other: always 12 rows."""
    return _composition(events, "size_group", SIZE_BUCKETS)


def stuffing_stripping(events: DataFrame) -> DataFrame:
    """Stuffing and stripping TEU inside (DALAM) versus outside (LUAR) the terminal."""
    name = F.col("activity_name")
    totals = events.agg(
        _sum_if(name == "STUFFING DALAM").alias("stuffing_in"),
        _sum_if(name == "STUFFING LUAR").alias("stuffing_out"),
        _sum_if(name == "STRIPPING DALAM").alias("stripping_in"),
        _sum_if(name == "STRIPPING LUAR").alias("stripping_out"),
    )
    rows = [
        {"activity_group": F.lit("Stuffing"), "inside_teu": F.col("stuffing_in"), "outside_teu": F.col("stuffing_out")},
        {"activity_group": F.lit("Stripping"), "inside_teu": F.col("stripping_in"), "outside_teu": F.col("stripping_out")},
    ]
    long = _unpivot(totals, [], rows)
    return long.withColumn("total_teu", F.col("inside_teu") + F.col("outside_teu"))


# Vessel-detail column groups: prefix -> (full activity, empty activity).
VESSEL_GROUPS = (
    ("bongkar", "BONGKAR FULL", "BONGKAR MT"),
    ("muat", "MUAT FULL", "MUAT MT"),
    ("bongkar_trans", "BONGKAR FULL TRANSHIPMENT", "BONGKAR MT TRANSHIPMENT"),
    ("muat_trans", "MUAT FULL TRANSHIPMENT", "MUAT MT TRANSHIPMENT"),
)


def vessel_detail_columns() -> list[str]:
    return [f"{g}_{s}_{c}" for g, _, _ in VESSEL_GROUPS for s in ("20", "40") for c in ("fl", "mt")]


def vessel_detail(events: DataFrame) -> DataFrame:
    """Boxes per (port, voyage, month) split by direction, transhipment, size and full/empty.

    Size 40 is ``size_ft >= 40``; everything else, unknown size included, is 20.
    """
    names = [n for _, full, empty in VESSEL_GROUPS for n in (full, empty)]
    selected = events.where((F.col("vessel_voyage") != UNKNOWN) & F.col("activity_name").isin(*names))
    big = F.col("size_ft") >= 40
    small = F.col("size_ft").isNull() | (F.col("size_ft") < 40)
    sums = []
    for prefix, full, empty in VESSEL_GROUPS:
        for size, size_cond in (("20", small), ("40", big)):
            for cond, activity in (("fl", full), ("mt", empty)):
                sums.append(_sum_if(size_cond & (F.col("activity_name") == activity), "quantity").alias(f"{prefix}_{size}_{cond}"))
    detail = selected.groupBy("port", "vessel_voyage", "activity_month").agg(
        *sums, F.sum("quantity").cast("bigint").alias("total")
    )
    return detail.select(
        "port", "vessel_voyage", "activity_month", month_label("activity_month").alias("td_month"),
        *vessel_detail_columns(), "total",
    ).orderBy(F.col("activity_month").desc(), "port", F.col("total").desc(), "vessel_voyage")


def vessel_search(detail: DataFrame, term: str | None) -> DataFrame:
    """Vessel-detail rows whose port, voyage or month label contains ``term`` (any case)."""
    needle = (term or "").strip().lower()
    if not needle:
        return detail
    hit = (
        F.lower("port").contains(needle)
        | F.lower("vessel_voyage").contains(needle)
        | F.lower("td_month").contains(needle)
    )
    return detail.where(hit)


def window_of(fact: DataFrame) -> tuple[str | None, str | None]:
    """Smallest and largest month of a dataset (one small aggregate on the month column)."""
    row = fact.agg(F.min("activity_month").alias("lo"), F.max("activity_month").alias("hi")).first()
    return row["lo"], row["hi"]




def vessel_calls(events: DataFrame) -> DataFrame:
    """Per vessel call (port, voyage): boxes and TEU loaded and discharged, first and last
    day of handling and boxes handled per day of the call.

    Only the eight loading and discharge activities count; voyages recorded as
    UNKNOWN are left out. One partially aggregated pass.
    """
    loading = F.col("activity_group") == "Muat"
    names = [name for _, name in KPI_ACTIVITIES]
    calls = (
        events.where((F.col("vessel_voyage") != UNKNOWN) & F.col("activity_name").isin(*names))
        .groupBy("port", "vessel_voyage")
        .agg(
            F.min("activity_date").alias("first_day"),
            F.max("activity_date").alias("last_day"),
            _sum_if(loading, "quantity").alias("boxes_loaded"),
            _sum_if(~loading, "quantity").alias("boxes_discharged"),
            _sum_if(loading).alias("teu_loaded"),
            _sum_if(~loading).alias("teu_discharged"),
        )
    )
    days = F.datediff("last_day", "first_day") + 1
    return calls.select(
        "port", "vessel_voyage", "first_day", "last_day", days.alias("call_days"),
        "boxes_loaded", "boxes_discharged", "teu_loaded", "teu_discharged",
        ((F.col("boxes_loaded") + F.col("boxes_discharged")) / days).alias("boxes_per_day"),
    )
