"""Ready-to-run jobs over a folder of the standard tables.

Each function takes a session and the folder holding the tables
(``status_log``, ``source_files``, ``managed_events``, ``published_events``,
``activity_rules``, ``delivery_notes``, ``container_states``, one Parquet dataset each) and returns a DataFrame. Metric
jobs use the whole published table (all ports, all months) unless a parameter
says otherwise; parameters that must name months default to spans read from
the data itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow.functions import duckdb_sql as q
from boxflow.operators import approx, bookings, catalogue, dwell, forecast, matrix, metrics, presence, quality, report, validate, yard
from boxflow.operators.classify import classify_activity as classify_rows
from boxflow.operators.clean import clean_events as clean_rows
from boxflow.operators.clean import container_size as size_rows
from boxflow.operators.clean import file_months as file_month_rows
from boxflow.operators.clean import parse_event_dates as date_rows
from boxflow.operators.fact import build_fact as build_fact_rows
from boxflow.operators.fact import validate_events as validate_event_rows
from boxflow.operators.filters import Ports, filter_events as filter_rows
from boxflow.schema import COMPOSITION_STATES, GRADE_BUCKETS, KPI_ACTIVITIES, KPI_COLUMNS, SIZE_BUCKETS
from boxflow.operators.identity import event_identity as identity_rows
from boxflow.operators.identity import synthetic_event_id_rows
from boxflow.sources.fact import dataset_version as version_rows
from boxflow.sources.fact import last_refreshed as refreshed_rows
from boxflow.sources.fact import scan_fact as read_fact
from boxflow.sources.raw import scan_raw_events as raw_rows
from boxflow.sources.tables import read_table, store_once, table_path

# Ingestion time stamped on facts built by the table jobs; a fixed value keeps
# their output reproducible run to run.
FIXED_INGESTED_AT = dt.datetime(2027, 1, 1, 0, 0, 0)


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return raw_rows(read_table(spark, folder, "status_log"))


def rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_rules")


def published(spark: SparkSession, folder: str) -> DataFrame:
    return read_fact(spark, table_path(folder, "published_events"))


def managed(spark: SparkSession, folder: str) -> DataFrame:
    return read_fact(spark, table_path(folder, "managed_events"))


# --- export rows -------------------------------------------------------------

def scan_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows with the fixed all-text schema."""
    return raw_events(spark, folder)


SCAN_RAW_EVENTS_SQL = "SELECT source_file, source_line, NO_HISTORY, NO_CONTAINER, BOOKNO, CTGLSTATUS, CTSTAMP, PREV_TGLSTATUS, PREV_STATE, CURRSTATE, CURRPORT, CURRCY, CONT_TYPE, CONTGRADE, CARGOALIAS, VVOY_ FROM status_log"


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(raw_events(spark, folder))


CLEAN_EVENTS_SQL = f"""
SELECT source_file, source_line, {q.clean('NO_CONTAINER')} AS container_no, {q.clean('BOOKNO')} AS booking_no,
  {q.clean('CURRPORT')} AS port, {q.clean('CURRCY')} AS cy, {q.voyage('VVOY_')} AS vessel_voyage,
  {q.clean('PREV_STATE')} AS prev_state, {q.clean('CURRSTATE')} AS curr_state,
  {q.clean('CARGOALIAS', 'UNKNOWN CARGO')} AS cargo, {q.clean('CONT_TYPE')} AS container_type, {q.grade('CONTGRADE')} AS grade
FROM status_log
"""


def parse_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    return date_rows(raw_events(spark, folder))


PARSE_EVENT_DATES_SQL = f"""
SELECT source_file, source_line, {q.parse_time('CTGLSTATUS')} AS activity_date, {q.parse_time('CTSTAMP')} AS updated_at,
  {q.parse_time('PREV_TGLSTATUS')} AS previous_date, {q.month_key(q.parse_time('CTGLSTATUS'))} AS activity_month
FROM status_log
"""


def container_size(spark: SparkSession, folder: str) -> DataFrame:
    return size_rows(raw_events(spark, folder))


CONTAINER_SIZE_SQL = f"""
SELECT source_file, source_line, size_ft, {q.teu('size_ft')} AS teu, {q.size_group('size_ft')} AS size_group
FROM (SELECT source_file, source_line, {q.size_ft('CONT_TYPE')} AS size_ft FROM status_log)
"""


def synthetic_event_id(spark: SparkSession, folder: str) -> DataFrame:
    return synthetic_event_id_rows(raw_events(spark, folder))


SYNTHETIC_EVENT_ID_SQL = f"""
SELECT source_file, source_line, _synthetic AS event_id, _key_valid AS valid FROM ({q.PREPARED_ROWS}) WHERE _missing
"""


def event_identity(spark: SparkSession, folder: str) -> DataFrame:
    return identity_rows(raw_events(spark, folder))


EVENT_IDENTITY_SQL = f"""
WITH p AS ({q.PREPARED_ROWS}),
v AS ({q.FILE_VIOLATIONS}),
rejected AS (SELECT DISTINCT source_file FROM v WHERE check_id IN ('V3', 'V4'))
SELECT source_file, source_line, event_id FROM ({q.kept_rows('rejected', '')})
"""


def classify_activity(spark: SparkSession, folder: str) -> DataFrame:
    return classify_rows(raw_events(spark, folder), rules(spark, folder))


CLASSIFY_ACTIVITY_SQL = f"""
SELECT s.source_file, s.source_line, s.prev_state, s.curr_state,
  coalesce(r.activity_name, 'UNMAPPED') AS activity_name, coalesce(r.activity_group, 'Unmapped') AS activity_group,
  coalesce(r.load_condition, 'Unknown') AS load_condition, coalesce(r.is_transshipment, false) AS is_transshipment,
  CASE WHEN coalesce(r.is_transshipment, false) THEN 'Transhipment' ELSE 'Regular' END AS movement_scope,
  coalesce(r.activity_name, '') IN ('BONGKAR FULL', 'BONGKAR MT', 'BONGKAR FULL TRANSHIPMENT', 'BONGKAR MT TRANSHIPMENT') AS is_vessel_arrival
FROM (SELECT source_file, source_line, {q.clean('PREV_STATE')} AS prev_state, {q.clean('CURRSTATE')} AS curr_state FROM status_log) s
LEFT JOIN activity_rules r ON s.prev_state = r.prev_state AND s.curr_state = r.curr_state
"""


def build_fact(spark: SparkSession, folder: str, ingested_at: dt.datetime = FIXED_INGESTED_AT) -> DataFrame:
    return build_fact_rows(raw_events(spark, folder), rules(spark, folder), ingested_at)


BUILD_FACT_SQL = q.fact_rows(FIXED_INGESTED_AT.isoformat(sep=" "))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return validate_event_rows(raw_events(spark, folder))


VALIDATE_EVENTS_SQL = f"""
WITH p AS ({q.PREPARED_ROWS}) {q.FILE_VIOLATIONS}
"""


def file_months(spark: SparkSession, folder: str) -> DataFrame:
    return file_month_rows(raw_events(spark, folder))


FILE_MONTHS_SQL = f"""
SELECT source_file, {q.month_key(q.parse_time('CTGLSTATUS'))} AS activity_month, count(*) AS rows
FROM status_log GROUP BY ALL
"""


def import_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.import_stats(raw_events(spark, folder))


IMPORT_STATS_SQL = f"""
WITH p AS ({q.PREPARED_ROWS}),
v AS ({q.FILE_VIOLATIONS}),
rejected AS (SELECT DISTINCT source_file FROM v WHERE check_id IN ('V3', 'V4')),
k AS ({q.kept_rows('rejected', ', container_no')}),
f AS (SELECT source_file, count(*) AS rows_in, count(DISTINCT activity_month) AS n_months, min(activity_month) AS m
      FROM p GROUP BY source_file),
e AS (SELECT source_file, count(*) AS events, count(DISTINCT container_no) AS containers FROM k GROUP BY source_file)
SELECT f.source_file, CASE WHEN n_months = 1 THEN m END AS month,
  CASE WHEN n_months = 1 THEN {q.month_label('m')} END AS month_label, rows_in,
  CASE WHEN f.source_file IN (SELECT source_file FROM rejected) THEN 0 ELSE rows_in - coalesce(events, 0) END AS rows_removed,
  coalesce(events, 0) AS events, coalesce(containers, 0) AS containers
FROM f LEFT JOIN e USING (source_file)
"""


def export_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows and counts of missing, unparseable and unclassifiable values."""
    return quality.export_quality(raw_events(spark, folder), rules(spark, folder))


EXPORT_QUALITY_SQL = f"""
WITH r AS (
  SELECT source_file,
    {q.missing(q.strip('NO_CONTAINER'))} AS missing_container, {q.missing(q.strip('CURRPORT'))} AS missing_port,
    {q.missing(q.strip('VVOY_'))} AS missing_voyage, {q.missing(q.strip('CARGOALIAS'))} AS missing_cargo,
    {q.missing(q.strip('CONTGRADE'))} AS missing_grade,
    NOT {q.missing(q.strip('PREV_TGLSTATUS'))} AND {q.parse_time('PREV_TGLSTATUS')} IS NULL AS bad_previous_date,
    coalesce({q.parse_time('PREV_TGLSTATUS')} > {q.parse_time('CTGLSTATUS')}, false) AS previous_after_event,
    {q.size_ft('CONT_TYPE')} IS NULL AS no_size,
    {q.clean('PREV_STATE')} AS prev_state, {q.clean('CURRSTATE')} AS curr_state
  FROM status_log)
SELECT source_file, count(*) AS rows,
  count_if(missing_container) AS missing_container, count_if(missing_port) AS missing_port,
  count_if(missing_voyage) AS missing_voyage, count_if(missing_cargo) AS missing_cargo,
  count_if(missing_grade) AS missing_grade, count_if(bad_previous_date) AS bad_previous_date,
  count_if(previous_after_event) AS previous_after_event, count_if(no_size) AS no_size,
  count_if(a.activity_name IS NULL) AS unmapped_transitions
FROM r LEFT JOIN activity_rules a ON r.prev_state = a.prev_state AND r.curr_state = a.curr_state
GROUP BY source_file
"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each export file in another month than the file's own, and whether that month is stored."""
    return quality.late_rows(raw_events(spark, folder), managed(spark, folder))


LATE_ROWS_SQL = f"""
WITH fm AS (
  SELECT source_file, {q.month_key(q.parse_time('CTGLSTATUS'))} AS activity_month, count(*) AS rows
  FROM status_log GROUP BY ALL),
v AS (SELECT * FROM fm WHERE activity_month IS NOT NULL),
own AS (SELECT source_file, activity_month AS file_month FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY rows DESC, activity_month) AS k FROM v) WHERE k = 1)
SELECT v.source_file, own.file_month, v.activity_month, v.rows,
  v.activity_month IN (SELECT DISTINCT activity_month FROM managed_events) AS month_stored
FROM v JOIN own USING (source_file) WHERE v.activity_month <> own.file_month
"""


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received per export file against the number its terminal declared."""
    deliveries, notes = (read_table(spark, folder, t) for t in ("source_files", "delivery_notes"))
    return quality.delivery_completeness(deliveries, notes, raw_events(spark, folder))


DELIVERY_COMPLETENESS_SQL = """
WITH d AS (
  SELECT DISTINCT file_name, received_at, sender FROM source_files
  QUALIFY received_at = max(received_at) OVER (PARTITION BY file_name)),
n AS (SELECT DISTINCT file_name, received_at, declared_rows FROM delivery_notes),
r AS (
  SELECT d.*, n.declared_rows, (SELECT count(*) FROM status_log s WHERE s.source_file = d.file_name) AS rows
  FROM d LEFT JOIN n USING (file_name, received_at))
SELECT file_name, received_at, sender, declared_rows, rows, declared_rows - rows AS missing_rows,
  CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN declared_rows > rows THEN 'truncated'
       WHEN declared_rows < rows THEN 'surplus' ELSE 'complete' END AS verdict
FROM r
"""


# --- checks --------------------------------------------------------------------

def import_check(spark: SparkSession, folder: str) -> DataFrame:
    return validate.import_check(raw_events(spark, folder), read_table(spark, folder, "source_files"), managed(spark, folder))


IMPORT_CHECK_SQL = f"""
WITH p AS ({q.PREPARED_ROWS}),
v AS ({q.FILE_VIOLATIONS}),
rejected AS (SELECT DISTINCT source_file FROM v),
k AS ({q.kept_rows('rejected', '')}),
names AS (SELECT file_name AS source_file FROM source_files UNION SELECT source_file FROM status_log),
f AS (SELECT source_file, count(*) AS rows, count(DISTINCT activity_month) AS n_months, min(activity_month) AS m
      FROM p GROUP BY source_file),
bad AS (SELECT source_file, bool_or(event_id = 'UNKNOWN' OR {q.strip('event_id')} = '') AS bad_id FROM k GROUP BY source_file),
stored AS (SELECT DISTINCT source_file FROM k WHERE event_id IN (SELECT event_id FROM managed_events)),
j AS (
  SELECT n.source_file, coalesce(f.rows, 0) AS rows, CASE WHEN f.n_months = 1 THEN f.m END AS month,
    CASE
      WHEN NOT lower(n.source_file) LIKE '%.csv' THEN 'unsupported'
      WHEN coalesce(f.rows, 0) = 0 THEN 'empty'
      WHEN n.source_file IN (SELECT source_file FROM rejected) THEN 'invalid_rows'
      WHEN f.n_months > 1 THEN 'several_months'
      WHEN f.n_months = 1 AND f.m IN (SELECT activity_month FROM managed_events) THEN 'month_stored'
      WHEN coalesce(bad.bad_id, false) THEN 'bad_event_id'
      WHEN n.source_file IN (SELECT source_file FROM stored) THEN 'id_stored'
    END AS early
  FROM names n LEFT JOIN f USING (source_file) LEFT JOIN bad USING (source_file)),
rep AS (SELECT month FROM j WHERE early IS NULL GROUP BY month HAVING count(*) > 1)
SELECT source_file, rows, month,
  coalesce(early, CASE WHEN month IN (SELECT month FROM rep) THEN 'month_repeated' END, 'ok') AS verdict
FROM j
"""


def upload_check(spark: SparkSession, folder: str) -> DataFrame:
    return validate.upload_check(read_table(spark, folder, "source_files"))


UPLOAD_CHECK_SQL = """
SELECT file_name, received_at,
  CASE WHEN byte_size > 30000000 THEN 'too_large'
       WHEN lower(regexp_extract(file_name, '(\\.[^.]*)$', 1)) NOT IN ('.csv', '.xlsx') THEN 'unsupported'
       ELSE 'ok' END AS verdict
FROM source_files
"""


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Published table (as the batch) against the editable store, each with its own stored schema."""
    stored = spark.read.parquet(table_path(folder, "managed_events")).schema
    batch = spark.read.parquet(table_path(folder, "published_events")).schema
    return validate.schema_check(spark, stored, batch)


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    batch = identity_rows(raw_events(spark, folder), ("V2", "V3", "V4"))
    return validate.duplicate_event_ids(batch, managed(spark, folder))


DUPLICATE_EVENT_IDS_SQL = f"""
WITH b AS ({q.fact_rows(FIXED_INGESTED_AT.isoformat(sep=" "))}),
g AS (SELECT event_id, count(*) AS batch_rows, string_agg(DISTINCT source_file, ', ' ORDER BY source_file) AS files
      FROM b GROUP BY event_id),
s AS (SELECT event_id, count(*) AS stored_rows FROM managed_events GROUP BY event_id)
SELECT g.event_id, batch_rows, coalesce(stored_rows, 0) AS stored_rows, files
FROM g LEFT JOIN s USING (event_id) WHERE batch_rows > 1 OR coalesce(stored_rows, 0) > 0
"""


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_dataset(managed(spark, folder))


VALIDATE_DATASET_SQL = f"""
SELECT CASE WHEN event_id IS NULL OR {q.strip('event_id')} = '' OR event_id = 'UNKNOWN' THEN 'V8' ELSE 'V9' END AS check_id,
  event_id, count(*) AS occurrences
FROM managed_events GROUP BY event_id
HAVING event_id IS NULL OR {q.strip('event_id')} = '' OR event_id = 'UNKNOWN' OR count(*) > 1
"""


# --- metrics over the published table --------------------------------------------

def _kpi_sums_sql(condition: str = "true", suffix: str = "") -> str:
    sums = [
        f"CAST(coalesce(sum(CASE WHEN {condition} AND activity_name = '{name}' THEN teu END), 0) AS BIGINT) AS {key}{suffix}"
        for key, name in KPI_ACTIVITIES
    ]
    arrivals = (
        f"count(DISTINCT CASE WHEN {condition} AND is_vessel_arrival AND vessel_voyage <> 'UNKNOWN' "
        f"THEN (port, vessel_voyage) END) AS vessel_arrivals{suffix}"
    )
    return ", ".join(sums + [arrivals])


# Bounds of the published table's months, as a one-row SQL relation (lo, hi).
SPAN_SQL = "SELECT min(activity_month) AS lo, max(activity_month) AS hi FROM published_events"

def _selection(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return filter_rows(published(spark, folder), ports, start, end)


def filter_events(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return _selection(spark, folder, ports, start, end)


FILTER_EVENTS_SQL = "SELECT * FROM published_events"


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.month_labels(published(spark, folder))


MONTH_LABEL_SQL = f"SELECT DISTINCT activity_month, {q.month_label('activity_month')} AS month_label FROM published_events"


def activity_teu(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.activity_teu(_selection(spark, folder, ports, start, end))


ACTIVITY_TEU_SQL = "SELECT activity_name, CAST(sum(teu) AS BIGINT) AS teu FROM published_events GROUP BY activity_name"


def kpi_totals(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.kpi_totals(_selection(spark, folder, ports, start, end))


KPI_TOTALS_SQL = f"SELECT {_kpi_sums_sql()} FROM published_events"


def vessel_arrivals(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.vessel_arrivals(_selection(spark, folder, ports, start, end))


VESSEL_ARRIVALS_SQL = """
SELECT count(DISTINCT CASE WHEN is_vessel_arrival AND vessel_voyage <> 'UNKNOWN' THEN (port, vessel_voyage) END) AS vessel_arrivals
FROM published_events
"""


def comparison_window(first: str, last: str) -> tuple[str, str]:
    """Current window for a whole-table comparison: the later half of the month span.

    An odd span is rounded up, so that with the equally long window just before it every
    month of the table is read.
    """
    span = metrics._months_between(first, last) + 1
    length = (span + 1) // 2
    return metrics._add_months(last, -(length - 1)), last


def kpi_comparison(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    fact = published(spark, folder)
    if start is None:
        first, last = metrics.window_of(fact)
        start, end = comparison_window(first, last)
    return metrics.kpi_comparison(fact, ports, start, end)


KPI_COMPARISON_SQL = f"""
WITH b AS ({SPAN_SQL}),
w AS (SELECT {q.month_index('hi')} AS e, ({q.month_index('hi')} - {q.month_index('lo')} + 2) // 2 AS len FROM b),
k AS (SELECT {q.month_of_index('e - len + 1')} AS cs, {q.month_of_index('e')} AS ce, {q.month_of_index('e - 2 * len + 1')} AS ps FROM w),
t AS (SELECT {_kpi_sums_sql("activity_month >= k.cs", "_cur")}, {_kpi_sums_sql("activity_month < k.cs", "_prev")}
      FROM published_events, k WHERE activity_month BETWEEN k.ps AND k.ce),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS kpi, {c}_cur AS current_value, {c}_prev AS previous_value FROM t" for c in KPI_COLUMNS)})
SELECT kpi, current_value, previous_value,
  CASE WHEN previous_value = 0 THEN 0.0 ELSE (current_value - previous_value) / previous_value * 100 END AS change_pct,
  CASE WHEN previous_value <> 0 AND current_value > previous_value THEN 'positive'
       WHEN previous_value <> 0 AND current_value < previous_value THEN 'negative' ELSE 'neutral' END AS change_state
FROM u
"""


def _span(fact: DataFrame, start: str | None, end: str | None) -> tuple[str, str]:
    if start is None:
        return metrics.window_of(fact)
    return start, end or start


def trend(spark: SparkSession, folder: str, mode: str = "Muat", ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    fact = published(spark, folder)
    start, end = _span(fact, start, end)
    return metrics.trend(filter_rows(fact, ports, start, end), spark, mode, start, end)


def _series_sql(mode: str) -> str:
    group = f"activity_group = '{mode}'"
    return (
        f"CAST(coalesce(sum(CASE WHEN {group} AND NOT is_transshipment AND load_condition = 'Full' THEN teu END), 0) AS BIGINT) AS \"Full\", "
        f"CAST(coalesce(sum(CASE WHEN {group} AND NOT is_transshipment AND load_condition = 'Empty' THEN teu END), 0) AS BIGINT) AS \"Empty\", "
        f"CAST(coalesce(sum(CASE WHEN {group} AND is_transshipment THEN teu END), 0) AS BIGINT) AS \"Transhipment\""
    )


def _long_series_sql(source: str, mode: str, keys: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{mode}' AS mode, {keys}, '{s}' AS series, coalesce(\"{s}\", 0) AS teu FROM {source}"
        for s in ("Full", "Empty", "Transhipment")
    )


TREND_SQL = f"""
WITH b AS ({SPAN_SQL}),
axis AS (SELECT {q.month_of_index('i')} AS activity_month
         FROM b, range({q.month_index('lo')}, {q.month_index('hi')} + 1) AS r(i)),
m AS (SELECT activity_month, {_series_sql('Muat')} FROM published_events GROUP BY activity_month),
g AS (SELECT axis.activity_month, m."Full", m."Empty", m."Transhipment" FROM axis LEFT JOIN m USING (activity_month))
SELECT mode, activity_month, {q.month_label('activity_month')} AS month_label, series, teu
FROM ({_long_series_sql('g', 'Muat', 'activity_month')})
"""


def trend_present(spark: SparkSession, folder: str, mode: str = "Bongkar", ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.trend_present(_selection(spark, folder, ports, start, end), mode)


TREND_PRESENT_SQL = f"""
WITH m AS (SELECT activity_month, {_series_sql('Bongkar')} FROM published_events GROUP BY activity_month)
SELECT mode, activity_month, {q.month_label('activity_month')} AS month_label, series, teu
FROM ({_long_series_sql('m', 'Bongkar', 'activity_month')})
"""


def cargo_ranking(spark: SparkSession, folder: str, mode: str = "Muat", limit: int = 5, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.cargo_ranking(_selection(spark, folder, ports, start, end), mode, limit)


CARGO_RANKING_SQL = """
SELECT 'Muat' AS mode, cargo, teu, CAST(rank AS INTEGER) AS rank FROM (
  SELECT cargo, CAST(sum(teu) AS BIGINT) AS teu, row_number() OVER (ORDER BY sum(teu) DESC, cargo ASC) AS rank
  FROM published_events WHERE activity_name = 'MUAT FULL' GROUP BY cargo)
WHERE rank <= 5
"""


def composition_grade(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.composition_grade(_selection(spark, folder, ports, start, end))


def _composition_sql(column: str, buckets: tuple[tuple[str, str], ...]) -> str:
    grid = " UNION ALL ".join(
        f"SELECT '{st}' AS curr_state, '{b}' AS bucket, '{label}' AS bucket_label"
        for st in COMPOSITION_STATES
        for b, label in buckets
    )
    return f"""
WITH grid AS ({grid}),
t AS (SELECT curr_state, {column} AS bucket, CAST(sum(teu) AS BIGINT) AS teu FROM published_events GROUP BY ALL)
SELECT grid.curr_state, grid.bucket, grid.bucket_label, coalesce(t.teu, 0) AS teu
FROM grid LEFT JOIN t ON grid.curr_state = t.curr_state AND grid.bucket = t.bucket
"""


COMPOSITION_GRADE_SQL = _composition_sql("grade", GRADE_BUCKETS)


def composition_size(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.composition_size(_selection(spark, folder, ports, start, end))


COMPOSITION_SIZE_SQL = _composition_sql("size_group", SIZE_BUCKETS)


def stuffing_stripping(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.stuffing_stripping(_selection(spark, folder, ports, start, end))


STUFFING_STRIPPING_SQL = """
WITH t AS (SELECT
  CAST(coalesce(sum(CASE WHEN activity_name = 'STUFFING DALAM' THEN teu END), 0) AS BIGINT) AS a,
  CAST(coalesce(sum(CASE WHEN activity_name = 'STUFFING LUAR' THEN teu END), 0) AS BIGINT) AS b,
  CAST(coalesce(sum(CASE WHEN activity_name = 'STRIPPING DALAM' THEN teu END), 0) AS BIGINT) AS c,
  CAST(coalesce(sum(CASE WHEN activity_name = 'STRIPPING LUAR' THEN teu END), 0) AS BIGINT) AS d
  FROM published_events)
SELECT 'Stuffing' AS activity_group, a AS inside_teu, b AS outside_teu, a + b AS total_teu FROM t
UNION ALL SELECT 'Stripping', c, d, c + d FROM t
"""


def vessel_detail(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.vessel_detail(_selection(spark, folder, ports, start, end))


def _vessel_detail_sql() -> str:
    sums = []
    for prefix, full, empty in metrics.VESSEL_GROUPS:
        for size, cond in (("20", "(size_ft IS NULL OR size_ft < 40)"), ("40", "size_ft >= 40")):
            for kind, activity in (("fl", full), ("mt", empty)):
                sums.append(
                    f"CAST(coalesce(sum(CASE WHEN {cond} AND activity_name = '{activity}' THEN quantity END), 0) AS BIGINT) "
                    f"AS {prefix}_{size}_{kind}"
                )
    names = ", ".join(f"'{n}'" for _, full, empty in metrics.VESSEL_GROUPS for n in (full, empty))
    return f"""
SELECT port, vessel_voyage, activity_month, {q.month_label('activity_month')} AS td_month, {", ".join(sums)},
  CAST(sum(quantity) AS BIGINT) AS total
FROM published_events WHERE vessel_voyage <> 'UNKNOWN' AND activity_name IN ({names})
GROUP BY port, vessel_voyage, activity_month
"""


VESSEL_DETAIL_SQL = _vessel_detail_sql()


# Search term of the registered vessel search: every voyage of a May month.
VESSEL_SEARCH_TERM = "mei"


def vessel_search(spark: SparkSession, folder: str, term: str = VESSEL_SEARCH_TERM, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return metrics.vessel_search(vessel_detail(spark, folder, ports, start, end), term)


VESSEL_SEARCH_SQL = f"""
SELECT * FROM ({VESSEL_DETAIL_SQL})
WHERE contains(lower(port), '{VESSEL_SEARCH_TERM}') OR contains(lower(vessel_voyage), '{VESSEL_SEARCH_TERM}')
   OR contains(lower(td_month), '{VESSEL_SEARCH_TERM}')
"""


def container_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Days discharged containers stay at a port before their next move there, per port, month and condition."""
    return dwell.container_dwell(published(spark, folder))


CONTAINER_DWELL_SQL = """
WITH e AS (
  SELECT port, container_no, activity_date, activity_month, activity_group, load_condition,
    lead(activity_date) OVER (PARTITION BY port, container_no
                              ORDER BY activity_date, updated_at, event_id, activity_group, load_condition) AS next_date
  FROM published_events WHERE container_no <> 'UNKNOWN')
SELECT port, activity_month, load_condition, count(*) AS discharges, count(next_date) AS moved,
  CAST(sum(datediff('day', activity_date, next_date)) AS BIGINT) AS total_dwell_days,
  avg(datediff('day', activity_date, next_date)) AS mean_dwell_days,
  CAST(max(datediff('day', activity_date, next_date)) AS INTEGER) AS longest_dwell_days
FROM e WHERE activity_group = 'Bongkar'
GROUP BY port, activity_month, load_condition
"""


def yard_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Containers on terminal at every month's end, per port, load condition and size bucket."""
    return yard.yard_inventory(published(spark, folder), read_table(spark, folder, "container_states"))


YARD_INVENTORY_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(activity_date)), date_trunc('month', max(activity_date)), INTERVAL 1 MONTH)) AS m
  FROM published_events),
latest AS (
  SELECT m, e.* FROM months JOIN published_events e ON e.activity_date < m + INTERVAL 1 MONTH
  WHERE upper(container_no) <> 'UNKNOWN'
  QUALIFY row_number() OVER (PARTITION BY m, upper(container_no) ORDER BY activity_date DESC, updated_at DESC,
    event_id DESC, port DESC, curr_state DESC, load_condition DESC, size_group DESC) = 1)
SELECT strftime(m, '%Y-%m') AS activity_month, port, load_condition, size_group, count(*) AS containers
FROM latest WHERE curr_state IN (SELECT state FROM container_states WHERE on_terminal)
GROUP BY ALL
"""


def port_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of containers from one port to the next, with TEU and days under way."""
    return yard.port_flows(published(spark, folder))


PORT_FLOWS_SQL = """
WITH e AS (
  SELECT *, lead(activity_group) OVER w AS next_group, lead(port) OVER w AS destination_port, lead(activity_date) OVER w AS arrived
  FROM (SELECT DISTINCT * FROM published_events)
  WHERE upper(container_no) <> 'UNKNOWN' AND activity_group IN ('Muat', 'Bongkar')
  WINDOW w AS (PARTITION BY upper(container_no)
               ORDER BY activity_date, updated_at, event_id, activity_group, port, load_condition, teu))
SELECT strftime(activity_date, '%Y-%m') AS activity_month, port AS origin_port, destination_port, load_condition,
  count(*) AS trips, CAST(sum(teu) AS BIGINT) AS teu, avg(datediff('day', activity_date, arrived)) AS mean_days
FROM e WHERE activity_group = 'Muat' AND next_group = 'Bongkar'
GROUP BY ALL
"""


def status_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Per port and month, events whose previous status is not the one their container was left in."""
    return yard.status_continuity(managed(spark, folder))


STATUS_CONTINUITY_SQL = """
WITH e AS (
  SELECT port, activity_date, prev_state, lag(curr_state) OVER w AS left_in, row_number() OVER w AS place
  FROM (SELECT DISTINCT * FROM managed_events) WHERE upper(container_no) <> 'UNKNOWN'
  WINDOW w AS (PARTITION BY upper(container_no) ORDER BY activity_date, updated_at, event_id, prev_state, curr_state, port))
SELECT port, strftime(activity_date, '%Y-%m') AS activity_month, count(*) AS events,
  count(*) FILTER (place = 1) AS first_events,
  count(*) FILTER (place > 1 AND prev_state = left_in) AS linked_events,
  count(*) FILTER (place > 1 AND prev_state <> left_in) AS broken_events
FROM e GROUP BY ALL
"""


def vessel_calls(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Boxes and TEU loaded and discharged per vessel call, with its days and boxes per day."""
    return metrics.vessel_calls(_selection(spark, folder, ports, start, end))


VESSEL_CALLS_SQL = """
WITH c AS (
  SELECT port, vessel_voyage, min(activity_date) AS first_day, max(activity_date) AS last_day,
    CAST(coalesce(sum(CASE WHEN activity_group = 'Muat' THEN quantity END), 0) AS BIGINT) AS boxes_loaded,
    CAST(coalesce(sum(CASE WHEN activity_group <> 'Muat' THEN quantity END), 0) AS BIGINT) AS boxes_discharged,
    CAST(coalesce(sum(CASE WHEN activity_group = 'Muat' THEN teu END), 0) AS BIGINT) AS teu_loaded,
    CAST(coalesce(sum(CASE WHEN activity_group <> 'Muat' THEN teu END), 0) AS BIGINT) AS teu_discharged
  FROM published_events
  WHERE vessel_voyage <> 'UNKNOWN' AND activity_name IN ('MUAT FULL', 'MUAT MT', 'MUAT FULL TRANSHIPMENT',
    'MUAT MT TRANSHIPMENT', 'BONGKAR FULL', 'BONGKAR MT', 'BONGKAR FULL TRANSHIPMENT', 'BONGKAR MT TRANSHIPMENT')
  GROUP BY port, vessel_voyage)
SELECT port, vessel_voyage, first_day, last_day, CAST(datediff('day', first_day, last_day) + 1 AS INTEGER) AS call_days,
  boxes_loaded, boxes_discharged, teu_loaded, teu_discharged,
  (boxes_loaded + boxes_discharged) / (datediff('day', first_day, last_day) + 1) AS boxes_per_day
FROM c
"""


# --- reports -----------------------------------------------------------------------

def report_activity(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return report.report_activity(_selection(spark, folder, ports, start, end))


REPORT_ACTIVITY_SQL = """
SELECT port AS cabang, activity_month AS periode, activity_group AS kelompok, activity_name AS aktivitas,
  prev_state || ' - ' || curr_state AS transisi_status, load_condition AS kondisi, movement_scope AS scope,
  CAST(sum(quantity) AS BIGINT) AS jumlah_event, count(DISTINCT container_no) AS container_unik, CAST(sum(teu) AS BIGINT) AS teu
FROM published_events
GROUP BY port, activity_month, activity_group, activity_name, prev_state, curr_state, load_condition, movement_scope
"""


def report_arrivals(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    return report.report_arrivals(_selection(spark, folder, ports, start, end))


REPORT_ARRIVALS_SQL = """
SELECT port AS cabang, count(DISTINCT vessel_voyage) AS kedatangan_vessel
FROM published_events WHERE is_vessel_arrival AND vessel_voyage <> 'UNKNOWN' GROUP BY port
"""


def report_overview(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    fact = published(spark, folder)
    start, end = _span(fact, start, end)
    return report.report_overview(spark, fact, ports, start, end)


REPORT_OVERVIEW_SQL = f"""
WITH b AS ({SPAN_SQL}),
k AS (SELECT port AS cabang, {", ".join(f"CAST(coalesce(sum(CASE WHEN activity_name = '{n}' THEN teu END), 0) AS BIGINT) AS {c}" for c, n in KPI_ACTIVITIES)},
        count(DISTINCT CASE WHEN is_vessel_arrival AND vessel_voyage <> 'UNKNOWN' THEN vessel_voyage END) AS kedatangan_vessel
      FROM published_events GROUP BY port),
ports AS (SELECT DISTINCT port AS cabang FROM published_events)
SELECT CASE WHEN lo = hi THEN {q.month_label('lo')} ELSE {q.month_label('lo')} || ' - ' || {q.month_label('hi')} END AS period_label,
  'Semua cabang' AS port_label, ports.cabang,
  {", ".join(f"coalesce(k.{c}, 0) AS {c}" for c, _ in KPI_ACTIVITIES)}, coalesce(k.kedatangan_vessel, 0) AS kedatangan_vessel
FROM ports LEFT JOIN k USING (cabang), b
"""


# --- whole-table views -------------------------------------------------------------

def kpi_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.kpi_matrix(published(spark, folder))


KPI_MATRIX_SQL = f"""
SELECT port, activity_month,
  {", ".join(f"CAST(coalesce(sum(CASE WHEN activity_name = '{n}' THEN teu END), 0) AS BIGINT) AS {c}" for c, n in KPI_ACTIVITIES)},
  count(DISTINCT CASE WHEN is_vessel_arrival AND vessel_voyage <> 'UNKNOWN' THEN vessel_voyage END) AS vessel_arrivals
FROM published_events GROUP BY port, activity_month
"""


def kpi_comparison_all(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.kpi_comparison_all(published(spark, folder))


KPI_COMPARISON_ALL_SQL = f"""
WITH m AS ({KPI_MATRIX_SQL}),
j AS (SELECT cur.*, {", ".join(f"prev.{c} AS {c}_prev" for c in KPI_COLUMNS)}
      FROM m cur LEFT JOIN m prev
        ON prev.port = cur.port AND {q.month_index('prev.activity_month')} + 1 = {q.month_index('cur.activity_month')}),
u AS ({" UNION ALL ".join(f"SELECT port, activity_month, '{c}' AS kpi, {c} AS current_value, coalesce({c}_prev, 0) AS previous_value FROM j" for c in KPI_COLUMNS)})
SELECT port, activity_month, kpi, current_value, previous_value,
  CASE WHEN previous_value = 0 THEN 0.0 ELSE (current_value - previous_value) / previous_value * 100 END AS change_pct,
  CASE WHEN previous_value <> 0 AND current_value > previous_value THEN 'positive'
       WHEN previous_value <> 0 AND current_value < previous_value THEN 'negative' ELSE 'neutral' END AS change_state
FROM u
"""


def trend_by_port(spark: SparkSession, folder: str) -> DataFrame:
    fact = published(spark, folder)
    first, last = metrics.window_of(fact)
    return matrix.trend_by_port(fact, first, last)


TREND_BY_PORT_SQL = f"""
WITH b AS ({SPAN_SQL}),
axis AS (SELECT p.port, {q.month_of_index('i')} AS activity_month
         FROM (SELECT DISTINCT port FROM published_events) p, b, range({q.month_index('lo')}, {q.month_index('hi')} + 1) AS r(i)),
{", ".join(f"m_{m} AS (SELECT port, activity_month, {_series_sql(m)} FROM published_events GROUP BY ALL)" for m in ("Muat", "Bongkar"))}
{" UNION ALL ".join(
    f"SELECT a.port, '{m}' AS mode, a.activity_month, '{s}' AS series, coalesce(x.\"{s}\", 0) AS teu "
    f"FROM axis a LEFT JOIN m_{m} x ON x.port = a.port AND x.activity_month = a.activity_month"
    for m in ("Muat", "Bongkar") for s in ("Full", "Empty", "Transhipment"))}
"""


def cargo_ranking_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.cargo_ranking_by_port(published(spark, folder))


CARGO_RANKING_BY_PORT_SQL = """
SELECT port, mode, cargo, teu, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY port, mode ORDER BY teu DESC, cargo ASC) AS rank FROM (
    SELECT port, CASE WHEN activity_name = 'MUAT FULL' THEN 'Muat' ELSE 'Bongkar' END AS mode, cargo,
      CAST(sum(teu) AS BIGINT) AS teu
    FROM published_events WHERE activity_name IN ('MUAT FULL', 'BONGKAR FULL') GROUP BY ALL))
WHERE rank <= 5
"""


def unmapped_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.unmapped_transitions(published(spark, folder))


UNMAPPED_TRANSITIONS_SQL = """
SELECT prev_state, curr_state, count(*) AS events, CAST(sum(teu) AS BIGINT) AS teu,
  min(activity_month) AS first_month, max(activity_month) AS last_month
FROM published_events WHERE activity_name = 'UNMAPPED' GROUP BY prev_state, curr_state
"""


def approx_distinct_containers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_containers(published(spark, folder))


def approx_vessel_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_vessel_arrivals(published(spark, folder))


def approx_cargo_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cargo_heavy_hitters(published(spark, folder))


APPROX_CARGO_HEAVY_HITTERS_SQL = """
WITH t AS (
  SELECT port, CASE WHEN activity_name = 'MUAT FULL' THEN 'Muat' ELSE 'Bongkar' END AS mode, cargo, CAST(sum(teu) AS BIGINT) AS teu
  FROM published_events WHERE activity_name IN ('MUAT FULL', 'BONGKAR FULL') GROUP BY ALL),
s AS (SELECT *, sum(teu) OVER (PARTITION BY port, mode) AS total FROM t)
SELECT port, mode, cargo, teu, teu / total AS share FROM s WHERE total > 0 AND teu >= total * 0.02
"""


# --- catalogue -----------------------------------------------------------------------

def scan_fact(spark: SparkSession, folder: str) -> DataFrame:
    return managed(spark, folder)


SCAN_FACT_SQL = "SELECT * FROM managed_events"


def dataset_values(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dataset_values(published(spark, folder))


DATASET_VALUES_SQL = """
SELECT 'port' AS kind, value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
  FROM (SELECT DISTINCT port AS value FROM published_events)
UNION ALL
SELECT 'month', value, CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER)
  FROM (SELECT DISTINCT activity_month AS value FROM published_events)
"""


def dataset_months(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dataset_months(managed(spark, folder))


DATASET_MONTHS_SQL = """
SELECT activity_month, CAST(row_number() OVER (ORDER BY activity_month) AS INTEGER) AS position
FROM (SELECT DISTINCT activity_month FROM managed_events)
"""


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dataset_stats(managed(spark, folder))


DATASET_STATS_SQL = """
SELECT count(*) AS row_count, min(activity_date) AS min_date, max(activity_date) AS max_date,
  count(DISTINCT activity_month) AS month_count
FROM managed_events
"""


def month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.month_counts(managed(spark, folder))


MONTH_COUNTS_SQL = "SELECT activity_month, count(*) AS events FROM managed_events GROUP BY activity_month"


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.monthly_summary(managed(spark, folder), published(spark, folder))


MONTHLY_SUMMARY_SQL = f"""
WITH m AS (
  SELECT activity_month, count(*) AS events, count(DISTINCT container_no) AS containers,
    string_agg(DISTINCT port, ', ' ORDER BY port) AS ports,
    string_agg(DISTINCT source_file, ', ' ORDER BY source_file) AS files, max(ingested_at) AS ingested
  FROM managed_events GROUP BY activity_month),
p AS (SELECT activity_month, count(*) AS n FROM published_events GROUP BY activity_month)
SELECT m.activity_month AS month, {q.month_label('m.activity_month')} AS month_label, events, containers, ports,
  coalesce(files, 'Data lama') AS source_file, coalesce(strftime(ingested, '%d %b %Y %H:%M'), '-') AS ingested_at_text,
  coalesce(p.n = events, false) AS is_published,
  CASE WHEN coalesce(p.n = events, false) THEN 'Sudah refresh' ELSE 'Belum refresh' END AS refresh_status
FROM m LEFT JOIN p USING (activity_month)
"""


def preview_month(spark: SparkSession, folder: str, month: str | None = None, limit: int = 50) -> DataFrame:
    """Preview of one month of the editable store; by default its newest month."""
    fact = managed(spark, folder)
    if month is None:
        month = fact.agg(F.max("activity_month")).first()[0]
    return catalogue.preview_month(fact, month, limit)


PREVIEW_MONTH_SQL = """
SELECT event_id, date_text, container_no, transition, activity_name, port, vessel_voyage, container_type, teu FROM (
  SELECT activity_date, event_id, strftime(activity_date, '%d/%m/%Y') AS date_text, container_no,
    prev_state || ' → ' || curr_state AS transition, activity_name, port, vessel_voyage, container_type,
    CAST(teu AS INTEGER) AS teu
  FROM managed_events WHERE activity_month = (SELECT max(activity_month) FROM managed_events))
ORDER BY activity_date, event_id, container_no, transition, activity_name, port, vessel_voyage, container_type, teu
LIMIT 50
"""


def publish_diff(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.publish_diff(managed(spark, folder), published(spark, folder))


PUBLISH_DIFF_SQL = """
WITH m AS (SELECT activity_month, count(*) AS n FROM managed_events GROUP BY ALL),
p AS (SELECT activity_month, count(*) AS n FROM published_events GROUP BY ALL)
SELECT coalesce(m.activity_month, p.activity_month) AS activity_month, coalesce(m.n, 0) AS managed_events_count,
  coalesce(p.n, 0) AS published_events_count,
  CASE WHEN p.n IS NULL THEN 'only_managed' WHEN m.n IS NULL THEN 'only_published'
       WHEN m.n = p.n THEN 'same' ELSE 'changed' END AS state
FROM m FULL JOIN p ON m.activity_month = p.activity_month
"""


def dataset_version(spark: SparkSession, folder: str) -> DataFrame:
    return version_rows(spark, table_path(folder, "managed_events"))


def last_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed_rows(spark, table_path(folder, "published_events"))


# --- jobs that write (into fresh folders below the session's shared folder) ---------

def write_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the built fact as a month-partitioned dataset and read it back."""
    from boxflow.plans.store import write_fact as write_rows
    from boxflow.session import new_work_path

    target = new_work_path(spark, "fact")
    write_rows(build_fact(spark, folder), target)
    return read_fact(spark, target)


WRITE_FACT_SQL = BUILD_FACT_SQL


def build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event dataset from all export rows into a dataset folder and read it back."""
    from boxflow.plans.store import build_dataset as build_rows
    from boxflow.session import new_work_path

    target = new_work_path(spark, "dataset")
    build_rows(spark, raw_events(spark, folder), rules(spark, folder), target, FIXED_INGESTED_AT)
    return read_fact(spark, target)


BUILD_DATASET_SQL = BUILD_FACT_SQL


def _report_location(spark: SparkSession, folder: str, ports: Ports, start: str | None, end: str | None):
    from boxflow.plans.report import write_branch_report
    from boxflow.session import new_work_path

    fact = published(spark, folder)
    start, end = _span(fact, start, end)
    return write_branch_report(spark, fact, ports, start, end, new_work_path(spark, "report"))


def branch_report(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Write the overview and the per-branch detail (default: of the whole table); return the overview."""
    from boxflow.plans.report import read_overview

    return read_overview(spark, _report_location(spark, folder, ports, start, end).overview)


BRANCH_REPORT_SQL = REPORT_OVERVIEW_SQL


def report_detail(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Write the branch report and return its detail table, read back from the branch folders."""
    from boxflow.plans.report import read_detail

    return read_detail(spark, _report_location(spark, folder, ports, start, end).detail)


REPORT_DETAIL_SQL = f"""
SELECT cabang, {q.month_label('periode')} AS periode, kelompok, aktivitas, transisi_status, kondisi, scope,
  jumlah_event, container_unik, teu
FROM ({REPORT_ACTIVITY_SQL})
"""


def dashboard_refresh(spark: SparkSession, folder: str, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Every dashboard panel for a port set and month range (default: the whole table)."""
    from boxflow.plans.dashboard import dashboard_refresh as refresh

    fact = published(spark, folder)
    if start is None:
        start, end = metrics.window_of(fact)
    return refresh(spark, fact, ports, start, end)


def range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct containers and vessel arrivals for every port and month range, from stored presence summaries."""
    return presence.range_counts(store_once(presence.monthly_presence(published(spark, folder)), "presence"))


RANGE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT activity_month AS month FROM published_events),
r AS (SELECT a.month AS start_month, b.month AS end_month FROM m a JOIN m b ON a.month <= b.month),
e AS (SELECT *, CASE WHEN is_vessel_arrival AND vessel_voyage <> 'UNKNOWN' THEN {'port': port, 'voyage': vessel_voyage} END AS call FROM published_events)
SELECT port, start_month, end_month, count(DISTINCT container_no) AS containers, count(DISTINCT call) AS vessel_arrivals
FROM r JOIN e ON activity_month BETWEEN start_month AND end_month WHERE port <> 'Semua' GROUP BY ALL
UNION ALL
SELECT 'Semua', start_month, end_month, count(DISTINCT container_no), count(DISTINCT call)
FROM r JOIN e ON activity_month BETWEEN start_month AND end_month GROUP BY ALL
"""


def booking_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Containers of every booking that wait, are under way or have arrived."""
    return bookings.booking_progress(published(spark, folder))


BOOKING_PROGRESS_SQL = """
WITH e AS (
  SELECT *, upper(container_no) AS container, activity_group IN ('Muat', 'Bongkar') AS moved,
    activity_group = 'Bongkar' AND NOT is_transshipment AS landed
  FROM published_events WHERE booking_no <> 'UNKNOWN' AND container_no <> 'UNKNOWN'),
l AS (
  SELECT booking_no, container, landed FROM e WHERE moved
  QUALIFY row_number() OVER (PARTITION BY booking_no, container
    ORDER BY activity_date DESC, updated_at DESC, event_id DESC, activity_group DESC, is_transshipment DESC) = 1),
c AS (SELECT DISTINCT booking_no, container FROM e)
SELECT c.booking_no, count(*) AS containers, count(*) - count(landed) AS waiting, count(*) FILTER (NOT landed) AS under_way,
  count(*) FILTER (landed) AS arrived, any_value(first_loading) AS first_loading, any_value(last_arrival) AS last_arrival
FROM c LEFT JOIN l USING (booking_no, container) JOIN (
  SELECT booking_no, min(activity_date) FILTER (activity_group = 'Muat') AS first_loading, max(activity_date) FILTER (landed) AS last_arrival
  FROM e GROUP BY booking_no) t ON t.booking_no = c.booking_no
GROUP BY c.booking_no
"""


def teu_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Loading and discharge TEU expected at every port in the next three months, and in the last three as a check."""
    return forecast.teu_forecast(published(spark, folder))
