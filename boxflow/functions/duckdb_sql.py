"""The column rules of this package written as DuckDB SQL.

Used to state, independently of Spark, what a query must return: each query
module keeps a SQL constant built from these pieces, and the tests run it in
DuckDB over the same tables and compare.
"""

from __future__ import annotations

from boxflow.functions.text import WHITE_SPACE_CHARS
from boxflow.schema import MONTH_NAMES, NULL_TOKENS

_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^[{WHITE_SPACE_CHARS}]+|[{WHITE_SPACE_CHARS}]+$', '', 'g')"


def missing(s: str) -> str:
    return f"({s} IS NULL OR {s} IN ('', '-', {_TOKENS}))"


def missing_key(s: str) -> str:
    return f"({s} IS NULL OR {s} IN ('', {_TOKENS}))"


def clean(c: str, default: str = "UNKNOWN") -> str:
    s = strip(c)
    return f"(CASE WHEN {missing(s)} THEN '{default}' ELSE {s} END)"


def voyage(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN {missing(s)} THEN 'UNKNOWN' ELSE regexp_extract({s}, '^([^{WHITE_SPACE_CHARS}]+)', 1) END)"


def grade(c: str) -> str:
    u = f"upper({strip(c)})"
    return f"(CASE WHEN {u} IN ('A', 'B', 'C') THEN {u} ELSE 'Other' END)"


def parse_time(c: str) -> str:
    y = f"regexp_replace({strip(c)}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})( [0-9:]*)?$', '\\3-\\2-\\1\\4')"
    shape = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9])?)?"
    return f"(CASE WHEN regexp_full_match({y}, '{shape}') AND substr({y}, 1, 4) <> '0000' THEN try_cast({y} AS TIMESTAMP) END)"


def month_key(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


def size_ft(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({clean(c)}, '^([0-9]+)', 1), '') AS SMALLINT)"


def teu(size: str) -> str:
    return f"CAST(CASE WHEN {size} >= 40 THEN 2 WHEN {size} IS NOT NULL THEN 1 ELSE 0 END AS TINYINT)"


def size_group(size: str) -> str:
    return f"(CASE WHEN {size} >= 40 THEN '40' WHEN {size} IS NOT NULL THEN '20' ELSE 'Other' END)"


def missing_id(c: str) -> str:
    return missing_key(strip(c))


def key_valid(container: str, state: str, stamp: str, date: str) -> str:
    return (
        f"(NOT ({missing_key(strip(container))} OR {missing_key(strip(state))} "
        f"OR {parse_time(stamp)} IS NULL OR {parse_time(date)} IS NULL))"
    )


def synthetic_id(container: str, state: str, stamp: str, date: str) -> str:
    key = (
        f"upper({strip(container)}) || chr(31) || upper({strip(state)}) || chr(31) || "
        f"strftime({parse_time(stamp)}, '%Y-%m-%dT%H:%M:%S') || chr(31) || strftime({parse_time(date)}, '%Y-%m-%d')"
    )
    return f"(CASE WHEN {key_valid(container, state, stamp, date)} THEN 'SYN-' || sha256({key}) END)"


def month_label(m: str) -> str:
    names = ", ".join(f"'{n}'" for n in MONTH_NAMES)
    return f"(list_extract([{names}], CAST(substr({m}, 6, 2) AS INTEGER)) || ' ' || substr({m}, 1, 4))"


def month_index(m: str) -> str:
    """Months since year 0 of a yyyy-MM key, for month arithmetic."""
    return f"(CAST(substr({m}, 1, 4) AS INTEGER) * 12 + CAST(substr({m}, 6, 2) AS INTEGER) - 1)"


def month_of_index(i: str) -> str:
    return f"(lpad(CAST(({i}) // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST(({i}) % 12 + 1 AS VARCHAR), 2, '0'))"


# Export rows with every derived column the fact needs, computed once.
PREPARED_ROWS = f"""
SELECT source_file, source_line,
  {missing_id('NO_HISTORY')} AS _missing,
  {strip('NO_HISTORY')} AS _supplied,
  {synthetic_id('NO_CONTAINER', 'CURRSTATE', 'CTSTAMP', 'CTGLSTATUS')} AS _synthetic,
  {key_valid('NO_CONTAINER', 'CURRSTATE', 'CTSTAMP', 'CTGLSTATUS')} AS _key_valid,
  {parse_time('CTGLSTATUS')} AS activity_date,
  {parse_time('CTSTAMP')} AS updated_at,
  {parse_time('PREV_TGLSTATUS')} AS previous_date,
  {month_key(parse_time('CTGLSTATUS'))} AS activity_month,
  {clean('NO_CONTAINER')} AS container_no,
  {clean('BOOKNO')} AS booking_no,
  {clean('CURRPORT')} AS port,
  {clean('CURRCY')} AS cy,
  {voyage('VVOY_')} AS vessel_voyage,
  {clean('PREV_STATE')} AS prev_state,
  {clean('CURRSTATE')} AS curr_state,
  {clean('CARGOALIAS', 'UNKNOWN CARGO')} AS cargo,
  {clean('CONT_TYPE')} AS container_type,
  {size_ft('CONT_TYPE')} AS size_ft,
  {grade('CONTGRADE')} AS grade
FROM status_log
"""

# Offending rows per file and check (V2 dates, V3 incomplete keys, V4 repeated ids), over ``p``.
FILE_VIOLATIONS = """
SELECT source_file, 'V2' AS check_id, count(*) AS violations, min(source_line) AS first_line
  FROM p WHERE activity_date IS NULL OR updated_at IS NULL GROUP BY source_file
UNION ALL
SELECT source_file, 'V3', count(*), min(source_line)
  FROM p WHERE _missing AND NOT _key_valid GROUP BY source_file
UNION ALL
SELECT source_file, 'V4', sum(n), min(first)
  FROM (SELECT source_file, _supplied, count(*) AS n, min(source_line) AS first
          FROM p WHERE NOT _missing GROUP BY source_file, _supplied HAVING count(*) > 1)
  GROUP BY source_file
"""


def kept_rows(rejected: str, payload: str) -> str:
    """Rows kept by the identity rules, over ``p``, leaving out files in ``rejected``."""
    return f"""
SELECT source_file, source_line, CASE WHEN _supplied = '-' THEN 'UNKNOWN' ELSE _supplied END AS event_id{payload}
  FROM p WHERE NOT _missing AND source_file NOT IN (SELECT source_file FROM {rejected})
UNION ALL
SELECT source_file, source_line, _synthetic AS event_id{payload} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY source_file, _synthetic
      ORDER BY CASE WHEN previous_date IS NOT NULL AND previous_date <= activity_date THEN 0 ELSE 1 END,
               abs(epoch_us(activity_date) - epoch_us(previous_date)) NULLS LAST,
               source_line) AS _rn
    FROM p WHERE _missing AND source_file NOT IN (SELECT source_file FROM {rejected}))
  WHERE _rn = 1
"""


FACT_PAYLOAD = (
    ", container_no, booking_no, activity_date, activity_month, updated_at, previous_date, port, cy, "
    "vessel_voyage, prev_state, curr_state, cargo, container_type, size_ft, grade"
)


def fact_rows(ingested_at: str) -> str:
    """The complete fact over ``status_log`` and ``activity_rules`` (files with any violation left out)."""
    return f"""
WITH p AS ({PREPARED_ROWS}),
v AS ({FILE_VIOLATIONS}),
rejected AS (SELECT DISTINCT source_file FROM v),
k AS ({kept_rows('rejected', FACT_PAYLOAD)})
SELECT k.event_id, k.container_no, k.booking_no, k.activity_date, k.activity_month, k.updated_at,
  TIMESTAMP '{ingested_at}' AS ingested_at, k.source_file, k.previous_date, k.port, k.cy, k.vessel_voyage,
  k.prev_state, k.curr_state, k.cargo, k.container_type, k.size_ft, {size_group('k.size_ft')} AS size_group,
  k.grade, CAST(1 AS TINYINT) AS quantity, {teu('k.size_ft')} AS teu,
  coalesce(r.activity_name, 'UNMAPPED') AS activity_name,
  coalesce(r.activity_group, 'Unmapped') AS activity_group,
  coalesce(r.load_condition, 'Unknown') AS load_condition,
  coalesce(r.is_transshipment, false) AS is_transshipment,
  CASE WHEN coalesce(r.is_transshipment, false) THEN 'Transhipment' ELSE 'Regular' END AS movement_scope,
  coalesce(r.activity_name, 'UNMAPPED') IN ('BONGKAR FULL', 'BONGKAR MT', 'BONGKAR FULL TRANSHIPMENT', 'BONGKAR MT TRANSHIPMENT') AS is_vessel_arrival
FROM k LEFT JOIN activity_rules r ON k.prev_state = r.prev_state AND k.curr_state = r.curr_state
"""
