"""Every table job that has an expected-result SQL statement returns the same rows as DuckDB running it.

The statements live next to the jobs (``boxflow.jobs.<NAME>_SQL``); they are
written independently of the DataFrame code, over the same tables, and compared
as multisets of rows.
"""

from __future__ import annotations

import pytest

from boxflow import jobs
from boxrows import duck_rows, rows_of

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs)
    if name.endswith("_SQL") and callable(getattr(jobs, name[: -len("_SQL")].lower(), None))
)


def test_every_stated_job_is_covered():
    assert len(PAIRS) >= 50
    assert {"kpi_totals", "build_fact", "event_identity", "import_check", "vessel_detail"} <= set(PAIRS)


@pytest.mark.parametrize("name", PAIRS)
def test_job_equals_sql_on_small_tables(spark, small_folder, name):
    got = rows_of(getattr(jobs, name)(spark, small_folder))
    want = duck_rows(small_folder, getattr(jobs, f"{name.upper()}_SQL"))
    assert got == want, f"{name}: spark-only {list((got - want).elements())[:3]} sql-only {list((want - got).elements())[:3]}"


@pytest.mark.parametrize("name", PAIRS)
def test_job_equals_sql_on_odd_tables(spark, odd_folder, name):
    got = rows_of(getattr(jobs, name)(spark, odd_folder))
    want = duck_rows(odd_folder, getattr(jobs, f"{name.upper()}_SQL"))
    assert got == want, f"{name}: spark-only {list((got - want).elements())[:3]} sql-only {list((want - got).elements())[:3]}"
