"""Plan shape: each query reads each table no more often than its design needs.

A DataFrame used twice in one plan is computed twice, so these counts guard
the single-derivation structure of the jobs.
"""

from __future__ import annotations

import re

import pytest

from boxflow import jobs
from boxflow.operators.identity import prepare_rows

# Most Parquet scans of one table allowed per query.
SCAN_LIMITS = {
    "kpi_totals": {"published_events": 1},
    "kpi_comparison": {"published_events": 1},
    "kpi_comparison_all": {"published_events": 1},
    "trend_by_port": {"published_events": 1},
    "dataset_values": {"published_events": 1},
    "vessel_detail": {"published_events": 1},
    "validate_events": {"status_log": 1},
    "build_fact": {"activity_rules": 1},
    "import_check": {"status_log": 1, "source_files": 1},
    "duplicate_event_ids": {"managed_events": 1},
}


def plan_of(frame) -> str:
    """The plan as it ran, adaptive changes included."""
    frame.write.format("noop").mode("overwrite").save()
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(SCAN_LIMITS))
def test_tables_are_read_as_often_as_designed(spark, small_folder, name):
    plan = plan_of(getattr(jobs, name)(spark, small_folder))
    scans = re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", plan)
    for table, limit in SCAN_LIMITS[name].items():
        assert 1 <= scans.count(table) <= limit, f"{name} reads {table} {scans.count(table)} times"


@pytest.mark.parametrize("name", ["build_fact", "event_identity"])
def test_export_rows_are_parsed_once_and_never_gathered_by_file(spark, small_folder, name, monkeypatch):
    """The export is read by one storing pass; what follows reads stored rows and shuffles none by file alone."""
    passes = []
    module = f"boxflow.operators.{'fact' if name == 'build_fact' else 'identity'}.prepare_rows"
    monkeypatch.setattr(module, lambda *args: passes.append(args) or prepare_rows(*args))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # any event rows are "large" then
    try:
        plan = plan_of(getattr(jobs, name)(spark, small_folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(passes) == 1 and "/status_log.parquet" not in plan
    assert not re.search(r"hashpartitioning\(source_file#\d+, \d+\)", plan)


def test_full_rows_are_not_sorted_to_find_the_best_row_of_an_id(spark, small_folder):
    """Winners are found on narrow rows before; full rows then only meet the short list of winners."""
    plan = plan_of(jobs.build_fact(spark, small_folder))
    assert "BroadcastHashJoin" in plan and "Sort" not in plan and "hashpartitioning" not in plan
