"""Streaming import of delivered export files, with running KPI totals and container positions.

Deliveries arrive as JSON records (``file_name``, ``received_at``,
``byte_size``, ``sender``), one small file each, in a landing folder; Structured Streaming picks them up. Each
micro-batch reads its new files once, all together, for what the import check says about their rows, and then
handles its deliveries in arrival order (received_at, then name):

* a file name seen before is skipped;
* the verdict follows from the file's own rows and the store as it stands now,
  so a later file of a stored month is rejected as 'month_stored';
* an accepted file's month is written and made live in one step, and then what the
  running tables say about that new month is added to them;
* a rejected file is recorded in the quarantine folder with its verdict.

Progress lives in the stream checkpoint plus a ledger of handled names, written
last. The store notes which delivery brought a month in, so after a stop a
delivery that was applied but not yet recorded is completed, not applied twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Container
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxflow import fs
from boxflow.operators.fact import build_fact, ingestion_time
from boxflow.operators.matrix import kpi_matrix
from boxflow.operators.status import container_status, latest_events
from boxflow.operators.validate import import_check
from boxflow.schema import MONTH_COLUMN
from boxflow.sources.fact import scan_fact
from boxflow.sources.versions import live_record, make_live, read_months, write_months

DELIVERY_SCHEMA = "file_name string, received_at timestamp_ntz, byte_size bigint, sender string"


@dataclass(frozen=True)
class IngestTargets:
    """Where the stream keeps its results and progress (all on shared storage)."""

    store: str
    kpi: str
    latest: str
    quarantine: str
    ledger: str
    checkpoint: str

    def running(self) -> dict[str, Callable[[DataFrame], DataFrame]]:
        """The tables kept up to date, each with what it holds about the events of one month."""
        return {self.kpi: kpi_matrix, self.latest: latest_by_month}


def latest_by_month(events: DataFrame) -> DataFrame:
    """The latest event of each container in each month; few rows beside the events themselves."""
    return latest_events(events, MONTH_COLUMN)


def current_status(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Where every container is by all events taken in so far, whatever order they came in."""
    return container_status(spark.read.parquet(targets.latest))


def _key(name: str) -> str:
    return hashlib.sha256(name.encode("utf-8")).hexdigest()[:32]


def _ledger_entry(targets: IngestTargets, name: str) -> str:
    return f"{targets.ledger}/{_key(name)}.json"


def _stage_and_move(spark: SparkSession, frame: DataFrame, target: str, month: str, label: str) -> None:
    staging = f"{target.rstrip('/')}/_{label}-{hashlib.sha256(month.encode()).hexdigest()[:8]}-{dt.datetime.now():%H%M%S%f}"
    try:
        frame.hint("rebalance", MONTH_COLUMN).write.mode("errorifexists").partitionBy(MONTH_COLUMN).parquet(staging)
        folder = f"{MONTH_COLUMN}={month}"
        fs.rename(spark, f"{staging}/{folder}", f"{target}/{folder}")
    finally:
        fs.delete_created(spark, staging)


def seed_running(spark: SparkSession, targets: IngestTargets) -> None:
    """Create the running tables that do not exist yet from the store's current content."""
    for path, summary in targets.running().items():
        if not fs.exists(spark, path):
            staging = f"{path}.seed-{dt.datetime.now():%Y%m%d%H%M%S%f}"
            rows = summary(scan_fact(spark, targets.store)).hint("rebalance", MONTH_COLUMN)
            rows.write.mode("errorifexists").partitionBy(MONTH_COLUMN).parquet(staging)
            fs.rename(spark, staging, path)


def judge_files(
    spark: SparkSession, deliveries: list[dict], rows_for: Callable[[str], DataFrame], rows_together: Callable[[list[str]], DataFrame] | None = None
) -> dict[str, Row]:
    """What the import check says about each delivered file by its own rows, as if the store were empty.

    ``rows_together`` reads several files in one scan; without it each has a scan of its own, which is slow for many.
    """
    names = sorted({d["file_name"] for d in deliveries})
    if not names:
        return {}
    rows = rows_together(names) if rows_together else reduce(DataFrame.unionAll, map(rows_for, names))
    nothing = spark.sql("SELECT '' AS event_id, '' AS activity_month WHERE false")
    judged = import_check(rows, spark.createDataFrame(deliveries, DELIVERY_SCHEMA), nothing)
    return {r["source_file"]: r for r in judged.collect()}  # one small row per file


def verdict_now(judged: Row, months: Container[str]) -> str:
    """The import check's verdict on a file when ``months`` are stored; stored ids are left to be compared."""
    if judged["verdict"] in ("unsupported", "empty", "invalid_rows", "several_months"):
        return judged["verdict"]
    if judged["month"] in months:
        return "month_stored"
    # Another file of the month that came in with this one doesn't count: the first to be handled gets it.
    return "ok" if judged["verdict"] == "month_repeated" else judged["verdict"]


def handle_delivery(
    spark: SparkSession,
    delivery: dict,
    judged: dict[str, Row],
    rows_for: Callable[[str], DataFrame],
    rules: DataFrame,
    targets: IngestTargets,
    ingested_at: dt.datetime,
) -> str:
    """Apply or refuse one delivery, given what :func:`judge_files` found; return what happened to it."""
    name = delivery["file_name"]
    ledger_entry = _ledger_entry(targets, name)
    if fs.exists(spark, ledger_entry):
        return "skipped"
    number, record = live_record(spark, targets.store)
    months = record["months"]
    # A month that this very delivery brought in before a stop only needs what should have followed.
    month = next((m for m, entry in months.items() if entry.get("delivery") == _key(name)), None)
    verdict = "ok"
    if month is None:
        verdict, month = verdict_now(judged[name], months), judged[name]["month"]
        # Stored ids are read only for a file that is good otherwise.
        if verdict == "ok":
            added = write_months(build_fact(rows_for(name), rules, ingested_at), targets.store, delivery=_key(name))
            new_ids = read_months(spark, targets.store, added).select("event_id")
            if scan_fact(spark, targets.store).join(new_ids, "event_id", "left_semi").isEmpty():
                make_live(spark, targets.store, number, months | added)
            else:
                verdict = "id_stored"
    if verdict != "ok":
        refused = {**delivery, "received_at": str(delivery["received_at"]), "verdict": verdict}
        fs.write_text(spark, f"{targets.quarantine}/{_key(name)}.json", json.dumps(refused))
    else:
        added_events = scan_fact(spark, targets.store).where(F.col(MONTH_COLUMN) == month)
        for path, summary in targets.running().items():
            if not fs.exists(spark, f"{path}/{MONTH_COLUMN}={month}"):
                _stage_and_move(spark, summary(added_events), path, month, "new")
    # Last, since a delivery in the ledger is never looked at again.
    fs.write_text(spark, ledger_entry, json.dumps({"file_name": name, "verdict": verdict}))
    return verdict


def start_ingest(
    spark: SparkSession,
    landing: str,
    rows_for: Callable[[str], DataFrame],
    rules: DataFrame,
    targets: IngestTargets,
    ingested_at: dt.datetime | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 256,
    rows_together: Callable[[list[str]], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the ingestion stream over delivery records landing in ``landing``."""
    seed_running(spark, targets)
    stamp = ingestion_time(ingested_at)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        deliveries = sorted(
            (r.asDict() for r in batch.collect()), key=lambda d: (d["received_at"], d["file_name"])
        )
        new = [d for d in deliveries if not fs.exists(spark, _ledger_entry(targets, d["file_name"]))]
        judged = judge_files(spark, new, rows_for, rows_together)
        for delivery in deliveries:
            handle_delivery(spark, delivery, judged, rows_for, rules, targets, stamp)

    stream = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .json(landing)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", targets.checkpoint)
    )
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")
    return stream.start()


def run_ingest(spark: SparkSession, landing: str, rows_for: Callable[[str], DataFrame], rules: DataFrame,
               targets: IngestTargets, ingested_at: dt.datetime | None = None,
               rows_together: Callable[[list[str]], DataFrame] | None = None) -> None:
    """Process every delivery available now, then stop."""
    query = start_ingest(spark, landing, rows_for, rules, targets, ingested_at, available_now=True, rows_together=rows_together)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
