"""Month-partitioned event stores and the jobs that change them.

Every change writes new month folders first and then makes them live in one step (see
:mod:`boxflow.sources.versions`): readers see the store before or after a change, whatever fails and
whenever. Nothing a caller handed in is ever removed or moved. Writes go through Spark's commit
protocol, so a lost executor only re-runs its tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from boxflow import fs
from boxflow.functions.labels import period_label
from boxflow.operators.classify import reclassify
from boxflow.operators.clean import file_months
from boxflow.operators.fact import build_fact, ingestion_time
from boxflow.operators.merge import latest_by_id, newer_than_stored
from boxflow.operators.repair import split_repairable
from boxflow.operators.validate import CheckFailed, DuplicateMonthError, import_check, raise_if_any, unusable_id
from boxflow.schema import FACT_COLUMNS, FACT_SCHEMA, MONTH_COLUMN, RAW_COLUMNS, RAW_SCHEMA, UNKNOWN
from boxflow.sources.fact import dataset_version, scan_fact
from boxflow.sources.raw import export_files, export_headers, scan_raw_csv
from boxflow.sources.tables import store_once
from boxflow.sources.versions import LIVE, Months, live_record, make_live, newest_record, read_months, write_months


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists", rebalance: bool = True) -> int:
    """Write fact rows as a plain month-partitioned zstd Parquet dataset; return the rows that landed.

    Rows are rebalanced by month before writing (an adaptive repartition that
    splits large months across tasks and packs small ones), so each task
    writes few files and no month is funnelled through one task. Without ``rebalance``
    they are written from where they are, which spares the shuffle but may give more files.
    """
    rows = fact.select(*FACT_COLUMNS)
    rows = rows.hint("rebalance", MONTH_COLUMN) if rebalance else rows
    rows.write.mode(mode).partitionBy(MONTH_COLUMN).option("compression", "zstd").parquet(path)
    return scan_fact(fact.sparkSession, path).count()


def replace_dataset(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Let the dataset at ``path`` consist of ``rows``, in one step; return how many there are."""
    path = path.rstrip("/")
    number, _ = live_record(spark, path)
    months = write_months(rows, path)
    written = read_months(spark, path, months).count()
    make_live(spark, path, number, months)
    return written


@dataclass(frozen=True)
class BuildSummary:
    rows: int
    first_date: dt.datetime | None
    last_date: dt.datetime | None
    stored_bytes: int


def build_dataset(
    spark: SparkSession, raw: DataFrame, rules: DataFrame, output: str, ingested_at: dt.datetime | None = None
) -> BuildSummary:
    """Build the event dataset from export rows and replace ``output`` with it.

    Files failing the row checks contribute nothing; unlike imports, the build
    does not check month uniqueness or store-wide ids.
    """
    fact = build_fact(raw, rules, ingestion_time(ingested_at))
    written = replace_dataset(spark, fact, output)
    bounds = scan_fact(spark, output).agg(F.min("activity_date"), F.max("activity_date")).first()
    stored = dataset_version(spark, output).agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]
    return BuildSummary(written, bounds[0], bounds[1], int(stored))


def stored_months(spark: SparkSession, store: str) -> list[str]:
    """Months present in a store, from its record (no data is read)."""
    return sorted(live_record(spark, store.rstrip("/"))[1]["months"])


def _check_batch_ids(batch: DataFrame, store: DataFrame) -> None:
    bad = batch.where(F.col("event_id").isNull() | (F.trim("event_id") == "") | (F.col("event_id") == UNKNOWN))
    raise_if_any(bad.select("source_file", "event_id"), "event ids missing or UNKNOWN")
    repeated = batch.groupBy("event_id").count().where(F.col("count") > 1)
    raise_if_any(repeated, "event ids repeated in the batch")
    clash = batch.select("event_id").join(store.select("event_id").distinct(), "event_id", "left_semi")
    raise_if_any(clash, "event ids already stored")


@dataclass(frozen=True)
class ImportSummary:
    month: str
    month_label: str
    events: int
    containers: int
    filename: str


class MonthStore:
    """The editable store (``managed``) and the copy dashboards read (``published``)."""

    def __init__(self, spark: SparkSession, managed: str, published: str | None = None):
        self.spark = spark
        self.managed = managed.rstrip("/")
        self.published = published.rstrip("/") if published else None

    # -- reading ---------------------------------------------------------------
    def events(self) -> DataFrame:
        return scan_fact(self.spark, self.managed)

    def published_events(self) -> DataFrame:
        if self.published is None:
            raise ValueError("this store has no published location")
        return scan_fact(self.spark, self.published)

    def months(self) -> list[str]:
        return stored_months(self.spark, self.managed)

    # -- single file ---------------------------------------------------------------
    def verdicts(self, raw: DataFrame, deliveries: DataFrame, store: DataFrame | None = None) -> DataFrame:
        return import_check(raw, deliveries, self.events() if store is None else store)

    def _verdict_of(self, raw: DataFrame, deliveries: DataFrame, file_name: str, store: DataFrame) -> tuple[str, str | None]:
        row = self.verdicts(raw, deliveries, store).where(F.col("source_file") == file_name).first()
        if row is None:
            raise CheckFailed(f"{file_name}: not delivered")
        return row["verdict"], row["month"]

    def _write_file(self, raw: DataFrame, rules: DataFrame, file_name: str, stamp: dt.datetime, others: DataFrame) -> tuple[Months, DataFrame]:
        """Write the month of one file, unseen, and check its ids against ``others``."""
        months = write_months(build_fact(raw.where(F.col("source_file") == file_name), rules, stamp), self.managed)
        written = read_months(self.spark, self.managed, months)
        _check_batch_ids(written, others)
        return months, written

    def import_month(
        self, raw: DataFrame, deliveries: DataFrame, rules: DataFrame, file_name: str, ingested_at: dt.datetime | None = None
    ) -> ImportSummary:
        """Append the month of one export file after every check passes; does not publish."""
        number, record = live_record(self.spark, self.managed)
        verdict, month = self._verdict_of(raw, deliveries, file_name, self.events())
        if verdict != "ok":
            error = DuplicateMonthError if verdict in ("month_stored", "month_repeated") else CheckFailed
            raise error(f"{file_name}: {verdict}")
        months, written = self._write_file(raw, rules, file_name, ingestion_time(ingested_at), self.events())
        make_live(self.spark, self.managed, number, record["months"] | months)
        return self._summary(month, written, file_name)

    def _summary(self, month: str, written: DataFrame, file_name: str) -> ImportSummary:
        events, containers = written.agg(F.count("*"), F.countDistinct("container_no")).first()
        return ImportSummary(month, period_label(month, month), events, containers, file_name)

    def delete_month(self, month: str) -> int:
        """Remove one month; return how many events it held. An absent month is an error."""
        number, record = live_record(self.spark, self.managed)
        months = record["months"]
        if month not in months:
            raise ValueError(f"month {month} is not stored")
        events = read_months(self.spark, self.managed, {month: months.pop(month)}).count()
        make_live(self.spark, self.managed, number, months)
        return events

    def reload_month(
        self, raw: DataFrame, deliveries: DataFrame, rules: DataFrame, file_name: str, ingested_at: dt.datetime | None = None
    ) -> ImportSummary:
        """Replace a stored month by a new export file of the same month; does not publish.

        The file is checked against the store without that month.
        """
        number, record = live_record(self.spark, self.managed)
        held = file_months(raw.where(F.col("source_file") == file_name)).where(F.col(MONTH_COLUMN).isNotNull())
        found = [r[MONTH_COLUMN] for r in held.select(MONTH_COLUMN).distinct().collect()]
        month = found[0] if len(found) == 1 else None
        if month not in record["months"]:
            raise ValueError(f"{file_name}: does not hold exactly one stored month")
        others = self.events().where(F.col(MONTH_COLUMN) != month)
        verdict, _ = self._verdict_of(raw, deliveries, file_name, others)
        if verdict != "ok":
            raise CheckFailed(f"{file_name}: {verdict}")
        months, written = self._write_file(raw, rules, file_name, ingestion_time(ingested_at), others)
        make_live(self.spark, self.managed, number, record["months"] | months)
        return self._summary(month, written, file_name)

    # -- whole store -------------------------------------------------------------
    def _copies(self, months: Months) -> Months:
        """Months as the published copy is to have them: those it lacks are written there, unseen.

        Rows keep the layout of the folders they come from, so nothing is shuffled.
        """
        held = live_record(self.spark, self.published)[1]["months"]
        same = {m: held[m] for m, e in months.items() if m in held and "version" in e and held[m].get("copy_of") == e["version"]}
        lacking = {m: e for m, e in months.items() if m not in same}
        if not lacking:
            return same
        copied = write_months(read_months(self.spark, self.managed, lacking), self.published, rebalance=False)
        return same | {m: e | {"copy_of": lacking[m].get("version")} for m, e in copied.items()}

    def reclassify(self, rules: DataFrame) -> None:
        """Give all stored events the activities of changed transition rules, as one change; does not publish.

        Rows keep their months, so they are rewritten without a shuffle, and what is noted
        about a month stays with it.
        """
        number, record = live_record(self.spark, self.managed)
        months = record["months"]
        written = write_months(reclassify(self.events(), rules), self.managed, rebalance=False)
        make_live(self.spark, self.managed, number, {m: months[m] | entry for m, entry in written.items()})

    def repair(self, quarantine: str) -> dict[str, int]:
        """Take out the events that make imports fail, as one change; return how many left for which reason.

        They are written to ``quarantine``, a new folder, with their reason before the store changes. A
        store that needs no repair stays as it is. Does not publish.
        """
        number, record = live_record(self.spark, self.managed)
        kept, leaving = split_repairable(self.events())
        leaving.write.parquet(quarantine)
        counts = {r["reason"]: r["count"] for r in self.spark.read.parquet(quarantine).groupBy("reason").count().collect()}
        if counts:
            written = write_months(kept, self.managed)
            make_live(self.spark, self.managed, number, {m: record["months"][m] | entry for m, entry in written.items()})
        return counts

    def merge(self, incoming: DataFrame, quarantine: str) -> dict[str, int]:
        """Merge late, corrected and repeated events by id, as one change; does not publish.

        Of several incoming events of one id the latest update counts. It replaces every stored event of that id, in
        whatever month, unless one of them was updated at the same time or later. So merging again changes
        nothing, and the order of deliveries doesn't matter. Incoming events without a usable id are written to
        ``quarantine``, a new folder. Only months that lose or gain events are written anew.
        """
        number, record = live_record(self.spark, self.managed)
        months = record["months"]
        incoming = store_once(incoming.select(*FACT_COLUMNS), "incoming")
        incoming.where(unusable_id("event_id")).write.parquet(quarantine)
        stored = self.events()
        merged = store_once(newer_than_stored(latest_by_id(incoming.where(~unusable_id("event_id"))), stored), "merged")
        ids = merged.select("event_id")
        replaced = stored.join(ids, "event_id", "left_semi").groupBy(MONTH_COLUMN).count()
        losing = {r[MONTH_COLUMN]: r["count"] for r in replaced.collect()}  # one row per month
        gaining = {r[MONTH_COLUMN]: r["count"] for r in merged.groupBy(MONTH_COLUMN).count().collect()}
        if touched := losing.keys() | gaining.keys():
            staying = read_months(self.spark, self.managed, {m: e for m, e in months.items() if m in touched}).join(ids, "event_id", "left_anti")
            written = write_months(staying.select(*FACT_COLUMNS).unionByName(merged), self.managed)
            make_live(self.spark, self.managed, number, {m: e for m, e in months.items() if m not in touched} | written)
        return {"merged": sum(gaining.values()), "replaced": sum(losing.values()), "months": len(touched)}

    def publish(self) -> dict:
        """Replace the published copy by the editable store; an empty store is an error."""
        if self.published is None:
            raise ValueError("this store has no published location")
        months = live_record(self.spark, self.managed)[1]["months"]
        if not months:
            raise ValueError("the editable store is empty; nothing to publish")
        number, _ = live_record(self.spark, self.published)
        copies = self._copies(months)
        make_live(self.spark, self.published, number, copies)
        return {"events": self.published_events().count(), "months": len(copies), "time": dt.datetime.now()}

    def restore_managed(self) -> bool:
        """Create a missing editable store as a copy of the published one; True when created.

        A store whose last month was deleted exists and stays empty.
        """
        number, record = live_record(self.spark, self.managed)
        if number or record["months"]:
            return False
        replace_dataset(self.spark, self.published_events(), self.managed)
        return True

    # -- folders of exports ---
    def import_folder(self, root: str, rules: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
        """Import every good export in a folder tree as one change, then publish; list all files with their verdict.

        Returns one row per file: ``folder`` below ``root``, ``source_file``, ``rows``, ``month``, ``verdict`` (see
        :func:`import_check`, or ``missing_columns``) and the ``events`` stored from it. Two files of one name are an error,
        since stored events name their file only. Without any good file the stores stay as they are.
        """
        files = export_files(self.spark, root)
        headers = export_headers(self.spark, [f["path"] for f in files if f["file_name"].lower().endswith(".csv") and f["byte_size"]])
        complete = [path for path, header in headers.items() if set(RAW_COLUMNS) <= set(header)]
        lines = scan_raw_csv(self.spark, complete) if complete else self.spark.createDataFrame([], RAW_SCHEMA)
        raw = store_once(lines, "exports")
        deliveries = self.spark.createDataFrame([(f["file_name"],) for f in files], "file_name string")
        judged = {r["source_file"]: r for r in self.verdicts(raw, deliveries).collect()}
        events = {}
        if good := sorted(name for name, r in judged.items() if r["verdict"] == "ok"):
            self.import_months(raw, deliveries, rules, good, ingested_at=ingested_at, judged=judged)
            stored = self.events().where(F.col(MONTH_COLUMN).isin([judged[name]["month"] for name in good]) & F.col("source_file").isin(good))
            events = {r["source_file"]: r["count"] for r in stored.groupBy("source_file").count().collect()}
        lacking = headers.keys() - set(complete)
        rows = [
            (f["folder"], name, judged[name]["rows"], judged[name]["month"], "missing_columns" if f["path"] in lacking else judged[name]["verdict"], events.get(name, 0))
            for f in files
            for name in [f["file_name"]]
        ]
        return self.spark.createDataFrame(rows, "folder string, source_file string, rows bigint, month string, verdict string, events bigint")

    # -- bulk import ---------------------------------------------------------------
    def import_months(
        self,
        raw: DataFrame,
        deliveries: DataFrame,
        rules: DataFrame,
        files: list[str] | None = None,
        mode: str = "append",
        ingested_at: dt.datetime | None = None,
        judged: dict[str, Row] | None = None,
    ) -> dict:
        """Import many export files, all or nothing, then publish.

        Without ``files`` those that pass every check go in. When there are none, say because several files hold each
        month, events are only published; it is an error where that would leave the store empty. The months for both stores are written first; then both stores change in the same step. A run that
        stopped is completed by starting it again with the same arguments. ``judged`` may hold the rows of
        :meth:`verdicts` by file, where they are known already.
        """
        if mode not in ("append", "replace"):
            raise ValueError("mode must be 'append' or 'replace'")
        asked = {"files": sorted(files) if files is not None else None, "mode": mode}
        if (begun := newest_record(self.spark, self.managed)[1].get("import")) and begun["asked"] == asked:
            self._announce(begun)
            return self._finish(begun, mode)
        number, record = live_record(self.spark, self.managed)
        store = self.events() if mode == "append" else self.spark.createDataFrame([], FACT_SCHEMA)
        # One small row per delivered file: judged once, then used for every decision.
        judged = judged or {r["source_file"]: r for r in self.verdicts(raw, deliveries, store).collect()}
        if files is None:
            files = sorted(name for name, r in judged.items() if r["verdict"] == "ok")
        if not files and (mode == "replace" or not record["months"]):
            raise CheckFailed("no export file to import")
        missing = sorted(set(files) - set(judged))
        if missing:
            raise CheckFailed(f"files not delivered: {', '.join(missing)}")
        failing = [f"{name}: {judged[name]['verdict']}" for name in files if judged[name]["verdict"] != "ok"]
        if failing:
            error = DuplicateMonthError if any(judged[n]["verdict"] in ("month_stored", "month_repeated") for n in files) else CheckFailed
            raise error(f"files that may not be imported: {'; '.join(failing)}")
        rows = build_fact(raw.where(F.col("source_file").isin(files)), rules, ingestion_time(ingested_at))
        added = write_months(rows, self.managed)
        written = read_months(self.spark, self.managed, added)
        _check_batch_ids(written, store)
        events = written.count()
        months = added if mode == "replace" else record["months"] | added
        plan = {
            "asked": asked,
            "after": number,
            "months": months,
            "copies": self._copies(months) if self.published else None,
            "follows": live_record(self.spark, self.published)[0] if self.published else None,
            "once": f"{self.managed}/{LIVE}/done-{uuid.uuid4().hex}",
            "added_months": sorted(added),
            "added": events,
            "removed": sum(judged[name]["rows"] for name in files) - events,
        }
        self._announce(plan)
        return self._finish(plan, mode)

    def _announce(self, plan: dict) -> None:
        """Note the written months in both stores, unseen, so that a restart goes on from them instead of building them again.

        Each store gets a record that counts once a certain file exists; one that an earlier run added stays.
        """
        spark, once = self.spark, plan["once"]
        if self.published and not fs.exists(spark, once):
            notes = {self.managed: {"once": once, "import": plan}, self.published: {"once": once}}
            for store, after, months in ((self.managed, plan["after"], plan["months"]), (self.published, plan["follows"], plan["copies"])):
                if newest_record(spark, store)[1].get("once") != once:
                    make_live(spark, store, after, months, **notes[store])

    def _finish(self, plan: dict, mode: str) -> dict:
        """Make the announced months live in both stores at once, by writing the file that their records wait for."""
        spark, once = self.spark, plan["once"]
        if self.published and not fs.exists(spark, once):
            fs.write_text(spark, once, "")
        make_live(spark, self.managed, newest_record(spark, self.managed)[0] if self.published else plan["after"], plan["months"])
        return {
            "added_events": plan["added"],
            "rows_removed": plan["removed"],
            "total_events": self.events().count(),
            "months": plan["added_months"],
            "mode": mode,
            "managed_output": self.managed,
            "dashboard_output": self.published,
            "published_events": self.published_events().count() if self.published else None,
        }
