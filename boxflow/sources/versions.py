"""Which month folders of a store are live, so that a change shows as a whole or not at all.

A store keeps every written month in a folder of its own, which is never changed again:

    _versions/activity_month=2026-05/version=<id>/part-....parquet
    _live/00000007.json        {"months": {"2026-05": {"version": "<id>", ...}, ...}}

Readers follow the record of the highest number. A change first writes its month folders, which
nobody sees, and then adds the next record with one rename; stopping anywhere leaves the store as
it was or as it should be. A folder of plain month folders (``activity_month=2026-05/``) without records
is a store too, and its months stay where they are when the first record is added.

Replaced and deleted months are kept; a retention job of the operator's choosing may remove
version folders that no record names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxflow import fs
from boxflow.schema import FACT_COLUMNS, FACT_SCHEMA, MONTH_COLUMN

LIVE, VERSIONS, VERSION = "_live", "_versions", "version"

# Months by key; each with the id of its version (none for a plain month folder) and notes.
Months = dict[str, dict[str, Any]]


class ConcurrentChange(RuntimeError):
    """Another job changed the store since this one read it."""


def record_path(store: str, number: int) -> str:
    return f"{store}/{LIVE}/{number:08d}.json"


def newest_record(spark: SparkSession, store: str) -> tuple[int, dict]:
    """The record of the highest number, whether it counts yet or not; number 0 lists the plain month folders of a store without any."""
    return next(_records(spark, store))


def live_record(spark: SparkSession, store: str) -> tuple[int, dict]:
    """The highest number of any record, and the content of the newest that counts.

    A record with an ``once`` note counts from the moment the file named there exists. Records of several
    stores that name the same file so take effect together.
    """
    number = None
    for at, record in _records(spark, store):
        number = at if number is None else number
        if "once" not in record or fs.exists(spark, record["once"]):
            return number, record


def _records(spark: SparkSession, store: str) -> Iterator[tuple[int, dict]]:
    """All records of a store, newest first, and its plain month folders as number 0."""
    names = [n.removesuffix(".json") for n in fs.list_files(spark, f"{store}/{LIVE}")]
    for number in sorted((int(n) for n in names if n.isdigit()), reverse=True):
        yield number, json.loads(fs.read_text(spark, record_path(store, number)))
    prefix = f"{MONTH_COLUMN}="
    yield 0, {"months": {n.removeprefix(prefix): {} for n in fs.list_subfolders(spark, store) if n.startswith(prefix)}}


def make_live(spark: SparkSession, store: str, after: int, months: Months, **notes: Any) -> None:
    """Let ``months`` be all that readers see, provided record ``after`` is still the newest."""
    written = f"{store}/{LIVE}/.{uuid.uuid4().hex}"
    fs.write_text(spark, written, json.dumps({"months": months, **notes}))
    try:
        fs.rename(spark, written, record_path(store, after + 1))
    except FileExistsError as error:
        raise ConcurrentChange(f"{store} was changed by another job") from error


def month_path(store: str, month: str, entry: dict) -> str:
    folder = f"{MONTH_COLUMN}={month}"
    return f"{store}/{VERSIONS}/{folder}/{VERSION}={entry['version']}" if "version" in entry else f"{store}/{folder}"


def read_months(spark: SparkSession, store: str, months: Months, schema: StructType | str = FACT_SCHEMA) -> DataFrame:
    """The rows (events, unless ``schema`` says otherwise) of some months of a store, live or only written; no months give no rows."""
    empty = spark.createDataFrame([], schema)
    found = empty if not months else None
    for base, versioned in ((store, False), (f"{store}/{VERSIONS}", True)):
        paths = [month_path(store, m, e) for m, e in months.items() if ("version" in e) == versioned]
        if paths:
            rows = spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*empty.columns)
            found = rows if found is None else found.unionAll(rows)
    return found


def write_months(fact: DataFrame, store: str, rebalance: bool = True, columns: Iterable[str] = FACT_COLUMNS, **notes: Any) -> Months:
    """Write events, or monthly rows of other ``columns``, as new versions of their months, which stay unseen until made live.

    Rows are rebalanced by month first, unless they come from month folders already.
    """
    version = uuid.uuid4().hex
    rows = fact.select(*columns, F.lit(version).alias(VERSION))
    rows = rows.hint("rebalance", MONTH_COLUMN) if rebalance else rows
    root = f"{store}/{VERSIONS}"
    rows.write.mode("append").partitionBy(MONTH_COLUMN, VERSION).option("compression", "zstd").parquet(root)
    spark, prefix = fact.sparkSession, f"{MONTH_COLUMN}="
    folders = [n for n in fs.list_subfolders(spark, root) if n.startswith(prefix)]
    return {n.removeprefix(prefix): {"version": version, **notes} for n in folders if fs.exists(spark, f"{root}/{n}/{VERSION}={version}")}
