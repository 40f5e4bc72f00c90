"""Monthly summaries of every port, stored beside an event store and kept up to date with it.

Each month of a store lies in a version that never changes, so a month whose version is the one summarised before is
not read again. Of the others a digest of all rows tells whether anything changed; only then is the summary renewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow.operators.matrix import kpi_matrix
from boxflow.schema import FACT_COLUMNS, KPI_COLUMNS, MONTH_COLUMN
from boxflow.sources.versions import live_record, make_live, read_months, write_months

SUMMARY_SCHEMA = ", ".join(["port string", f"{MONTH_COLUMN} string", *(f"{c} bigint" for c in KPI_COLUMNS), "containers bigint"])


def summarise_months(events: DataFrame) -> DataFrame:
    """Per port and month the KPIs of :func:`kpi_matrix` and the distinct containers."""
    return kpi_matrix(events, F.count_distinct("container_no").alias("containers"))


def month_digests(events: DataFrame) -> dict[str, str]:
    """A digest of each month's rows that doesn't depend on their order: their number and the sums of two hashes."""
    row = [*FACT_COLUMNS, *(F.col(c).isNull() for c in FACT_COLUMNS)]  # hashes alone skip nulls
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38)")) for seed in (1, 2)]
    found = events.groupBy(MONTH_COLUMN).agg(F.concat_ws(":", F.count("*"), *sums).alias("digest"))
    return {r[0]: r[1] for r in found.collect()}  # one row per month


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per port and month."""
    return read_months(spark, path, live_record(spark, path)[1]["months"], SUMMARY_SCHEMA)


def refresh_summaries(spark: SparkSession, store: str, path: str) -> list[str]:
    """Bring the summaries at ``path`` in line with a store, as one change; return the months that were renewed.

    Summaries of unchanged months stay as they are stored, those of months that the store no longer has disappear.
    """
    source = live_record(spark, store)[1]["months"]
    number, record = live_record(spark, path)
    held = record["months"]
    version = {month: f"{store}/{entry['version']}" if "version" in entry else None for month, entry in source.items()}
    same = {m: held[m] for m in source if m in held and version[m] and held[m]["source"] == version[m]}
    events = read_months(spark, store, {m: e for m, e in source.items() if m not in same})
    digests = month_digests(events) if len(same) < len(source) else {}
    same |= {m: held[m] | {"source": version[m]} for m, digest in digests.items() if m in held and held[m]["digest"] == digest}
    changed = sorted(digests.keys() - same.keys())
    written = {}
    if changed:
        summaries = summarise_months(events.where(F.col(MONTH_COLUMN).isin(changed)))
        written = write_months(summaries, path, columns=summaries.columns)
    months = same | {m: entry | {"source": version[m], "digest": digests[m]} for m, entry in written.items()}
    if months != held:
        make_live(spark, path, number, months)
    return changed
