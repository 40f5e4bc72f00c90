"""Event identity within each export file.

Rows with a supplied NO_HISTORY keep it as their id. Rows without one get a
synthetic id from container, state and both times (see
:func:`boxflow.functions.identity.synthetic_event_id`); of the rows of one file
sharing a synthetic id exactly one is kept: a row whose previous date is known
and not after the event date first, then the nearest previous date, then the
first line.

The choice is an aggregation (``min`` over an ordered struct) rather than a
window, so a group of many copies is reduced map-side before the shuffle and
never lands whole in one task. It looks at ids, times and line numbers only; the
few winners of ids used more than once then tell which full rows go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxflow.functions.dates import month_key, parse_event_time
from boxflow.functions.identity import key_complete, synthetic_id_of
from boxflow.functions.text import strip_text
from boxflow.schema import NULL_TOKENS, UNKNOWN
from boxflow.sources.tables import store_once

LINEAGE = ("source_file", "source_line")


# Parsed and stripped values every identity rule reads, computed once per row.
PARSED = {
    "_supplied": lambda: strip_text("NO_HISTORY"),
    "_container_key": lambda: strip_text("NO_CONTAINER"),
    "_state_key": lambda: strip_text("CURRSTATE"),
    "_event_time": lambda: parse_event_time("CTGLSTATUS"),
    "_update_time": lambda: parse_event_time("CTSTAMP"),
    "_previous_time": lambda: parse_event_time("PREV_TGLSTATUS"),
}


def identity_columns() -> dict[str, Column]:
    """Columns the identity rules need, from the parsed values of :data:`PARSED`."""
    parts = (F.col("_container_key"), F.col("_state_key"), F.col("_update_time"), F.col("_event_time"))
    return {
        "_missing": F.col("_supplied").isNull() | F.col("_supplied").isin("", *NULL_TOKENS),
        "_supplied": F.col("_supplied"),
        "_synthetic": synthetic_id_of(*parts),
        "_key_valid": key_complete(*parts),
        "_event_time": F.col("_event_time"),
        "_update_time": F.col("_update_time"),
        "_previous_time": F.col("_previous_time"),
    }


def parsed_time_columns() -> dict[str, Column]:
    """The fact's time columns taken from the parsed values (no second parse)."""
    return {
        "activity_date": F.col("_event_time"),
        "updated_at": F.col("_update_time"),
        "previous_date": F.col("_previous_time"),
        "activity_month": month_key(F.col("_event_time")),
    }


def prepare_rows(raw: DataFrame, payload: dict[str, Column] | None = None) -> DataFrame:
    """Lineage, a row number, identity helper columns and any payload columns of each export row.

    Two projections: the first strips and parses the key values once, the
    second derives ids and payload from them. Payload expressions may use the
    raw columns and the parsed ones (see :func:`parsed_time_columns`).
    """
    parsed = raw.select("*", *[make().alias(name) for name, make in PARSED.items()])
    columns = {**identity_columns(), **(payload or {})}
    return parsed.select(*LINEAGE, F.monotonically_increasing_id().alias("_row"), *[expr.alias(name) for name, expr in columns.items()])


def file_violations(prepared: DataFrame) -> DataFrame:
    """Per export file and check, offending rows and the first offending line.

    V2: event date or update time does not parse. V3: an id-less row whose
    synthetic key is incomplete. V4: a supplied id used on more than one row of
    the file (every such row counts). One pass: rows are first reduced to one
    row per (file, id) -- which is where repeated ids show -- carrying the V2
    and V3 counts, then to one row per file; both steps aggregate map-side, so
    a file or an id holding a large share of the rows never lands in one task.
    """
    v2 = F.col("_event_time").isNull() | F.col("_update_time").isNull()
    v3 = F.col("_missing") & ~F.col("_key_valid")
    line = F.col("source_line")
    per_id = prepared.groupBy(
        "source_file", F.col("_missing").alias("_id_missing"),
        F.when(F.col("_missing"), F.col("_synthetic")).otherwise(F.col("_supplied")).alias("_id"),
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(line).alias("_first"),
        F.count_if(v2).alias("_v2n"),
        F.min(F.when(v2, line)).alias("_v2first"),
        F.count_if(v3).alias("_v3n"),
        F.min(F.when(v3, line)).alias("_v3first"),
    )
    repeated = ~F.col("_id_missing") & (F.col("_n") > 1)
    per_file = per_id.groupBy("source_file").agg(
        F.sum("_v2n").alias("V2_n"),
        F.min("_v2first").alias("V2_first"),
        F.sum("_v3n").alias("V3_n"),
        F.min("_v3first").alias("V3_first"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).alias("V4_n"),
        F.min(F.when(repeated, F.col("_first"))).alias("V4_first"),
    )
    checks = per_file.select(
        "source_file",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_id"), F.col(f"{c}_n").alias("violations"), F.col(f"{c}_first").alias("first_line"))
                    for c in ("V2", "V3", "V4")
                ]
            )
        ).alias("c"),
    ).select("source_file", "c.*")
    return checks.where(F.col("violations") > 0)


def rejected_files(prepared: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """The files (``source_file``) that violate any of ``checks``, stored so that their number is known."""
    failing = file_violations(prepared).where(F.col("check_id").isin(*checks))
    return store_once(failing.select("source_file").distinct(), "rejected")


def keep_identified(prepared: DataFrame, rejected: DataFrame, payload: list[str]) -> DataFrame:
    """Rows kept by the identity rules, with ``event_id`` and the payload columns.

    ``rejected`` (one column ``source_file``) lists files left out whole. Both inputs are read
    more than once, so both should be stored. Rows with a supplied id are not shuffled, and those without one
    only if the ids that occur more than once are too many to broadcast.
    """
    accepted = prepared.join(rejected, "source_file", "left_anti")
    supplied_id = F.when(F.col("_supplied") == "-", F.lit(UNKNOWN)).otherwise(F.col("_supplied"))
    supplied = accepted.where(~F.col("_missing")).select(*LINEAGE, supplied_id.alias("event_id"), *payload)
    unidentified = accepted.where("_missing")
    winners = store_once(repeated_id_winners(unidentified), "winners")
    same = F.col("_file").eqNullSafe(F.col("source_file")) & F.col("_id").eqNullSafe(F.col("_synthetic"))
    chosen = unidentified.join(winners, same, "left").where("_winner is null or _winner = _row")
    return supplied.unionByName(chosen.select(*LINEAGE, F.col("_synthetic").alias("event_id"), *payload))


def repeated_id_winners(rows: DataFrame) -> DataFrame:
    """The row number (``_winner``) of the best row of each file (``_file``) and synthetic id (``_id``) that several rows have."""
    previous_ok = F.col("_previous_time").isNotNull() & (F.col("_previous_time") <= F.col("_event_time"))
    distance = F.abs(F.col("_event_time") - F.col("_previous_time"))
    preference = F.struct(F.when(previous_ok, 0).otherwise(1), distance.isNull(), distance, "source_line", F.col("_row").alias("row"))
    best = rows.groupBy(F.col("source_file").alias("_file"), F.col("_synthetic").alias("_id")).agg(F.min(preference).alias("_best"), F.count("*").alias("_n"))
    return best.where("_n > 1").select("_file", "_id", F.col("_best.row").alias("_winner"))


def synthetic_event_id_rows(raw: DataFrame) -> DataFrame:
    """Synthetic id and key validity of every export row lacking a supplied id."""
    prepared = prepare_rows(raw)
    return prepared.where(F.col("_missing")).select(
        *LINEAGE, F.col("_synthetic").alias("event_id"), F.col("_key_valid").alias("valid")
    )


def event_identity(raw: DataFrame, checks: tuple[str, ...] = ("V3", "V4")) -> DataFrame:
    """Kept rows of each file with their event id.

    A file that fails any of ``checks`` (see :func:`file_violations`) is rejected whole: by default one holding
    an id-less row without a complete key (V3) or a repeated supplied id (V4).
    """
    prepared = store_once(prepare_rows(raw), "identity")
    return keep_identified(prepared, rejected_files(prepared, checks), [])
