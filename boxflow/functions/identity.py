"""Event identity: supplied history ids and the synthetic id of id-less rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxflow.functions.dates import parse_event_time, time_text
from boxflow.functions.text import strip_text
from boxflow.schema import NULL_TOKENS

# Separator between the parts of the synthetic key (unit separator, U+001F).
KEY_SEPARATOR = "\u001f"


def is_missing_id(history: Column | str) -> Column:
    """NO_HISTORY counts as missing when null, blank or a null token; '-' is an id."""
    stripped = strip_text(history)
    return stripped.isNull() | stripped.isin("", *NULL_TOKENS)


def _key_part_missing(stripped: Column) -> Column:
    return stripped.isNull() | stripped.isin("", *NULL_TOKENS)


def key_complete(container: Column, state: Column, stamp: Column, date: Column) -> Column:
    """Whether stripped container and state and parsed update time and event date make a full key."""
    return ~(_key_part_missing(container) | _key_part_missing(state) | stamp.isNull() | date.isNull())


def synthetic_id_of(container: Column, state: Column, stamp: Column, date: Column) -> Column:
    """The synthetic id from already stripped container and state and parsed times.

    Jobs that parse the times anyway pass the parsed columns here, so every
    value is parsed once per row.
    """
    key = F.concat_ws(
        KEY_SEPARATOR,
        F.upper(container),
        F.upper(state),
        time_text(stamp, "second"),
        time_text(date, "day"),
    )
    return F.when(key_complete(container, state, stamp, date), F.concat(F.lit("SYN-"), F.sha2(key, 256)))


def synthetic_key_valid(container: Column, state: Column, stamp: Column, date: Column) -> Column:
    """Whether an id-less row has everything its synthetic key is built from."""
    return key_complete(strip_text(container), strip_text(state), parse_event_time(stamp), parse_event_time(date))


def synthetic_event_id(container: Column, state: Column, stamp: Column, date: Column) -> Column:
    """'SYN-' + SHA-256 hex of container, state, update time and event date.

    Container and state are upper-cased for the key only, so case and padding
    variants of one event share an id; previous state and date are not part of
    it. Null when the key is incomplete (see :func:`synthetic_key_valid`).
    """
    return synthetic_id_of(strip_text(container), strip_text(state), parse_event_time(stamp), parse_event_time(date))
