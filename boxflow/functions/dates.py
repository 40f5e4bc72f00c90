"""Day-first date and time parsing of export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxflow.functions.text import strip_text

# Accepted shapes, after stripping: d/M/yyyy or yyyy-M-d, optionally followed by
# one space and H:m or H:m:s (one or two digits each).
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9:]*)?$"
_TIME = r"( ([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9])?)?$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME


def parse_event_time(c: Column | str) -> Column:
    """Parse export date text to a zone-less timestamp; anything else gives null.

    Day-first text is rewritten to year-first, the shape is checked strictly, and
    the calendar check (31/02, 00/00/0000, hour 24, ...) is left to ``try_cast``.
    """
    text = strip_text(c)
    year_first = F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1$4")
    valid_shape = year_first.rlike(_ISO_SHAPE) & (F.substring(year_first, 1, 4) != "0000")
    return F.when(valid_shape, year_first.try_cast("timestamp_ntz"))


def month_key(ts: Column | str) -> Column:
    """Month key yyyy-MM of a zone-less timestamp; null stays null."""
    return time_text(F.col(ts) if isinstance(ts, str) else ts, "month")


def time_text(ts: Column, unit: str) -> Column:
    """ISO text of a zone-less timestamp down to the ``month``, ``day`` or ``second``.

    The value is cast, not formatted: formatting goes through the session's time zone, in
    which an hour of a clock-change day may not exist.
    """
    text = F.substring(ts.cast("timestamp_ntz").cast("string"), 1, {"month": 7, "day": 10, "second": 19}[unit])
    return F.translate(text, " ", "T")
