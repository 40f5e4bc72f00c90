"""Container size derived from the size-type code (e.g. 20DC, 40HC, 45G1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxflow.functions.text import clean_text


def size_ft(container_type: Column | str) -> Column:
    """Length in feet: the leading digits of the cleaned code, as smallint.

    Null when the code starts with no digit or the number exceeds smallint.
    """
    digits = F.regexp_extract(clean_text(container_type), r"^([0-9]+)", 1)
    return digits.try_cast("smallint")


def teu_weight(size: Column) -> Column:
    """Twenty-foot equivalents: 2 from 40 ft up, 1 for any other known size, 0 without size."""
    return F.when(size >= 40, 2).when(size.isNotNull(), 1).otherwise(0).cast("tinyint")


def size_group(size: Column) -> Column:
    """Size bucket '40', '20' (any other known size) or 'Other'."""
    return F.when(size >= 40, "40").when(size.isNotNull(), "20").otherwise("Other")
