"""Display labels for months and periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxflow.schema import MONTH_NAMES


def month_label(month: Column | str) -> Column:
    """'2026-05' -> 'Mei 2026' (Indonesian short month name and year); null stays null."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    number = F.substring(m, 6, 2).try_cast("int")
    return F.concat(F.try_element_at(names, number), F.lit(" "), F.substring(m, 1, 4))


def period_label(first: str, last: str) -> str:
    """'Mei 2026' for one month, 'Mei 2026 - Jun 2026' for a range; keys are yyyy-MM."""
    ends = dict.fromkeys((first, last))
    return " - ".join(f"{MONTH_NAMES[int(key[5:]) - 1]} {key[:4]}" for key in ends)
