"""The period and port filter every dashboard metric starts from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.schema import ALL_PORTS_WORD

Ports = str | Iterable[str] | None


def normalise_ports(ports: Ports) -> list[str]:
    """Chosen ports as a list; empty means all ports.

    ``None``, an empty collection and the single word 'Semua' select all ports;
    one string selects that port. Order is kept, repeats removed.
    """
    if ports is None:
        return []
    if isinstance(ports, str):
        ports = [ports]
    chosen = list(dict.fromkeys(p for p in ports if p is not None))
    if chosen == [ALL_PORTS_WORD]:
        return []
    return chosen


def month_range(start: str | None, end: str | None) -> tuple[str | None, str | None]:
    """Inclusive month range; ``end`` defaults to ``start``; start after end is an error."""
    if not start:
        return None, None
    end = end or start
    if start > end:
        raise ValueError(f"start month {start} is after end month {end}")
    return start, end


def filter_events(fact: DataFrame, ports: Ports = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Events of an inclusive month range and a set of ports, rows unchanged.

    Both predicates sit directly on the scan: the month becomes a partition
    filter on a month-partitioned dataset (a pushed filter otherwise) and the
    port list a pushed ``IN`` filter.
    """
    start, end = month_range(start, end)
    chosen = normalise_ports(ports)
    selected = fact
    if start is not None:
        selected = selected.where(F.col("activity_month").between(start, end))
    if chosen:
        selected = selected.where(F.col("port").isin(chosen))
    return selected
