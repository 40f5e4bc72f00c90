"""Readers: export rows (raw events), delivery lists and stored event datasets."""

from boxflow.sources.fact import FactReader, dataset_version, last_refreshed, scan_fact
from boxflow.sources.raw import check_header, deliveries_from_files, scan_raw_csv, scan_raw_events
from boxflow.sources.tables import read_table

__all__ = [
    "FactReader",
    "dataset_version",
    "deliveries_from_files",
    "last_refreshed",
    "read_table",
    "check_header",
    "scan_fact",
    "scan_raw_csv",
    "scan_raw_events",
]
