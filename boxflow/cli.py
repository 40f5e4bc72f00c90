"""Command line for the store jobs, e.g. under ``spark-submit``:

    python -m boxflow build   --rules RULES --output STORE EXPORT.csv ...
    python -m boxflow import  --rules RULES --managed STORE [--published COPY] [--mode replace] EXPORT.csv ...
    python -m boxflow import-folder --rules RULES --managed STORE [--published COPY] FOLDER
    python -m boxflow publish --managed STORE --published COPY
    python -m boxflow delete-month --managed STORE --month yyyy-MM

Exports are CSV files (or folders of them, at any depth) with a header line; RULES is a
Parquet or CSV table of the transition rules (prev_state, curr_state,
activity_name, activity_group, load_condition, is_transshipment). Each command
prints one JSON line with its result.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from boxflow.plans.store import MonthStore, build_dataset
from boxflow.schema import RULES_SCHEMA
from boxflow.session import build_session
from boxflow.sources.raw import deliveries_from_files, scan_raw_csv


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.option("header", True).schema(RULES_SCHEMA).csv(path)
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxflow", description="Container-movement event store jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="build a store from export files, replacing the output")
    build.add_argument("--rules", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("exports", nargs="+")
    load = commands.add_parser("import", help="import export files into the editable store, all or nothing")
    load.add_argument("--rules", required=True)
    load.add_argument("--managed", required=True)
    load.add_argument("--published")
    load.add_argument("--mode", choices=("append", "replace"), default="append")
    load.add_argument("exports", nargs="+")
    tree = commands.add_parser("import-folder", help="import every good export of a folder tree and list the others with the reason")
    tree.add_argument("--rules", required=True)
    tree.add_argument("--managed", required=True)
    tree.add_argument("--published")
    tree.add_argument("folder")
    publish = commands.add_parser("publish", help="replace the published copy by the editable store")
    publish.add_argument("--managed", required=True)
    publish.add_argument("--published", required=True)
    delete = commands.add_parser("delete-month", help="remove one month from the editable store")
    delete.add_argument("--managed", required=True)
    delete.add_argument("--month", required=True)
    return parser


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return value


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one command in ``spark`` and return its result."""
    args = _parser().parse_args(argv)
    if args.command == "build":
        summary = build_dataset(spark, scan_raw_csv(spark, args.exports), read_rules(spark, args.rules), args.output)
        return {"rows": summary.rows, "first_date": summary.first_date, "last_date": summary.last_date,
                "stored_bytes": summary.stored_bytes}
    if args.command == "import":
        store = MonthStore(spark, args.managed, args.published)
        raw = scan_raw_csv(spark, args.exports)
        deliveries = deliveries_from_files(spark, args.exports)
        # Named by the delivery list, not by the rows: an export without rows has to fail the import.
        files = sorted(r["file_name"] for r in deliveries.select("file_name").distinct().collect())
        return store.import_months(raw, deliveries, read_rules(spark, args.rules), files=files, mode=args.mode)
    if args.command == "import-folder":
        files = MonthStore(spark, args.managed, args.published).import_folder(args.folder, read_rules(spark, args.rules)).collect()
        return {"events": sum(f["events"] for f in files), "files": [f.asDict() for f in files]}
    if args.command == "publish":
        return MonthStore(spark, args.managed, args.published).publish()
    return {"month": args.month, "events": MonthStore(spark, args.managed).delete_month(args.month)}


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    _parser().parse_args(argv)
    spark = build_session(app_name="boxflow-cli")
    result = run(spark, argv)
    print(json.dumps({k: _plain(v) for k, v in result.items()}))


if __name__ == "__main__":
    main()
