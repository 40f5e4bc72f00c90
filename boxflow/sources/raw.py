"""Raw export rows: a fixed all-text schema, nothing inferred."""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F

from boxflow import fs
from boxflow.schema import RAW_COLUMNS

HEADER_READERS = 16


class MissingColumnsError(ValueError):
    """An export lacks required columns."""


def check_header(found: Iterable[str], source: str = "the export", needed: Iterable[str] = RAW_COLUMNS) -> None:
    """Raise if any needed column is absent from a header."""
    present = set(found)
    if absent := [c for c in sorted(needed) if c not in present]:
        raise MissingColumnsError(f"{source} has no column {', '.join(absent)}")


def scan_raw_events(rows: DataFrame) -> DataFrame:
    """Export rows as text: ``source_file``, ``source_line`` and the fourteen columns.

    ``rows`` is a table of export lines (one row per CSV line, values as text).
    Extra columns are dropped; values are passed through unchanged.
    """
    check_header(rows.columns, needed=("source_file", "source_line", *RAW_COLUMNS))
    return rows.select(
        F.col("source_file").cast("string"),
        F.col("source_line").cast("bigint"),
        *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS],
    )


def csv_by_header(
    spark: SparkSession, paths: str | list[str], line_breaks: bool = False, columns: Iterable[str] = RAW_COLUMNS
) -> DataFrame:
    """Rows of export CSV files, every value found by the name in its own file's header.

    Files may order their columns differently and have extra ones; one of ``columns`` missing
    from any file is an error that names the file. Empty values are null, quoted or not. Quoted values may hold commas, doubled quotes
    and, with ``line_breaks``, line breaks; such files can't be split, so each is read by one task.
    The header lines, one per file, are read first, and files with equal headers are read together.
    """
    columns = tuple(columns)
    reader = _csv_reader(spark, line_breaks)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in export_headers(spark, sorted(r["path"] for r in _listed(spark, paths).select("path").collect()), line_breaks).items():
        check_header(header, file.rpartition("/")[2], columns)
        by_header.setdefault(header, []).append(_literal(file))
    if not by_header:
        raise FileNotFoundError(f"no export files in {paths}")
    groups = []
    for header, same in by_header.items():
        schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in header)
        rows = reader.schema(schema).option("header", True).option("enforceSchema", True).csv(same)
        groups.append(rows.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns), F.col("_metadata").alias("_file")))
    return reduce(DataFrame.unionAll, groups)


def _csv_reader(spark: SparkSession, line_breaks: bool = False) -> DataFrameReader:
    return spark.read.option("inferSchema", False).option("escape", '"').option("multiLine", line_breaks)


def export_headers(spark: SparkSession, files: list[str], line_breaks: bool = False) -> dict[str, tuple[str, ...]]:
    """The column names in each file's first line, named as Spark does where they are blank or repeated.

    Only the start of each file is read, many files at a time and without a Spark job, like the listing of the files itself.
    """
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return dict(zip(files, pool.map(lambda file: _column_names(fs.first_record(spark, file, line_breaks)), files)))


def _column_names(line: str | None) -> tuple[str, ...]:
    names = next(csv.reader([line or ""], strict=False), [])
    often = Counter(name.lower() for name in names)
    return tuple(f"_c{i}" if not name else f"{name}{i}" if often[name.lower()] > 1 else name for i, name in enumerate(names))


def _listed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The files at some paths and in all folders below them, without their content."""
    paths = [paths] if isinstance(paths, str) else paths
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load([_literal(p) if fs.exists(spark, p) else p for p in paths])


def export_files(spark: SparkSession, root: str) -> list[Row]:
    """Every file in a folder tree: ``path``, ``folder`` below the root, ``file_name`` and ``byte_size``, by name.

    Two files of one name raise an error, since rows and stored events are told apart by file name.
    """
    base = fs.qualified(spark, root)
    below = F.substr("path", F.lit(len(base) + 2))
    listed = _listed(spark, root).select(
        "path", F.regexp_extract(below, "^(?:(.*)/)?[^/]*$", 1).alias("folder"), F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("byte_size")
    )
    files = sorted(listed.collect(), key=lambda f: f["file_name"])  # one small row per file
    for one, other in zip(files, files[1:]):
        if one["file_name"] == other["file_name"]:
            raise ValueError(f"two exports have the name {one['file_name']}: in '{one['folder']}' and '{other['folder']}'")
    return files


def _literal(path: str) -> str:
    """A path whose characters all stand for themselves where patterns are allowed."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def scan_raw_csv(spark: SparkSession, paths: str | list[str], line_breaks: bool = False) -> DataFrame:
    """Read export CSV files (header line first) into the raw row layout.

    Every column is read as text (no inference), by name (see :func:`csv_by_header`). ``source_file``
    is the file name and ``source_line`` the number of the record, counting the header as 1; without
    line breaks inside values that is the line number. Records are numbered without sending a
    file to one task: they are counted per input split, split offsets are summed per file, and
    each row adds its offset.
    """
    frame = csv_by_header(spark, paths, line_breaks)
    located = frame.select(
        *RAW_COLUMNS,
        F.url_decode(F.replace("_file.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
        F.col("_file.file_path").alias("_path"),
        F.col("_file.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = located.groupBy("_path", "_block").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    by_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(by_file), F.lit(0)).alias("_offset")
    )
    return located.join(offsets, ["_path", "_block"]).select(
        "source_file",
        (F.col("_row") - F.col("_first") + F.col("_offset") + 2).alias("source_line"),
        *RAW_COLUMNS,
    )


def deliveries_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A delivery list built from export files themselves: name, modification time, size.

    For folders of exports, at any depth, that arrive without a delivery list. Files are listed
    by Spark's ``binaryFile`` source without reading their content; hidden files
    (names starting with ``_`` or ``.``) are skipped as by every Spark reader.
    ``sender`` is unknown (null).
    """
    return _listed(spark, paths).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("length").alias("byte_size"),
        F.lit(None).cast("string").alias("sender"),
    )
