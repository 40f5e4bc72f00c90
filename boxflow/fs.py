"""Small file-system operations through Hadoop's FileSystem API.

Spark jobs write and read data; these helpers cover the few metadata steps a
job needs around them (existence checks, renames that publish staged output,
removal of folders the same job created). They work on any Hadoop-compatible
store (local, HDFS, object stores via their connectors).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """The full form of a path, with its file system, as Spark names files."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/")


def modified_at(spark: SparkSession, path: str) -> dt.datetime | None:
    """When a file was written last, in the session's time zone; None when there is none."""
    fs, jpath = _fs(spark, path)
    return dt.datetime.fromtimestamp(fs.getFileStatus(jpath).getModificationTime() / 1000) if fs.exists(jpath) else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file.

    Files and folders whose names start with ``_`` or ``.`` are hidden, as for
    Spark's own file index.
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    root = fs.makeQualified(jpath).toUri().getPath().rstrip("/")
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        relative = files.next().getPath().toUri().getPath()[len(root):]
        if not any(part.startswith(("_", ".")) for part in relative.split("/") if part):
            return True
    return False


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` (which must not exist); raise when the store refuses."""
    fs, src = _fs(spark, source)
    dst = _jvm_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst):
        raise FileExistsError(f"rename target already exists: {target}")
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def delete_created(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library created in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, notes) in one piece, replacing it if present."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_record(spark: SparkSession, path: str, line_breaks: bool = False) -> str | None:
    """The first line of a text file, compressed or not, that isn't blank; None when there is none.

    With ``line_breaks`` it goes on until its quotes are closed. No more than the start of the file is read.
    """
    fs, jpath = _fs(spark, path)
    jvm = spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark._jsc.hadoopConfiguration()).getCodec(jpath)
    stream = fs.open(jpath)
    try:
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = iter(jvm.java.io.BufferedReader(text).readLine, None)
        found = next((line for line in (each.removeprefix("\ufeff") for each in lines) if line.strip()), None)
        while line_breaks and found and found.count('"') % 2 and (more := next(lines, None)) is not None:
            found += "\n" + more
        return found
    finally:
        stream.close()


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Let a folder this library created go when the application ends."""
    fs, jpath = _fs(spark, path)
    fs.deleteOnExit(jpath)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (file streams pick up new files in this order)."""
    fs, jpath = _fs(spark, path)
    fs.setTimes(jpath, millis, -1)
