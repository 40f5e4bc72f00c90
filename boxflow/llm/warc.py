"""Web archives (WARC): written by Spark tasks and read back record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.llm.frames import durable
from boxflow.session import new_work_path

ARCHIVE_BYTES = 64_000_000
CHUNK_BYTES = 1 << 16
GZIP = 31  # zlib's window bits for gzip members
ID_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that breaks its own framing or doesn't match its digests."""


class Record(NamedTuple):
    """One response, or a revisit of an earlier one, whose payload is not repeated."""

    page_id: str
    url: str
    record_type: str
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest_of(data: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(text: str) -> str:
    """Text that can't break a header line: control characters and blanks are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", text)


def format_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member of its own.

    The block is an HTTP response. A revisit keeps the response's headers, with the full
    payload's length and digest, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{_header_value(page_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_value(url or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        f"WARC-Block-Digest: sha1:{digest_of(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{ID_PREFIX}{_header_value(refers_to)}>"]
    member = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return member.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n") + member.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress a file of gzip members one by one, holding one chunk and one member."""
    data = stream.read(CHUNK_BYTES)
    while data:
        member, parts = zlib.decompressobj(GZIP), []
        while not member.eof:
            if not data:
                raise ArchiveError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(CHUNK_BYTES)
        yield b"".join(parts)
        data = data or stream.read(CHUNK_BYTES)


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.decode().split("\r\n")[1:])}


def _bare(identifier: str | None) -> str | None:
    return identifier and identifier.removeprefix(f"<{ID_PREFIX}").removesuffix(">")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read records in order, checking lengths, digests and record ends."""
    for data in _members(stream):
        head, gap, rest = data.partition(b"\r\n\r\n")
        if not gap or not head.startswith(b"WARC/"):
            raise ArchiveError("a record has no header")
        warc = _headers(head)
        size = int(warc["content-length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ArchiveError(f"{warc['warc-record-id']}: the content is not {size} bytes long")
        http, _, payload = block.partition(b"\r\n\r\n")
        length, digest = int(_headers(http)["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        revisit = warc["warc-type"] == "revisit"
        if warc["warc-block-digest"] != f"sha1:{digest_of(block)}" or not revisit and (len(payload), digest_of(payload)) != (length, digest):
            raise ArchiveError(f"{warc['warc-record-id']}: the content doesn't match its digest")
        yield Record(_bare(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"], _bare(warc.get("warc-refers-to")), length, digest, None if revisit else payload)


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to rows of ``id``, ``url``, ``payload``: of equal payloads, the largest id.

    It is null for the row with that id, for payloads shorter than ``min_bytes`` and for those
    that occur once. Only payloads that repeat are joined, by digest.
    """
    digest = F.sha2("payload", 256)
    repeated = (
        pages.where(F.octet_length("payload") >= min_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = pages.withColumn("digest", digest).join(repeated, "digest", "left")
    return joined.select("id", "url", "payload", F.when(F.col("original") != F.col("id"), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write rows of ``id``, ``url``, ``payload``, ``refers_to`` as archives below ``folder``; returns their ``path`` and ``records``.

    ``folder`` must be shared storage. Every attempt of a task writes files of its own, and only
    those of the attempt that succeeded are listed, so a lost executor leaves no half archives
    among the results.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, size, count, done = None, 0, 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))):
                if file is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                record = format_record(page_id.as_py() or "", url.as_py(), payload.as_py() or b"", refers_to.as_py(), date)
                file.write(record)
                size, count = size + len(record), count + 1
                if size >= archive_bytes:
                    file.close()
                    done.append((f"{folder}/{name}", count))
                    file = None
        if file is not None:
            file.close()
            done.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    text = pages.select(F.col("id").cast("string").alias("id"), F.col("url").cast("string").alias("url"), "payload", F.col("refers_to").cast("string").alias("refers_to"))
    return durable(text.mapInArrow(of_batches, "path string, records long"))


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Records of the archives in column ``path``, dealt over the cluster's cores; each file is read as a stream."""
    fields = [f for f in Record._fields if keep_payload or f != "payload"]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path"):
                store, name = FileSystem.from_uri(path.as_py())
                with store.open_input_stream(name, compression=None) as stream:
                    held, size = [], 0
                    for record in read_records(stream):
                        held.append(record if keep_payload else record._replace(payload=None))
                        size += 100 + len(held[-1].payload or b"")
                        if size >= 8_000_000:
                            yield as_batch(held)
                            held, size = [], 0
                    yield as_batch(held)

    def as_batch(records: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([getattr(r, f) for r in records], kinds.get(f, pa.string())) for f in fields], fields)

    types = {"payload_bytes": "long", "payload": "binary"}
    # The rows are few and short, so their number, not their size, says how many tasks there should be.
    n_tasks = archives.count()
    return archives.select("path").repartition(max(n_tasks, 1)).mapInArrow(of_batches, ", ".join(f"{f} {types.get(f, 'string')}" for f in fields))


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0, keep_payload: bool = True) -> DataFrame:
    """Write every page to archives below ``folder`` (default: a new one in the shared work folder) and read them back.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is stored
    whole and the others refer to it. Null html counts as empty, a null url as ``about:blank``, a null
    id as the empty id. Rows repeated with one id are all stored whole. An empty table gives no
    records. Returns the fields of ``Record``, ids as text.
    """
    payload = F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b"")).alias("payload")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload)
    folder = folder or new_work_path(pages.sparkSession, "archives")
    return read_archives(write_archives(with_originals(rows, min_bytes), folder), keep_payload)
