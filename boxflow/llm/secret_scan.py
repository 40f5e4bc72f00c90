"""Secrets in text: pattern matches, plus keys and tokens confirmed by decoding their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from boxflow.llm.frames import keyed_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

# Base64 and hexadecimal of how keys begin. A written-out line break (backslash, n) may stand before
# the first line and between lines, as in JSON; lines may be indented, as in YAML.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nrt])|(?<=\\[nrt]))(?=M|b3BlbnNz)[A-Za-z0-9+/]{40,}")
HEX_KEY = re.compile(r"(?:(?<![0-9a-f])|(?<![0-9A-F]))30[0-9A-Fa-f]{22,}")
LINE = re.compile(r"[A-Za-z0-9+/]+")
BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
PADDING = re.compile(r"={0,2}")
# Matches ahead only, so that every part of a dotted name is tried as a token's header.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=(([A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*))")

# Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
BASE_KINDS = KINDS[:3]

# ASN.1 tags of the encodings read here.
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


class Span(NamedTuple):
    """A secret of some kind at code points ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def der_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """``(tag, start, end)`` of the values that exactly fill ``data[start:end]``; None if lengths don't fit."""
    items = []
    while start < end:
        if end - start < 2:
            return None
        tag, size, start = data[start], data[start + 1], start + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or start + n > end:
                return None
            size, start = int.from_bytes(data[start : start + n], "big"), start + n
        if start + size > end:
            return None
        items.append((tag, start, start + size))
        start += size
    return items


def key_size(data: bytes) -> int | None:
    """Bytes that a key takes which starts with ``data``, by the lengths it states; None if they can't be read."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
        for _ in range(keys + 1):  # public keys, then the private part
            if at + 4 > len(data):
                return None
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at
    if len(data) < 6 or data[0] != SEQUENCE:
        return None
    n = data[1] & 0x7F
    if not data[1] & 0x80:
        return 2 + n
    return 2 + n + int.from_bytes(data[2 : 2 + n], "big") if 1 <= n <= 4 else None


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: RSA, elliptic curve, PKCS #8 or OpenSSH, all nested lengths fitting."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data)
    outer = der_items(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(data, *outer[0][1:])
    if not parts or parts[0][0] != INTEGER:
        return False
    tags = [t for t, _, _ in parts]
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags[:2] == [INTEGER, OCTETS]:
        return data[parts[0][1] : parts[0][2]] == b"\x01" and parts[1][2] - parts[1][1] >= 16
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        algorithm = der_items(data, *parts[1][1:])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return False


def _decoded(text: str, urlsafe: bool = False) -> bytes:
    """Base64 as bytes, padding optional; empty if it isn't valid."""
    body = re.sub(r"[\r\n=]", "", text)
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), altchars=b"-_" if urlsafe else None, validate=True)
    except binascii.Error:
        return b""


def _base64_from(text: str, at: int, most: int) -> tuple[str, int]:
    """Up to ``most`` characters of base64 from a place on, across line breaks, and where they end."""
    lines, end = [], at
    while line := LINE.match(text, at):
        lines.append(line[0][:most])
        end, most = at + len(lines[-1]), most - len(lines[-1])
        if not most or not (gap := BREAK.match(text, line.end())):
            break
        at = gap.end()
    return "".join(lines), end


def _encoded_key_end(text: str, start: int) -> int | None:
    """Where the private key ends whose base64 starts at ``start``; None if there is none."""
    head = text[start : start + 40]
    if head[0] != "M":
        head = _base64_from(text, start, len(text))[0]
    size = key_size(_decoded(head[: len(head) // 4 * 4]))
    if size is None:
        return None
    body, end = _base64_from(text, start, -(-size * 4 // 3))
    data = _decoded(body)
    return PADDING.match(text, end).end() if len(data) == size and is_private_key(data) else None


def _private_keys(text: str) -> Iterator[Span]:
    for m in HEX_KEY.finditer(text):
        data = bytes.fromhex(m[0][: len(m[0]) // 2 * 2])
        if (size := key_size(data)) and size <= len(data) and is_private_key(data[:size]):
            yield Span("private_key", m.start(), m.start() + 2 * size)
    done = 0
    for m in ENCODED.finditer(text):
        if m.start() >= done and (end := _encoded_key_end(text, m.start())):
            yield Span("private_key", m.start(), end)
            done = end


def _json_object(text: str) -> dict:
    try:
        value = json.loads(_decoded(text, urlsafe=True))
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text, by start and then kind; null counts as empty.

    Patterns find assigned passwords and tokens, access keys and long hexadecimal
    strings. Base64 and hexadecimal runs are also decoded: they count as private keys only
    if the decoded bytes parse as one, and dotted triples count as signed tokens only if
    their first part is a JSON header that names an algorithm.
    """
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if max(map(len, text.split()), default=0) >= MIN_HEX:  # what follows is unbroken by white space
        found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
        found += _private_keys(text)
        found += [Span("signed_token", *m.span(1)) for m in TOKEN.finditer(text) if isinstance(_json_object(m[2]).get("alg"), str)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (array of kind, start, end) of every row; empty and null texts have no spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([[s._asdict() for s in find_secrets(t.as_py())] for t in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), spans], ["id", "spans"])

    rows = keyed_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text column replaced by ``mark``; other columns and null texts stay."""
    at = docs.columns.index(text_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [None if (t := x.as_py()) is None else redact(t, find_secrets(t), mark) for x in batch.column(at)]
            columns = [pa.array(clean, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(of_batches, docs.schema)
