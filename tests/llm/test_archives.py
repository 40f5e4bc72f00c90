"""Archives: exact round trip, revisits, and damage that is noticed."""

from __future__ import annotations

import hashlib
import io

import pytest

from boxflow.llm.warc import ArchiveError, archive_pages, format_record, read_records


def test_round_trip_and_revisits(spark):
    rows = [(1, None, "same"), (2, "http://a/ b\r\n", "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 200_000), (6, "u", "same"), (6, "u", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, id string")
    found = archive_pages(pages).collect()
    assert len(found) == len(rows)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found) == [
        ("1", "revisit", "6"), ("2", "revisit", "6"), ("3", "revisit", "4"), ("4", "response", None), ("5", "response", None), ("6", "response", None), ("6", "response", None),
    ]
    html = {str(i): (h or "").encode() for i, _, h in rows}
    assert all(r.payload_bytes == len(html[r.page_id]) for r in found)
    assert all(bytes(r.payload) == html[r.page_id] for r in found if r.record_type == "response")


def test_short_payloads_are_kept_whole(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    assert {r.page_id for r in archive_pages(pages, min_bytes=3).collect() if r.record_type == "revisit"} == {"3"}
    assert archive_pages(pages.limit(0)).count() == 0


def test_damage_is_noticed():
    record = format_record("1", "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r.payload for r in read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    with pytest.raises(ArchiveError, match="ends within"):
        list(read_records(io.BytesIO(record[:-9])))


def test_wrong_digest_is_noticed(monkeypatch):
    wrong = hashlib.sha1
    monkeypatch.setattr(hashlib, "sha1", lambda data: wrong(data + b"!"))
    record = format_record("1", "u", b"payload", None, "2020-01-01T00:00:00Z")
    monkeypatch.undo()
    with pytest.raises(ArchiveError, match="digest"):
        list(read_records(io.BytesIO(record)))
