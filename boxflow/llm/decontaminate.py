"""Benchmark passages in training documents, found through an FM-index per shard."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxflow.llm.fm_index import SEPARATOR, FmIndex
from boxflow.llm.frames import keyed_text

WINDOW_WORDS = 10
SHARD_WORDS = 400_000
BLOCK_BYTES = 16_000_000

# Words are runs of ASCII letters and digits and of anything beyond ASCII; case of ASCII letters is ignored.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
FOUND_TYPES = {
    "n_words": pa.int64(),
    "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    "items": pa.list_(pa.string()),
}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases:
    """The windows of benchmark items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + SEPARATOR + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i : i + window])].add(item or "")
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: (np.array(p, np.int64), [owners[x] for x in p]) for n, p in by_length.items()}
        self.shortest = min(by_length, default=0)


def find_phrases(texts: list[list[bytes]], phrases: Phrases) -> tuple[list[np.ndarray], list[set[str]]]:
    """Per text (a list of words), its merged hit ranges as rows of start and end, and the items found.

    The texts form one shard. Words that no phrase has only separate, and stretches between
    them that are shorter than the shortest phrase can't hold one, so the index covers what is
    left of the shard.
    """
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    spans, items = [np.empty((0, 2), np.int64)] * len(texts), [set() for _ in texts]
    if not phrases.by_length:
        return spans, items
    shard = np.full(starts[-1], SEPARATOR, np.int64)
    for at, words in zip(starts, texts):
        shard[at : at + len(words)] = np.fromiter(map(phrases.numbers.get, words, repeat(SEPARATOR)), np.int64, len(words))
    edges = np.flatnonzero(np.diff(np.r_[False, shard != SEPARATOR, False]))
    long_enough = edges[1::2] - edges[::2] >= phrases.shortest
    low, high = edges[::2][long_enough], edges[1::2][long_enough] + 1  # each with the separator behind it
    if not len(low):
        return spans, items
    sizes = high - low
    place = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    index = FmIndex(shard[place])
    change = np.zeros(len(shard) + 1, np.int64)
    for length, (rows, owners) in phrases.by_length.items():
        phrase, at = index.locate(*index.search(rows))
        at = place[at]
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        text = np.searchsorted(starts, at, "right") - 1
        for t, p in np.unique(np.stack([text, phrase], axis=1), axis=0):
            items[t] |= owners[p]
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change) > 0, False])).reshape(-1, 2)
    text = np.searchsorted(starts, edges[:, 0], "right") - 1
    for t in np.unique(text):
        spans[t] = edges[text == t] - starts[t]
    return spans, items


def without_spans(text: str, spans: list[dict]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def _merged(spans: list[dict], more: np.ndarray) -> list[dict]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[dict] = []
    for start, end in sorted([[s["start"], s["end"]] for s in spans] + more.tolist()):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _shards(batch: pa.RecordBatch, max_words: int) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Consecutive rows of the batch, as first row and words, with about ``max_words`` at most."""
    first, texts, n = 0, [], 0
    for i, text in enumerate(batch.column("text")):
        texts.append(words_of(text.as_py()))
        n += len(texts[-1])
        if n >= max_words or i + 1 == batch.num_rows:
            yield first, texts
            first, texts, n = i + 1, [], 0


def _search_block(
    rows: DataFrame, items: list[tuple[str, str | None]], window: int, shard_words: int, shape: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Add the hits of one block of items to ``rows`` (``id``, ``text``, and what earlier blocks found) and give the result its ``shape``."""
    phrases = rows.sparkSession.sparkContext.broadcast(Phrases(items, window))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _shards(batch, shard_words):
                part = batch.slice(first, len(texts))
                spans, items = find_phrases(texts, phrases.value)
                earlier = part.column("spans").to_pylist(), part.column("items").to_pylist()
                found = {
                    "n_words": [len(t) for t in texts],
                    "spans": [_merged(old, new) if len(new) else old for old, new in zip(earlier[0], spans)],
                    "items": [sorted({*old, *new}) for old, new in zip(earlier[1], items)],
                }
                columns = [pa.array(found[c], kind) for c, kind in FOUND_TYPES.items()]
                yield shape(pa.RecordBatch.from_arrays([part.column("id"), part.column("text"), *columns], ["id", "text", *FOUND_TYPES]))

    return rows.mapInArrow(of_batches, schema)


def _search(
    rows: DataFrame, benchmark: DataFrame, shape: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, item_col: str, item_text_col: str, window: int, shard_words: int, block_bytes: int
) -> DataFrame:
    """Search every block of the benchmark in ``rows`` (``id``, ``text``); the last search gives the result its ``shape``."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).distinct()
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    rows = rows.select(
        "id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(n_blocks):
        mine = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()]
        last = block + 1 == n_blocks
        rows = _search_block(rows, mine, window, shard_words, shape if last else _unchanged, schema if last else rows.schema)
    return rows


def _unchanged(found: pa.RecordBatch) -> pa.RecordBatch:
    return found


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Words of documents inside any ``window`` consecutive words of a benchmark item.

    Returns per row of ``docs``: ``id``, ``n_words``, ``spans`` (merged ranges of word numbers, end
    exclusive) and ``items`` (ids, as text, of items with a window in the document). An item with fewer words than the window is one phrase; items and
    documents without words match nothing; an item without id counts under the empty id.

    Each task indexes its documents in shards of about ``shard_words`` words (a single longer
    document is one shard). Phrases are sent to the tasks in blocks of items with at most about
    ``block_bytes`` of text, however large the benchmark is; every block is searched in every shard.
    """
    rows = keyed_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", *FOUND_TYPES]
    return _search(rows, benchmark, lambda found: found.select(names), f"id {id_type}, {FOUND}", item_col, item_text_col, window, shard_words, block_bytes)


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the text column; clean rows stay as they are."""
    names = docs.columns
    rows = docs.select(F.struct(F.lit(0).alias("row"), *(F.col(f"`{c}`") for c in names if c != text_col)).alias("id"), F.col(text_col).cast("string").alias("text"))

    def cut(found: pa.RecordBatch) -> pa.RecordBatch:
        texts, spans = found.column("text"), found.column("spans").to_pylist()
        clean = pa.array([without_spans(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans)], pa.string())
        return pa.RecordBatch.from_arrays([clean if c == text_col else found.column("id").field(c) for c in names], names)

    return _search(rows, benchmark, cut, docs.schema, item_col, item_text_col, window, shard_words, block_bytes)
