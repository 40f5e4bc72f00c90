"""Near-duplicate documents by SimHash fingerprints, paired through pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.llm.components import component_roots
from boxflow.llm.frames import durable, keyed_text

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
N_PIVOTS = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as an unsigned number.

    ASCII letters are lower-cased, words are runs without ASCII white space, and every
    shingle (repeats included) votes on each bit with its XXH64. A text with fewer words
    than a shingle is one shingle; without words (or null) the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*runs)) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], np.dtype("<u8"))
    return int.from_bytes(np.packbits(2 * bit_votes(hashes) > len(hashes), bitorder="little").tobytes(), "little")


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first.

    Eight bits at a time are counted in the eight bytes of one sum, which holds for up to
    255 hashes; sums of such rows are then added up.
    """
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.reshape(-1)[: len(hashes)] = hashes
    votes = np.empty(64, np.int64)
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(axis=1, dtype=np.uint64)
        votes[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return votes


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``fp`` (the fingerprint's 64 bits as a signed long) of every row of ``id``, ``text``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(of_batches, f"id {id_type}, fp long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_distance`` agree under at least one.

    The 64 bits are cut into two blocks more than bits may differ; the differing bits
    spoil at most ``max_distance`` blocks, so two blocks always agree.
    """
    n = max_distance + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    return [a | b for a, b in combinations(blocks, 2)]


def pivot_table(fps: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint (row) to every reference fingerprint (column)."""
    return np.bitwise_count(fps[:, None] ^ pivots[None, :]).astype(np.int16)


def linked_pairs(fps: np.ndarray, max_distance: int, pivots: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable from each other, one fewer than members per set.

    By the triangle inequality two fingerprints within ``max_distance`` have distances to any
    pivot that differ by no more. So each member is compared, in the pivot table, with the
    members not yet reached; those whose largest coordinate difference is small enough are
    verified on the fingerprints themselves. Each member is expanded once, and a set of
    near copies shrinks with every expansion instead of giving all its pairs.
    """
    table = pivot_table(fps, pivots)
    order = np.argsort(table[:, 0], kind="stable")
    fps, table = fps[order], table[order]
    left = np.arange(len(fps))
    links = []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            first = table[left, 0]
            low, high = np.searchsorted(first, (table[at, 0] - max_distance, table[at, 0] + max_distance + 1))
            near = left[low:high]
            near = near[np.abs(table[near] - table[at]).max(axis=1, initial=0) <= max_distance]
            near = near[np.bitwise_count(fps[near] ^ fps[at]) <= max_distance]
            if len(near):
                links += [(int(fps[at]), int(fps[x])) for x in near]
                queue += near.tolist()
                left = left[~np.isin(left, near, assume_unique=True)]
    return links


def fingerprint_links(distinct_fps: DataFrame, max_distance: int = MAX_DISTANCE, n_pivots: int = N_PIVOTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Fingerprints meet where they agree on two blocks of bits; the pivot table discards
    pairs there, and survivors are verified. ``distinct_fps``: one row per fingerprint, ``fp``.
    """
    pivots = np.random.default_rng(7).integers(0, 2**64, n_pivots, dtype=np.uint64)
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits")) for i, m in enumerate(block_masks(max_distance))))
    keyed = distinct_fps.select("fp", F.explode(keys).alias("key")).select("key.mask", "key.bits", "fp")

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3  # the last group so far, which the next batch may continue
        for batch in _with_end(batches):
            if batch is not None:
                rows = [np.concatenate([h, batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)]) for h, c in zip(held, ("mask", "bits", "fp"))]
            else:
                rows = held
            mask, bits, fps = rows
            if not len(fps):
                continue
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])])
            ends = np.r_[starts[1:], len(fps)]
            if batch is not None:
                held = [r[starts[-1] :] for r in rows]
                starts, ends = starts[:-1], ends[:-1]
            links = []
            for i in np.flatnonzero(ends - starts > 1):
                links += linked_pairs(fps[starts[i] : ends[i]].view(np.uint64), max_distance, pivots)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits").mapInArrow(of_partition, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id``, ``fp`` (long) and ``component`` (the smallest id of the group) for every
    row of ``docs``, rows with equal ids included. Texts without words share the fingerprint
    zero and group like any other; an empty table gives an empty result.

    Copies share a fingerprint, so they are reduced to one row before links are searched and
    are never expanded into pairs.
    """
    printed = durable(fingerprints(keyed_text(docs, id_col, text_col), shingle_words))
    distinct = durable(printed.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = component_roots(fingerprint_links(distinct.select("fp"), max_distance))
    rooted = durable(
        distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    return printed.join(rooted.join(smallest, "root").select("fp", "component"), "fp").select("id", "fp", "component")
