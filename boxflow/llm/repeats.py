"""Passages that occur more than once in a corpus, found by sorting suffixes across the cluster."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.llm.runs import front_code, front_decode, merge_runs

PASSAGE_BYTES = 200
GRAM_BYTES = 16
RUN_BYTES = 29_000_000
SLICE_BYTES = 1_000_000
PART_BYTES = 6_000_000
PART_SUFFIXES = 200_000
SAMPLE_DOCS = 2_000
SLICE_ROWS = 4096
LEVEL = 3

# What a block of packed rows holds: ranges already found, suffixes to merge within their part,
# or suffixes of so common a place that their passages are compared by hash across the cluster.
RANGES, SUFFIXES, COMMON = range(3)


def gram_keys(data: np.ndarray) -> np.ndarray:
    """For every place a number made of the hash of the GRAM_BYTES bytes from there, then the place."""
    codes = data.astype(np.uint32) + np.uint32(1)
    width = 1
    while width < GRAM_BYTES:
        codes = codes[:-width] * np.uint32((0x9E3779B1 * width & 0xFFFFFFFF) | 1) + (codes[width:] ^ (codes[width:] >> np.uint32(15)))
        width *= 2
    codes = (codes ^ codes >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    return (codes.astype(np.uint64) << np.uint64(32)) | np.arange(len(codes), dtype=np.uint64)


def anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Places chosen by content, each with the passages it stands for: ``(place, first start, last start)``.

    Every passage of ``length`` bytes has one anchor, the place of least hash within it, so equal
    passages have their anchors at equal distances from their starts. About one place in
    ninety is an anchor, and suffixes elsewhere need no sorting.
    """
    data = np.frombuffer(text, np.uint8)
    width = length - GRAM_BYTES + 1
    last_anchor, first_start = -1, 0
    for base in range(0, len(data) - length + 1, SLICE_BYTES):
        least = gram_keys(data[base : base + SLICE_BYTES + length - 1])
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64) + base
        for at in np.flatnonzero(np.diff(chosen, prepend=last_anchor)):
            if last_anchor >= 0:
                yield last_anchor, first_start, base + int(at) - 1
            last_anchor, first_start = int(chosen[at]), base + int(at)
    if last_anchor >= 0:
        yield last_anchor, first_start, len(data) - length


class _Suffixes:
    """Anchored suffixes of one run, with the bytes ahead of each anchor that its passages cover."""

    def __init__(self) -> None:
        self.right: list[bytes] = []
        self.left: list[bytes] = []
        self.ids: list = []
        self.places: list[int] = []
        self.latest: list[int] = []  # distance of the last passage start from the anchor
        self.stretches: list[tuple[object, int, int]] = []  # ranges of suffixes equal to the one before them
        self.size = 0

    def add(self, doc_id: object, text: bytes, place: int, first: int, last: int, length: int) -> None:
        """Take in the suffix at an anchor.

        In a stretch of one character, or of a few in turn, every suffix equals the one before
        it. Such suffixes are repeats, so only the range they cover together is kept.
        """
        right, left = text[place : last + length], text[first:place]
        if self.right and right == self.right[-1] and left == self.left[-1] and doc_id == self.ids[-1]:
            start, end = self.places[-1] - len(left), last + length
            if self.stretches and self.stretches[-1][0] == doc_id and self.stretches[-1][1] <= first <= self.stretches[-1][2] <= end:
                start = self.stretches.pop()[1]
            self.stretches.append((doc_id, min(start, first), end))
            return
        self.right.append(right)
        self.left.append(left)
        self.ids.append(doc_id)
        self.places.append(place)
        self.latest.append(place - last)
        self.size += len(right) + len(left)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _sorted_runs(suffixes: _Suffixes, splitters: list[bytes], common: frozenset[bytes], id_type: pa.DataType) -> Iterator[tuple[int, bytes, int, int]]:
    """The run sorted, cut at the splitters and front-coded: ``(part, packed rows, what they are, how many)``.

    Suffixes that agree in all they carry are settled here: they are repeats whatever other
    runs hold, so one of them goes on and the rest leave only their ranges.
    """
    keys = list(zip(suffixes.right, suffixes.left))
    order = sorted(range(len(keys)), key=keys.__getitem__)
    first = np.array([n == 0 or keys[i] != keys[order[n - 1]] for n, i in enumerate(order)], bool)
    kept = [order[n] for n in np.flatnonzero(first)]
    repeated = [order[n] for n in np.flatnonzero(~first | ~np.r_[first[1:], True])]
    ranges = [(suffixes.ids[i], suffixes.places[i] - len(suffixes.left[i]), suffixes.places[i] + len(suffixes.right[i])) for i in repeated]
    if ranges := ranges + suffixes.stretches:
        ids, starts, ends = zip(*ranges)
        rows = pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(starts), pa.array(ends)], ["id", "start", "end"])
        yield len(order) % (len(splitters) + 1), _packed(rows), RANGES, len(ranges)
    grams = [suffixes.right[i][:GRAM_BYTES] for i in kept]
    bounds = [-1 if gram in common else bisect_right(splitters, gram) for gram in grams]
    edges = [0, *(np.flatnonzero(np.diff(bounds)) + 1).tolist(), len(kept)]
    for low, high in zip(edges, edges[1:]):
        if low == high:
            continue
        mine = kept[low:high]
        shared, rests = front_code([suffixes.right[i] for i in mine])
        rows = pa.RecordBatch.from_arrays(
            [
                pa.array(shared, pa.int32()),
                pa.array(rests, pa.binary()),
                pa.array([suffixes.left[i] for i in mine], pa.binary()),
                pa.array([suffixes.ids[i] for i in mine], id_type),
                pa.array([suffixes.places[i] for i in mine], pa.int64()),
                pa.array([suffixes.latest[i] for i in mine], pa.int32()),
            ],
            ["shared", "rest", "left", "id", "place", "latest"],
        )
        if bounds[low] < 0:
            yield (len(order) + low) % (len(splitters) + 1), _packed(rows), COMMON, high - low
        else:
            yield bounds[low], _packed(rows), SUFFIXES, high - low


def _running_sums(right: list[bytes], left: list[bytes], length: int) -> np.ndarray:
    """Per suffix the running sums of its bytes times fixed factors.

    The difference of two sums is a 64-bit hash of the bytes between, for passages at one distance from their anchor.
    """
    reach = length - GRAM_BYTES
    factors = np.random.default_rng(5).integers(0, 2**63, (2 * length,), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sums = np.empty((len(right), reach + length + 1), np.uint64)
    for low in range(0, len(right), SLICE_ROWS):
        rows = b"".join(a.rjust(reach, b"\0") + b.ljust(length, b"\0") for a, b in zip(left[low : low + SLICE_ROWS], right[low : low + SLICE_ROWS]))
        grid = np.frombuffer(rows, np.uint8).reshape(-1, reach + length)
        sums[low : low + SLICE_ROWS, 0] = 0
        np.cumsum((grid + np.uint64(1)) * factors[: reach + length], axis=1, out=sums[low : low + SLICE_ROWS, 1:])
    return sums


def _repeated_ranges(right: list[bytes], left: list[bytes], latest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each candidate, the least and greatest distance from its anchor to the start of a repeated passage.

    Distances are -1 where there is none. Passages at one distance are compared by a 64-bit hash
    of their bytes; distances are taken in slices, so memory stays bounded however many
    candidates share a passage.
    """
    n, reach = len(right), length - GRAM_BYTES
    least, greatest = np.full(n, -1), np.full(n, -1)
    farthest = np.array([len(x) for x in left])
    sums = _running_sums(right, left, length)
    for distance in range(reach + 1):
        mine = np.flatnonzero((latest <= distance) & (distance <= farthest))
        start = reach - distance
        hashes = sums[mine, start + length] - sums[mine, start]
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        found = mine[order[np.r_[same, False] | np.r_[False, same]]] if len(mine) else mine
        greatest[found] = distance
        least[found[least[found] < 0]] = distance
    return least, greatest


def _merged_part(blocks: list[bytes], length: int) -> pa.RecordBatch:
    """Merge the runs of one part and return the ranges of repeated passages in it."""
    tables = [pa.ipc.open_stream(b).read_all().combine_chunks() for b in blocks]
    shared = [t.column("shared").to_pylist() for t in tables]
    runs = [(n, front_decode(n, t.column("rest").to_pylist())) for n, t in zip(shared, tables)]
    merged = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 3)
    # As one table in order of the runs, then in merged order.
    rows = pa.concat_tables([t.drop_columns(["shared", "rest"]) for t in tables]).combine_chunks()
    first = np.cumsum([0, *(len(n) for n in shared)])
    order = first[merged[:, 0]] + merged[:, 1]
    farthest = pa.compute.binary_length(rows.column("left")).to_numpy()[order]
    # A passage repeats only if the suffix at its anchor shares enough with a neighbour in this order.
    common = np.maximum(merged[:, 2], np.r_[merged[1:, 2], 0])
    near = np.flatnonzero(common >= length - farthest)
    candidates = rows.take(pa.array(order[near]))
    right = [runs[r][1][i] for r, i in merged[near, :2].tolist()]
    least, greatest = _repeated_ranges(right, candidates.column("left").to_pylist(), candidates.column("latest").to_numpy(), length)
    found = np.flatnonzero(least >= 0)
    places = candidates.column("place").to_numpy()[found]
    ids = candidates.column("id").take(pa.array(found)).combine_chunks()
    return pa.RecordBatch.from_arrays([ids, pa.array(places - greatest[found]), pa.array(places - least[found] + length)], ["id", "start", "end"])


def _found(ranges: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Ranges as rows that are dealt out evenly and need no comparison."""
    n = ranges.num_rows
    keys = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    columns = [pa.array(keys.view(np.int64)), pa.array(np.zeros(n, bool)), *(ranges.column(c) for c in ("id", "start", "end"))]
    return pa.RecordBatch.from_arrays(columns, ["key", "open", "id", "start", "end"])


def _open_passages(block: bytes, length: int) -> Iterator[pa.RecordBatch]:
    """The passages of a block's suffixes, to be compared with those of other blocks by their hash.

    Of passages that a slice of the block has more than once, one goes on and all leave their ranges.
    """
    table = pa.ipc.open_stream(block).read_all().combine_chunks()
    right = front_decode(table.column("shared").to_pylist(), table.column("rest").to_pylist())
    distances = np.arange(length - GRAM_BYTES + 1)
    starts = distances[::-1]
    for low in range(0, len(right), SLICE_ROWS):
        rows = table.slice(low, SLICE_ROWS)
        left = rows.column("left").to_pylist()
        latest, places = rows.column("latest").to_numpy(), rows.column("place").to_numpy()
        sums = _running_sums(right[low : low + SLICE_ROWS], left, length)
        farthest = np.array([len(x) for x in left])
        suffix, distance = np.nonzero((latest[:, None] <= distances) & (distances <= farthest[:, None]))
        keys = sums[suffix, starts[distance] + length] - sums[suffix, starts[distance]]
        _, one, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        ids = rows.column("id").combine_chunks()

        again = np.flatnonzero(counts[which] > 1)
        of, first = np.unique(suffix[again], return_index=True)
        last = np.append(first, len(again))[1:] - 1
        begin, end = places[of] - distance[again[last]], places[of] - distance[again[first]] + length
        yield _found(pa.RecordBatch.from_arrays([ids.take(pa.array(of)), pa.array(begin), pa.array(end)], ["id", "start", "end"]))

        begin = places[suffix[one]] - distance[one]
        columns = [pa.array(keys[one].view(np.int64)), pa.array(np.ones(len(one), bool)), ids.take(pa.array(suffix[one])), pa.array(begin), pa.array(begin + length)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "open", "id", "start", "end"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of ``open`` and ``key`` the found ranges, and the open passages whose key occurs twice."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        keys, is_open = batch.column("key").to_numpy(), batch.column("open").to_numpy(zero_copy_only=False)
        same = (keys[1:] == keys[:-1]) & is_open[1:] & is_open[:-1]
        keep = ~is_open | np.r_[False, same] | np.r_[same, False]
        # The last row waits for the next batch; if it already has an equal, both batches report it.
        held = batch.slice(batch.num_rows - 1)
        yield batch.filter(pa.array(keep)).select(["id", "start", "end"])


def _splitters(rows: DataFrame, length: int, part_bytes: int, part_suffixes: int) -> tuple[list[bytes], frozenset[bytes]]:
    """How to deal out suffixes, from a sample of documents.

    Returns prefixes that cut the sorted suffixes into parts of about ``part_bytes`` of text, and
    the prefixes that more than ``part_suffixes`` suffixes are expected to share.
    """
    n = rows.count()
    sample = rows.select("text").sample(min(1.0, SAMPLE_DOCS / max(1, n)), seed=3).limit(2 * SAMPLE_DOCS)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            prefixes = [t[place : place + GRAM_BYTES] for t in texts for place, _, _ in anchors(t[: 40 * length], length)]
            size = [sum(map(len, texts))] + [0] * len(prefixes)
            yield pa.RecordBatch.from_arrays([pa.array([len(texts)] + [0] * len(prefixes)), pa.array(size), pa.array([b"", *prefixes], pa.binary())], ["docs", "size", "prefix"])

    seen = sample.mapInArrow(of_batches, "docs long, size long, prefix binary").toArrow()
    docs, size = (pa.compute.sum(seen.column(c)).as_py() or 0 for c in ("docs", "size"))
    prefixes = sorted(p for p in seen.column("prefix").to_pylist() if p)
    parts = int(size / max(1, docs) * n // part_bytes) + 1
    common = frozenset(p for p, found in Counter(prefixes).items() if found > 1 and found * n > part_suffixes * docs)
    return sorted({prefixes[len(prefixes) * i // parts] for i in range(1, parts)}) if prefixes else [], common


def repeated_ranges(rows: DataFrame, length: int = PASSAGE_BYTES, part_bytes: int = PART_BYTES, part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """``id``, ``start``, ``end`` of byte ranges that together are all repeated passages of ``length`` bytes.

    ``rows``: ``id`` and ``text`` (binary). Tasks sort the suffixes at the anchors of their documents and
    exchange them as front-coded runs; each part of the order is merged from its runs, and
    neighbours that share enough are compared passage by passage. No task holds more than
    ``part_suffixes`` suffixes and one run: those of prefixes known to be common, and what a part has
    beyond that, go on as hashes of their passages, which are sorted across the cluster.
    """
    splitters, common = _splitters(rows, length, part_bytes, part_suffixes)
    id_type = rows.schema["id"].dataType.simpleString()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, kind = _Suffixes(), None
        for batch in batches:
            kind = batch.schema.field("id").type
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                doc_id, text = doc_id.as_py(), text.as_py()
                for place, first, last in anchors(text, length):
                    suffixes.add(doc_id, text, place, first, last, length)
                    if suffixes.size >= RUN_BYTES:
                        yield as_rows(_sorted_runs(suffixes, splitters, common, kind))
                        suffixes = _Suffixes()
        if suffixes.right:
            yield as_rows(_sorted_runs(suffixes, splitters, common, kind))

    def as_rows(blocks: Iterator[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
        parts, packed, kinds, sizes = zip(*blocks)
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary()), pa.array(kinds, pa.int32()), pa.array(sizes, pa.int64())], ["part", "rows", "kind", "size"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, held = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"] == RANGES:
                    yield from map(_found, pa.ipc.open_stream(row["rows"]))
                    continue
                if row["kind"] == COMMON:
                    yield from _open_passages(row["rows"], length)
                    continue
                if row["part"] != part:
                    if blocks:
                        yield _found(_merged_part(blocks, length))
                    part, blocks, held = row["part"], [], 0
                held += row["size"]
                blocks.append(row["rows"])
                if held > part_suffixes:
                    for block in blocks:
                        yield from _open_passages(block, length)
                    blocks = []
        if blocks:
            yield _found(_merged_part(blocks, length))

    runs = rows.mapInArrow(sort, "part int, rows binary, kind int, size long")
    merged = runs.repartition(len(splitters) + 1, "part").sortWithinPartitions("part")
    passages = merged.mapInArrow(merge, f"key long, open boolean, id {id_type}, start long, end long")
    return passages.repartition("key").sortWithinPartitions("open", "key").mapInArrow(_settled, f"id {id_type}, start long, end long")


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, overlapping and touching ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = PASSAGE_BYTES,
    part_bytes: int = PART_BYTES,
    keep_bytes: bool = True,
    part_suffixes: int = PART_SUFFIXES,
) -> DataFrame:
    """Remove from every text all bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes on the input as a whole; passages never cross documents, and
    overlapping copies within one document count. Returns per row ``id``, ``n_bytes``, ``spans`` (what is
    removed: merged ranges of bytes, end exclusive), ``kept_sha256`` and, with ``keep_bytes``, ``kept``. Null
    counts as empty; empty and shorter texts stay whole. Ids must tell texts apart; rows
    repeated with one id and text are copies of each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"))
    ranges = repeated_ranges(rows, length, part_bytes, part_suffixes).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    id_type = rows.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            spans = [joined([(r["start"], r["end"]) for r in x or ()]) for x in batch.column("ranges").to_pylist()]
            kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t)])) for t, s in zip(texts, spans)]
            columns = {
                "id": batch.column("id"),
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span),
                "kept_sha256": pa.array([sha256(k).hexdigest() for k in kept], pa.string()),
            } | ({"kept": pa.array(kept, pa.binary())} if keep_bytes else {})
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    found = f"id {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept_sha256 string"
    return rows.join(ranges, "id", "left").mapInArrow(cut, found + ", kept binary" * keep_bytes)
