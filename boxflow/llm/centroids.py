"""Exact k-means over integer vectors, looking again only at vectors whose cluster may have changed.

A vector stays in its cluster as long as the cluster's centroid is closer than any other. How much
centroids may move before that has to be checked is known when a vector is assigned: the gap between
its distances to the nearest and to the second nearest centroid. Every cluster keeps its vectors in a heap
ordered by that gap, offset by the drift that the cluster had accumulated by then. After each move of the
centroids only the vectors at the top whose gap the drift has used up are taken out and compared with
all centroids again.

Vectors lie in blocks, which are laid out over the cluster once. What travels between rounds are the heaps
(12 bytes a vector), the sums of vectors that changed clusters, and the centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from boxflow.llm.frames import durable

SCALE = 1024
BLOCK_ROWS = 1_024
# Share by which distances are taken as larger than computed, so that rounding never keeps a vector.
ROUNDING = 1e-9
HEAPS = {"keys": "array<double>", "members": "array<int>", "sizes": "array<int>"}


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has exactly ``dimensions`` finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) == dimensions) & finite).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def to_integers(values: np.ndarray) -> np.ndarray:
    """floor(1024 x) of every component; distances between larger ones would not fit 64 bits."""
    whole = np.floor(SCALE * values)
    limit = 2.0**30.5 / np.sqrt(max(1, values.shape[-1]))
    if np.abs(whole).max(initial=0) > limit:
        raise ValueError(f"vector components beyond {limit / SCALE:.0f} can't be clustered exactly")
    return whole.astype(np.int64)


def vector_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The vectors as blocks: ``block``, ``ids``, and their integers in as few bytes as hold them."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, lists = (c.slice(at, BLOCK_ROWS) for c in batch.columns)
                values = to_integers(lists.flatten().to_numpy().reshape(-1, dimensions))
                width = next(w for w in (2, 4, 8) if np.abs(values).max() < 1 << (8 * w - 1))
                rows = [pa.ListArray.from_arrays([0, len(ids)], ids), [width], [values.astype(f"<i{width}").tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(r) if isinstance(r, list) else r for r in rows], ["ids", "width", "data"])

    id_type = vectors.schema["id"].dataType.simpleString()
    found = vectors.select("id", "vector").mapInArrow(of_batches, f"ids array<{id_type}>, width long, data binary")
    return found.select(F.monotonically_increasing_id().alias("block"), "*")


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller of equals), and how much farther the next one is."""
    squares = np.stack([((values - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    clusters = squares.argmin(axis=1)
    if len(centroids) == 1:
        return clusters, np.full(len(values), np.inf)
    first, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].T.astype(np.float64))
    return clusters, second - first - ROUNDING * (second + first)


def rescan(values: np.ndarray, heaps: list[list[tuple[float, int]]] | None, centroids: np.ndarray, drift: np.ndarray) -> tuple[list, np.ndarray]:
    """Assign the vectors whose gap has expired, or all without ``heaps``.

    Returns the heaps, and per cluster what came in less what went out: a sum of vectors, with their count last.
    """
    change = np.zeros((len(centroids), values.shape[1] + 1), np.int64)
    counted = lambda rows: np.append(values[rows].sum(axis=0), len(rows))
    expired = []
    if heaps is None:
        heaps, expired = [[] for _ in centroids], list(range(len(values)))
    else:
        for cluster, heap in enumerate(heaps):
            gone = []
            while heap and heap[0][0] <= drift[cluster]:
                gone.append(heappop(heap)[1])
            if gone:
                change[cluster] -= counted(gone)
                expired += gone
    if expired:
        clusters, gaps = nearest(values[expired], centroids)
        keys = (gaps + drift[clusters]).tolist()
        for cluster in range(len(centroids)):
            came = np.flatnonzero(clusters == cluster).tolist()
            if came:
                change[cluster] += counted([expired[i] for i in came])
                entries = [(keys[i], expired[i]) for i in came]
                if heaps[cluster]:
                    for entry in entries:
                        heappush(heaps[cluster], entry)
                else:
                    heapify(entries)
                    heaps[cluster] = entries
    return heaps, change


def _values(row: dict, dimensions: int) -> np.ndarray:
    return np.frombuffer(row["data"], f"<i{row['width']}").reshape(-1, dimensions).astype(np.int64)


def _heaps(row: dict) -> list[list[tuple[float, int]]] | None:
    if row["sizes"] is None:
        return None
    entries, ends = list(zip(row["keys"], row["members"])), np.cumsum([0, *row["sizes"]])
    return [entries[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time, so that a task holds no more than a batch and a block's numbers."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _next_heaps(centroids: np.ndarray, drift: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        heaps, change = rescan(_values(row, centroids.shape[1]), _heaps(row), centroids, drift)
        keys, members = ([entry[i] for heap in heaps for entry in heap] for i in (0, 1))
        columns = [pa.array([row["block"]]), pa.array([keys], pa.list_(pa.float64())), pa.array([members], pa.list_(pa.int32())),
                   pa.array([[len(h) for h in heaps]], pa.list_(pa.int32())), pa.array([change.ravel().tolist()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["block", "keys", "members", "sizes", "change"])


def _members(id_type: pa.DataType, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, cluster and squared distance of every vector of blocks with heaps."""
    for row in _rows(batches):
        values, clusters = _values(row, centroids.shape[1]), np.empty(len(row["ids"]), np.int32)
        clusters[row["members"]] = np.repeat(np.arange(len(centroids)), row["sizes"])
        columns = [pa.array(row["ids"], id_type), pa.array(clusters), pa.array(((values - centroids[clusters]) ** 2).sum(axis=1))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])


@dataclass(frozen=True)
class Clustering:
    members: DataFrame  # id, cluster, distance (squared)
    centroids: list[list[int]]
    inertia: list[int]  # summed distance per cluster


def cluster_vectors(
    vectors: DataFrame, seed_order: Callable[[Column], Column], clusters: int, rounds: int, dimensions: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Clustering:
    """Lloyd's k-means in whole numbers, with the result of comparing every vector with every centroid in each round.

    Components x count as floor(1024 x). The first centroids are the ``clusters`` vectors whose ids come
    first by ``seed_order`` (equal ones by their components). A round assigns vectors to
    the nearest centroid (the smaller number of equally near ones) and moves each centroid to the floor of
    its members' mean; one without members stays. A last assignment follows.

    Vectors that are null, of another length or not finite in every component are left out. Rows with
    equal ids or vectors count one by one. Fewer vectors than ``clusters`` give as many centroids as there are vectors,
    an empty table none and no members. Components beyond about 185,000 (for 64 dimensions) are an error.
    """
    usable = usable_vectors(vectors.select(id_col, vector_col), id_col, vector_col, dimensions)
    first = [r["vector"] for r in usable.orderBy(seed_order(F.col("id")), "vector").limit(clusters).collect()]
    id_type = usable.schema["id"].dataType
    if not first:
        return Clustering(usable.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], [])
    centroids = to_integers(np.array(first, np.float64))
    drift = np.zeros(len(centroids))
    totals = np.zeros((len(centroids), dimensions + 1), dtype=object)

    blocks = durable(vector_blocks(usable, dimensions))
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    resident = blocks.repartition(parts, "block").persist(StorageLevel.MEMORY_AND_DISK)
    current = resident.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in HEAPS.items()))
    heaps_schema = ", ".join(f"{name} {kind}" for name, kind in {"block": "long", **HEAPS, "change": "array<long>"}.items())
    for step in range(rounds + 1):
        heaps = durable(current.drop("ids").mapInArrow(partial(_next_heaps, centroids, drift), heaps_schema))
        current = resident.join(heaps.drop("change"), "block")
        if step == rounds:
            break
        changes = heaps.select(F.posexplode("change").alias("at", "by")).groupBy("at").agg(F.sum("by").alias("by")).collect()
        for r in changes:
            totals[divmod(r["at"], dimensions + 1)] += r["by"]
        moved = np.array([[int(s) // int(t[-1]) for s in t[:-1]] if t[-1] else c for t, c in zip(totals, centroids.tolist())], np.int64)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(np.float64)) * (1 + ROUNDING)
        drift += [s + np.delete(steps, i).max(initial=0) for i, s in enumerate(steps)]
        centroids = moved
    found = durable(current.mapInArrow(partial(_members, to_arrow_type(id_type), centroids), f"id {id_type.simpleString()}, cluster int, distance long"))
    resident.unpersist()
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return Clustering(found, centroids.tolist(), [sums.get(i, 0) for i in range(len(centroids))])
