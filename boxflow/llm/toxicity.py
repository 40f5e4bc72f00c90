"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.llm.frames import keyed_text
from boxflow.sources.tables import store_once

NGRAM_CHARS = (5, 7)
BUCKET_BITS = 20
MIN_DOCS = 5
OWN_WEIGHTS = 4_000
MAX_ROWS = 16_000
SMOOTHING = 1.0
POWER_STEPS = 20


def ngram_buckets(text: str | None, sizes: tuple[int, ...] = NGRAM_CHARS) -> np.ndarray:
    """Bucket of every character n-gram of a text, repeats included.

    Case is ignored and the text is read as if a blank stood at both ends.
    """
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for size in sizes:
        n = max(0, len(chars) - size + 1)
        code = np.full(n, size, np.uint32)
        for i in range(size):
            code *= np.uint32(0x9E3779B1)
            code ^= chars[i : i + n]
        code *= np.uint32(0x85EBCA6B)
        code ^= code >> np.uint32(15)
        code *= np.uint32(0xC2B2AE35)
        found.append(code >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


@dataclass
class NgramModel:
    """Linear model over the n-grams present in a text; ``weights`` holds one number per bucket."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...] = NGRAM_CHARS

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        return table


def _bucket_counts(rows: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """In how many rows each ``bucket`` occurs (``n``), and in how many of label 1 (``hits``).

    Each task counts its own rows first, so no more than one number per bucket and task is shuffled.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                buckets = np.unique(ngram_buckets(text.as_py(), sizes))
                counts[0, buckets] += 1
                counts[1, buckets] += label
        found = np.flatnonzero(counts[0])
        for part in np.split(found, range(100_000, len(found), 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *map(pa.array, counts[:, part])], ["bucket", "n", "hits"])

    counted = rows.select("label", "text").mapInArrow(of_batches, "bucket int, n bigint, hits bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))


def _fit_weights(row: np.ndarray, feature: np.ndarray, scale: np.ndarray, labels: np.ndarray, size: int, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression of ``labels`` by accelerated gradient descent.

    ``row``, ``feature`` (below ``size``) and ``scale`` list the features that aren't zero.
    """
    n = len(labels)
    # The steepest curvature, by power iteration, gives a step that descends.
    way, curvature = np.ones(size), 0.0
    for _ in range(POWER_STEPS):
        way /= np.linalg.norm(way) or 1.0
        way = np.bincount(feature, np.bincount(row, way[feature] * scale, n)[row] * scale, size) / n
        curvature = np.linalg.norm(way)
    rate = 1 / ((1.2 * curvature + 1) / 4 + penalty / n)
    weights, intercept = np.zeros(size), 0.0
    pace, pace_intercept = weights.copy(), 0.0
    for _ in range(steps):
        ahead, ahead_intercept = weights + 0.9 * pace, intercept + 0.9 * pace_intercept
        margin = np.bincount(row, ahead[feature] * scale, n) + ahead_intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        gradient = np.bincount(feature, error[row] * scale, size) + penalty * ahead / n
        pace = 0.9 * pace - rate * gradient
        pace_intercept = 0.9 * pace_intercept - rate * error.sum()
        weights, intercept = weights + pace, intercept + pace_intercept
    return weights, intercept


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sizes: tuple[int, ...] = NGRAM_CHARS,
    max_rows: int = MAX_ROWS,
    own_weights: int = OWN_WEIGHTS,
    penalty: float = 1.0,
    steps: int = 300,
) -> NgramModel:
    """Learn from labelled documents.

    ``labels``: ``id_col`` and ``label_col`` (0 or 1; rows with null in either are left out). At most
    ``max_rows`` labelled rows are used, chosen by a hash of their id. Each n-gram's feature is its
    presence times the log ratio of its smoothed shares in the two classes. Every n-gram of at least
    ``MIN_DOCS`` rows has a weight: the ``own_weights`` that tell the classes apart best one each, and all others,
    too rare to learn one each from, share one. Without rows of both classes every text
    gets the same score: the share of toxic labels, or 0.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    # The texts are kept, not their n-grams, which take many times the room and are quickly found again.
    rows = store_once(keyed_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("label", "text"), "labelled")
    totals = dict(rows.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = np.clip(toxic / max(1, toxic + clean), 1e-6, 1 - 1e-6)
        return NgramModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))), sizes)
    # Smoothing by the classes' own shares keeps the ratio of n-grams that tell nothing at zero.
    share = toxic / (toxic + clean)
    ratio = F.log((F.col("hits") + SMOOTHING * share) / toxic) - F.log((F.col("n") - F.col("hits") + SMOOTHING * (1 - share)) / clean)
    known = (
        _bucket_counts(rows, sizes)
        .where(F.col("n") >= MIN_DOCS)
        .select("bucket", ratio.cast("float").alias("ratio"), (F.abs(ratio) * F.sqrt("n")).cast("float").alias("strength"))
        .toArrow()
    )  # one row of 12 bytes per bucket at most
    buckets, ratios, strength = (known.column(name).to_numpy() for name in ("bucket", "ratio", "strength"))
    order = np.lexsort((buckets, -strength))
    buckets, ratios = buckets[order], ratios[order]
    own = min(own_weights, len(buckets))
    number, rest = np.full(1 << BUCKET_BITS, -1, np.int32), np.zeros(1 << BUCKET_BITS, np.float32)
    number[buckets[:own]] = np.arange(own)
    rest[buckets[own:]] = ratios[own:]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, others = [], []
            for text in batch.column("text"):
                buckets = np.unique(ngram_buckets(text.as_py(), sizes))
                numbers = number[buckets]
                features.append(numbers[numbers >= 0])
                others.append(rest[buckets].sum(dtype=np.float64))
            columns = [batch.column("label"), pa.array(features, pa.list_(pa.int32())), pa.array(others, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "features", "others"])

    sample = rows.mapInArrow(of_batches, "label int, features array<int>, others double").toArrow()
    lists, others = sample.column("features").combine_chunks(), sample.column("others").to_numpy()
    n, spread = len(others), float(np.sqrt(np.mean(others**2))) or 1.0
    feature = np.concatenate([lists.flatten().to_numpy(), np.full(n, own)])
    row = np.concatenate([np.repeat(np.arange(n), lists.value_lengths().to_numpy()), np.arange(n)])
    scale = np.concatenate([ratios[feature[:-n]], others / spread])
    weights, intercept = _fit_weights(row, feature, scale, sample.column("label").to_numpy(), own + 1, penalty, steps)
    shared = np.full(len(buckets) - own, weights[own] / spread)
    return NgramModel(buckets, np.concatenate([weights[:own], shared]) * ratios, intercept, sizes)


def score_toxicity(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text; null counts as empty."""
    rows = keyed_text(docs, id_col, text_col)
    table = rows.sparkSession.sparkContext.broadcast(model.table())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = table.value
        used = weights != 0
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for i, text in enumerate(batch.column("text")):
                buckets = ngram_buckets(text.as_py(), model.sizes)
                margin = model.intercept + weights[np.unique(buckets[used[buckets]])].sum(dtype=np.float64)
                scores[i] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, score double")
