"""Token ids of a corpus in ORC files: documents in the order of their ids, each with its place in the whole stream.

ORC suits token ids: integers are stored by run length and bit width, a file's stripes can be read by
different tasks, and row indexes and Bloom filters on the document ids let a reader that wants a few
documents skip the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxflow.llm.bpe import WordBpe, encoder
from boxflow.llm.frames import keyed_text

END_ID = 1
STRIPE_BYTES = 64 << 20
ROW_INDEX_STRIDE = 1_000
FALSE_POSITIVES = 0.01
BATCH_IDS = 1 << 20
BATCH_CHARS = 16 << 20
KNOWN_WORDS = 500_000
# Stretches that may be encoded as one text, with NUL as a word between them: no code point for which the
# tokenizer's own rules are needed, no start of a special token.
PLAIN = re.compile("[\x01-;=-\u012f\u0131-\u017f]*")


class ColumnBpe(WordBpe):
    """Encodes a column of texts at a time: tokens never cross white space, so each different stretch between is encoded once."""

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids start and end; null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        stretches = split.flatten().dictionary_encode()
        found = self._encode_stretches(stretches.dictionary.to_pylist()).take(stretches.indices)
        starts = split.offsets.to_numpy() - split.offsets[0].as_py()
        return found.flatten().to_numpy(), found.offsets.to_numpy()[starts]

    def _encode_stretches(self, stretches: list[str]) -> pa.ListArray:
        plain = np.fromiter((PLAIN.fullmatch(s) is not None for s in stretches), bool, len(stretches))
        others = encoder(self.path).encode_batch([s for s, is_plain in zip(stretches, plain) if not is_plain])
        words = self.latin.findall(" \0 ".join(s for s, is_plain in zip(stretches, plain) if is_plain).lower() + " \0")
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        self._learn_together({"\0", *words} - self.known.keys())
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        marks = ids == np.frombuffer(self.known["\0"], np.int32)
        ends = np.flatnonzero(marks)[: plain.sum()] - np.arange(plain.sum())
        lengths = np.empty(len(stretches), np.int64)
        lengths[plain], lengths[~plain] = np.diff(ends, prepend=0), [len(o) // 4 for o in others]
        lists = [np.r_[0, np.cumsum(lengths[of])].astype(np.int32) for of in (plain, ~plain)]
        values = ids[~marks], np.frombuffer(b"".join(others), np.int32)
        both = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(o), pa.array(v)) for o, v in zip(lists, values)])
        place = np.empty(len(stretches), np.int64)
        place[np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]] = np.arange(len(stretches))
        return both.take(pa.array(place))


    @cached_property
    def ends_word(self) -> np.ndarray:
        """Which ids stand for the end of a word."""
        return np.array([token.endswith(self.word_end) for token in self.tokens])

    def _learn_together(self, words: set[str]) -> None:
        """Encode new words in one call; where one ends shows in its last id."""
        pieces = {w: w.translate(self.letters) for w in words}
        short = [w for w, piece in pieces.items() if len(piece) <= self.leaf_chars]
        ids = np.array(self.last.encode([pieces[w] for w in short], is_pretokenized=True, add_special_tokens=False).ids if short else [], np.uint32)
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        encoded = ids.tobytes()
        self.known.update(zip(short, (encoded[a:b] for a, b in zip([0, *ends], ends))))
        self._learn(words.difference(short))


@lru_cache(maxsize=1)
def column_encoder(tokenizer_path: str) -> ColumnBpe:
    """One encoder per Python worker."""
    return ColumnBpe(tokenizer_path)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with texts of about ``BATCH_CHARS`` bytes, or a single longer one."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    cuts = np.flatnonzero(np.diff(sizes // BATCH_CHARS)) + 1
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if low < high:
            yield batch.slice(low, high - low)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", stripe_bytes: int = STRIPE_BYTES
) -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``, as ORC files at ``path``.

    Documents are in ascending order of their ids (null first; rows of one id in the order of a hash
    of their texts), within files and from file to file. A row holds ``doc_id``, ``ids``, their number
    ``n_tokens``, its file's number ``part`` and ``before``, the ids that precede it in that file. Null
    and empty texts have the end id only. Rows that share an id are spread over files like any others.
    ``path`` must be new; an empty table gives files without rows.
    """
    rows = keyed_text(docs, id_col, text_col)
    order = ("id", "tie", "row")
    placed = rows.select("*", F.xxhash64("text").alias("tie"), F.monotonically_increasing_id().alias("row")).repartitionByRange(*order).sortWithinPartitions(*order)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, before = column_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in _by_size(batch):
                ids, ends = bpe.encode_column(rows.column("text"))
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                for low, high in _bounded(ends):
                    lists = pa.ListArray.from_arrays(pa.array(ends[low : high + 1] - ends[low], pa.int32()), pa.array(ids[ends[low] : ends[high]], pa.int32()))
                    numbers = [pa.array(n, t) for n, t in (([part] * (high - low), pa.int32()), (before + ends[low:high], pa.int64()), (np.diff(ends[low : high + 1]), pa.int64()))]
                    yield pa.RecordBatch.from_arrays([rows.column("id").slice(low, high - low), *numbers, lists], ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(ends[-1])

    id_type = rows.schema["id"].dataType.simpleString()
    encoded = placed.select("id", "text").mapInArrow(of_partition, f"doc_id {id_type}, part int, before long, n_tokens long, ids array<int>")
    layout = {
        "orc.compress": "ZSTD",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": FALSE_POSITIVES,
    }
    encoded.write.options(**layout).orc(path)


def _bounded(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``BATCH_IDS`` ids at most, or of one row that alone has more."""
    low = 0
    while low < len(ends) - 1:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + BATCH_IDS, "right")) - 1)
        yield low, high
        low = high


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Starts come from the files' totals, for which only the number columns are read. A filter on
    ``doc_id`` reaches the files, where indexes and Bloom filters leave out what can't match. With
    ``checksums``, ``ids_crc32`` (the CRC-32 of the ids as little-endian 32-bit numbers) stands in place of the ids.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    found = _with_checksum(rows) if checksums else rows
    # One row of two numbers per file: small enough to send everywhere, whatever the corpus.
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", found.columns[-1])


def _with_checksum(rows: DataFrame) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends, values = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            found = [crc32(values[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "part", "before", "n_tokens", "ids").mapInArrow(of_batches, f"doc_id {id_type}, part int, before long, n_tokens long, ids_crc32 long")
