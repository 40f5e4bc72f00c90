"""Token files: order, places in the stream, and reading only what is asked for."""

from __future__ import annotations

import random
from glob import glob
from tempfile import mkdtemp
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import orc
from tokenizers import Tokenizer

from boxflow.llm.bpe import default_tokenizer
from boxflow.llm.token_files import ColumnBpe, read_token_files, write_token_files


def write(docs, **options) -> str:
    path = f"{mkdtemp(prefix='boxflow-tokens-')}/files"
    write_token_files(docs, path, default_tokenizer(), **options)
    return path


def test_documents_lie_in_order_with_their_places(spark, texts):
    rows = ["Two words", None, "", "x" * 3_000, "Größe 12, naïve!", "a\x1fb\x85c", "nul \0 \0x", "<|endoftext|> <|ENDOFTEXT|> a<b", "İstanbul Ελλάδα naïve", "same", "same", " \n"] + [f"text number {i}" for i in range(50)]
    path = write(texts(spark, rows).repartition(4))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected, start = [], 0
    for i, text in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    files = read_token_files(spark, path)
    assert [tuple(r) for r in files.orderBy("doc_id").collect()] == expected
    checked = {r["doc_id"]: r["ids_crc32"] for r in read_token_files(spark, path, checksums=True).collect()}
    assert checked == {i: crc32(np.array(ids, "<u4").tobytes()) for i, _, _, ids in expected}


def test_columns_are_encoded_like_single_texts():
    rng = random.Random(3)
    parts = ["a", "B", "é", "'t", "7", "\0", "\n", "\t ", "\x1c", "\xa0", "<", "|>", "<|endoftext|>", "Σ", "中", "İ", "!?", " ", " ", "word", "x" * 300]
    rows = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1_500))]
    ids, ends = ColumnBpe(default_tokenizer()).encode_column(pa.array(rows)[1:])
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [tokenizer.encode(r, add_special_tokens=False).ids for r in rows[1:]]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == expected


def test_rows_of_one_id_follow_each_other(spark):
    rows = [(None, "first"), (7, "a b"), (7, "a b"), (7, "c"), (3, "d e f")] * 20
    files = read_token_files(spark, write(spark.createDataFrame(rows, "doc_id long, text string")))
    found = [(r["doc_id"], r["start"], r["n_tokens"]) for r in files.orderBy("start").collect()]
    assert [d for d, _, _ in found] == [None] * 20 + [3] * 20 + [7] * 60
    assert all(a + n == b for (_, a, n), (_, b, _) in zip(found, found[1:]))


def test_filters_on_ids_reach_the_files(spark, texts):
    path = write(texts(spark, [f"{i} {i * i} {i * 7919}" for i in range(12_000)]).coalesce(1), stripe_bytes=20_000)
    assert max(orc.ORCFile(f).nstripes for f in glob(f"{path}/*.orc")) > 1
    one = read_token_files(spark, path).where("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in one._jdf.queryExecution().toString()
    assert one.count() == 1


def test_no_documents(spark, texts):
    assert read_token_files(spark, write(texts(spark, []))).count() == 0
