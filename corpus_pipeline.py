"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow.llm.bpe import default_tokenizer, encode_texts
from boxflow.llm.decontaminate import remove_benchmark_passages
from boxflow.llm.frames import durable
from boxflow.llm.quality import fit_quality, text_statistics
from boxflow.llm.secret_scan import redact_secrets
from boxflow.llm.simhash import simhash_groups
from boxflow.session import new_work_path
from boxflow.sources.tables import read_table

MIN_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from all labels, does not reject."""
    statistics = durable(text_statistics(docs))
    model = fit_quality(statistics, read_table(spark, sf_dir, "labels"))
    rejected = statistics.where(model.score() < MIN_QUALITY).select(F.col("id").alias("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies; rows repeated under one id and rows without an id count like any others."""
    row = "_".join(["row", *docs.columns])  # longer than the name of any column
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    extra = simhash_groups(numbered, row).where("id <> component").select(F.col("id").alias(row))
    return numbered.join(extra, row, "left_anti").select(docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages they share with the benchmark."""
    return with_length(remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by a mark."""
    return with_length(redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    encoded = encode_texts(docs, default_tokenizer())
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` (where present) brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark", cut_benchmark_text),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it stored."""
    folder = new_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
