"""Ready-made jobs of the text operators over a folder of tables.

Each takes the session and the folder that holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as Parquet, reads its whole table and returns one row per document, page or embedding.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxflow.llm.bpe import default_tokenizer, encode_texts
from boxflow.llm.centroids import cluster_vectors
from boxflow.llm.conversations import COUNTS, audit_conversations, conversation_digests, repaired_turns
from boxflow.llm.decontaminate import find_benchmark_passages
from boxflow.llm.frames import durable
from boxflow.llm.licences import scan_licences
from boxflow.llm.quality import fit_quality, text_statistics
from boxflow.llm.repeats import remove_repeats
from boxflow.llm.rules import quality_rules
from boxflow.llm.secret_scan import BASE_KINDS, scan_secrets
from boxflow.llm.simhash import simhash_groups
from boxflow.llm.token_files import read_token_files, write_token_files
from boxflow.llm.toxicity import fit_toxicity, score_toxicity
from boxflow.llm.warc import archive_pages
from boxflow.session import new_work_path
from boxflow.sources.tables import read_table

GOOD_QUALITY = 0.7
TOXIC = 0.5
N_CLUSTERS, CLUSTER_ROUNDS, DIMENSIONS, CLUSTER_SEED = 8, 10, 64, 3


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur elsewhere too."""
    found = remove_repeats(read_table(spark, folder, "documents"), keep_bytes=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, equal pages stored once."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = archive_pages(pages, keep_payload=False)
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the labels of the held-out fold."""
    held_out = fold("doc_id", 4) == 2
    statistics = durable(text_statistics(read_table(spark, folder, "documents")))
    model = fit_quality(statistics, read_table(spark, folder, "labels").where(~held_out))
    scored = statistics.select(F.col("id").alias("doc_id"), model.score().alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, the most similar notice first."""
    found = scan_licences(read_table(spark, folder, "documents"))
    best = F.array_sort("notices", lambda a, b: F.when(a["dice"] > b["dice"], -1).when(a["dice"] < b["dice"], 1).otherwise(a["first"] - b["first"]))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("notices").cast("long").alias("n_notices"),
        F.get(best, F.lit(0))["licence"].alias("licence"),
        F.get(best, F.lit(0))["dice"].alias("dice"),
        F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    grouped = simhash_groups(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return grouped.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Length and digests of every document's tokens, and of the text they decode to."""
    found = encode_texts(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer(), digests=True)
    return found.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of the held-out fold."""
    held_out = fold("doc_id", 5) == 0
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether it looks like its language."""
    return quality_rules(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def token_archive(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document lies in the corpus written as one stream of token ids, read back from its files."""
    path = new_work_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path or default_tokenizer())
    return read_token_files(spark, path, checksums=True)


def conversation_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of the conversations ``conv_ids`` (column ``conv_id``), those without turns included."""
    audits = durable(audit_conversations(turns))
    digests = conversation_digests(repaired_turns(turns, audits))
    found = conv_ids.select(F.col("conv_id").alias("conv")).unionByName(audits, True).unionByName(digests, True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in COUNTS]
    nothing = sha256(b"").hexdigest()
    return found.groupBy(F.col("conv").alias("conv_id")).agg(*counts, F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.coalesce(F.max("sha256"), F.lit(nothing)).alias("repaired_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, and how tight its cluster and all of them are."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"), lambda i: F.sha2(F.concat_ws(":", F.lit(CLUSTER_SEED), i), 256), N_CLUSTERS, CLUSTER_ROUNDS, DIMENSIONS)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))

    return found.members.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster(found.inertia, "long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
