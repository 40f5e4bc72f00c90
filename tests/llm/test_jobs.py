"""Every job on tables with nulls and repeated rows: one row per input row, in the stated columns."""

from __future__ import annotations

import pytest

from boxflow.llm import jobs

COLUMNS = {
    "repeated_passages": "doc_id n_bytes n_removed n_spans kept_sha256",
    "page_archives": "page_id payload_bytes payload_digest record_type refers_to",
    "document_quality": "doc_id held_out score predicted",
    "licence_notices": "doc_id n_notices licence dice licences",
    "near_duplicates": "doc_id fingerprint component_id",
    "document_secrets": "doc_id n_assign n_access n_hex base_sha256 spans",
    "document_tokens": "doc_id n_tokens ids_sha256 decoded_sha256",
    "benchmark_leaks": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "document_toxicity": "doc_id held_out score predicted",
    "document_rules": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept character_distance word_distance",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_per_input_row(spark, odd_tables, name):
    found = getattr(jobs, name)(spark, odd_tables)
    table = "pages" if name == "page_archives" else "documents"
    assert found.columns == COLUMNS[name].split()
    assert found.count() == spark.read.parquet(f"{odd_tables}/{table}.parquet").count()
