"""Which rows the filtering stages keep, on documents made up for the tests."""

from __future__ import annotations

from corpus_pipeline import drop_near_copies


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    same = "The ship left the port at dawn with two hundred boxes on board."
    rows = [(1, same), (1, same), (2, same.upper()), (None, same), (None, "Another text about cranes and yards."), (None, None), (7, ""), (8, "Rain.")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    kept = drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert sorted((r["text"] or "").lower() for r in kept) == ["", "another text about cranes and yards.", "rain.", same.lower()]
