"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.session import shared_folder


def durable(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so neither a second use nor a lost executor
    repeats the work before it.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``id`` and ``text``: other columns can't clash with an operator's own."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
