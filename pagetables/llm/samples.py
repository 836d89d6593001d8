"""Bounded samples of labelled texts, for models trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, longest: int) -> DataFrame:
    """Columns text and label of at most rows documents of at most longest bytes, the same ones on every run.

    labels has doc_id and label. Rows with a null in either, or without a document, are left out.
    The sample's ids are at most rows, so they are broadcast to the scan of the documents.
    """
    order = F.xxhash64(F.col("doc_id"))
    chosen = labels.select("doc_id", "label").dropna().distinct().orderBy(order, "doc_id", "label").limit(rows)
    return (
        docs.select("doc_id", F.col("text").alias("text"))
        .filter(F.octet_length("text") <= longest)
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label")
    )
