"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import stored

MOST_BROADCAST_LABELS = 4_000_000
"""Labels are sent to all executors up to this number (about 200 MB), else joined by a shuffle."""


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, most_per_class: int | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Text and `label` (0 or 1) of labelled documents: all, or at most `most_per_class` of each class, chosen by a hash of the id.

    Rows without id or label are left out; of repeated labels the smallest counts. The list of
    ids is broadcast unless it is very long; texts are then read where they lie.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).withColumnRenamed("id", id_column).where(learn_from)
    rows = rows.groupBy(F.col(id_column).alias("id")).agg(F.min("label").alias("label"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if most_per_class is None:
        rows = stored(rows)
        return texts.join(F.broadcast(rows) if rows.count() <= MOST_BROADCAST_LABELS else rows, "id").select("id", "text", "label")
    order = [F.xxhash64("id"), F.col("id")]
    chosen = [rows.where(F.col("label") == c).orderBy(*order).limit(most_per_class) for c in (0, 1)]
    return texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "text", "label")
