"""Quality score of texts: gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.boosted_trees import BoostedTrees, fit_trees
from lodestar.llm.labels import fold, labelled_texts
from lodestar.llm.textarrays import mix, span_hashes, text_chunks, word_spans
from lodestar.sources.tables import read_table

MOST_LABELLED = 12_000
"""Labelled documents of each class to learn from."""

_KINDS = np.zeros(256, dtype=np.int64)
"""Kind of every byte: other letters and signs of UTF-8, lower case, upper case, digit, white space, line end, stop, mark, symbol."""
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 1, 2, 3
_KINDS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]], _KINDS[0x0A] = 4, 5
_KINDS[[ord(c) for c in ".,;:'\"-()"]] = 6
_KINDS[[ord(c) for c in "!?"]] = 7
_KINDS[[ord(c) for c in "#*$%&|<>@~^_=+/\\{}[]`"]] = 8
KINDS = 9


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of every row, and how often its most frequent one occurs."""
    keys, first, counts = np.unique(hashes ^ mix(rows.astype(np.uint64)), return_index=True, return_counts=True)
    most = np.zeros(n, dtype=np.int64)
    np.maximum.at(most, rows[first], counts)
    return np.bincount(rows[first], minlength=n), most


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text: length, shares of kinds of characters, word lengths, repetition of words, triples and lines."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    kinds = np.bincount(np.repeat(np.arange(n) * KINDS, np.diff(offsets)) + _KINDS[data], minlength=n * KINDS).reshape(n, KINDS)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    row = np.repeat(np.arange(n), words)
    hashes = span_hashes(data, starts, ends)
    distinct, most = _distinct(row, hashes, n)
    triple = hashes[:-2] * np.uint64(3) + mix(hashes[1:-1]) * np.uint64(5) + mix(mix(hashes[2:])) if len(hashes) > 2 else hashes[:0]
    inside = row[2:] == row[:-2] if len(hashes) > 2 else np.zeros(0, bool)
    triples, _ = _distinct(row[:-2][inside], triple[inside], n) if inside.any() else (np.zeros(n, np.int64), None)
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = np.where(data[line_ends - 1] == 0x0A, line_ends - 1, line_ends) if len(line_ends) else line_ends
    filled = line_ends > line_starts
    line_row = np.searchsorted(offsets, line_starts[filled], side="right") - 1
    lines = np.bincount(line_row, minlength=n)
    distinct_lines, _ = _distinct(line_row, span_hashes(data, line_starts[filled], line_ends[filled]), n)
    length = np.bincount(row, ends - starts, n)
    square = np.bincount(row, (ends - starts).astype(float) ** 2, n)
    count = np.maximum(words, 1)
    mean = length / count
    return np.column_stack([np.log1p(size), np.log1p(words), kinds / size[:, None], mean, np.sqrt(np.maximum(square / count - mean**2, 0)),
                            distinct / count, most / count, 1 - triples / np.maximum(words - 2, 1), 1 - distinct_lines / np.maximum(lines, 1),
                            words / np.maximum(lines, 1), kinds[:, 6:].sum(axis=1) / count])


def statistics_table(texts: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` and an array `statistics` for each row's `text`."""
    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(len(keep))):
                found = document_statistics(data, offsets)
                column = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.record_batch([*(c.slice(first, end - first) for c in batch.columns[:-1]), column], [*keep, "statistics"])

    return texts.select(*keep, "text").mapInArrow(compute, f"{schema}, statistics array<double>")


def fit_quality(texts: DataFrame) -> BoostedTrees | None:
    """Fit to the `text` and `label` of a bounded sample; None without examples of both classes."""
    rows = statistics_table(texts, ["id", "label"]).toPandas().sort_values("id", kind="stable")
    if rows["label"].nunique() < 2:
        return None
    return fit_trees(np.stack(rows["statistics"]), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and a `score` from 0 to 1, higher for better texts.

    Null texts count as empty and get a score like any other. Without a model every score is
    0.5. Repeated rows and null ids pass through; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                found = model.probabilities(document_statistics(data, offsets)) if model else np.full(end - first, 0.5)
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(found)], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that has seen three of four folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_quality(labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out, MOST_LABELLED))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
