"""Prepare a corpus for training: filter, de-duplicate and pack `documents` in a fixed order.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the
columns of `documents`; the last one returns packed sequences. `run` writes every stage's
result as Parquet and reads it again for the next one.

Every stage takes tables of any size, empty ones too, with any further columns. A null text counts
as an empty one and stays null; documents without an id stay, and are never anyone's duplicate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.line_dedup import remove_repeated_lines
from lodestar.llm.ngram_join import near_duplicate_groups
from lodestar.llm.packing import pack_documents
from lodestar.llm.passages import remove_passages, repeated_passages
from lodestar.llm.storage import stored
from lodestar.llm.toxicity import learn_toxicity, score_toxicity
from lodestar.sources.tables import read_table

TOXIC = 0.5
TOKENIZER = "byte_bpe_50k.json"


def _with_length(docs: DataFrame) -> DataFrame:
    """`n_chars` as the length of the text that is left."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model of the table `labels`; all of them if it has no labels."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    places = {c: f"column_{i}" for i, c in enumerate(docs.columns)}  # the documents may have a column named score
    scored = score_toxicity(docs.withColumnsRenamed(places), model, list(places.values()), places["text"])
    return scored.where(F.col("score") < TOXIC).select(*[F.col(place).alias(c) for c, place in places.items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has (by id, then place); a text may end up empty."""
    return _with_length(remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; of rows that repeat an id, one."""
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)
    extra = stored(near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of 50 or more words that an earlier one has."""
    return _with_length(remove_passages(docs, repeated_passages(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences, each document beside lexically close ones."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in a folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
