"""Best documents for every query text by an integer BM25 score: a sharded inverted index searched with block maxima.

Tasks build one index for each shard of the documents: for every term that a query asks for, its
postings in compressed blocks, and beside each block the best it can hold. The search of a shard goes
through a query's lists from the highest bound to the lowest. While a document that only the remaining
lists hold could still enter the result, lists are read whole: they are essential. After that, only
documents met so far can win; the other lists are asked about those alone, and a block is
decompressed only if its bound leaves one of its documents a chance. All bounds are upper limits, so
the result is exact. Each shard returns its best documents, and Spark merges them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.llm.textarrays import LOWER, span_hashes, text_chunks, word_spans
from lodestar.sources.tables import read_table

MOST_QUERY_TERMS = 1_000_000
"""Terms of all queries that are searched together; larger sets of queries are dealt into several runs."""
BLOCK = 128
SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 4_000_000
TF_LEVELS = np.array([1, 2, 4])
"""A block is bounded by the shortest document and the highest count at each of these levels of term counts."""

# Letters and digits of ASCII and every other character stay, in lower case; all else separates terms.
TERM_BYTES = np.where(np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), LOWER, 32).astype(np.uint8)

SHARD_SCHEMA = ("docs bigint, tokens bigint, doc_ids binary, lengths binary, terms array<int>, sizes array<int>, blocks binary, bounds binary, postings binary")
FOUND_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: the first row, the 64-bit hashes of all terms, and each row's number of terms."""
    for first, _, data, offsets in text_chunks(column):
        data = TERM_BYTES[data]
        starts, ends, rows = word_spans(data, offsets)
        yield first, span_hashes(data, starts, ends), np.diff(rows)


def query_terms(queries: DataFrame, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The different terms of every query: item_id, term. Queries without id or text have none."""
    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = np.asarray(batch.column(0))
            for first, hashes, counts in text_terms(batch.column(1)):
                owners = np.repeat(items[first : first + len(counts)], counts)
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(hashes.view(np.int64))], ["item_id", "term"])

    rows = queries.select(F.col(item_column).cast("bigint").alias("item_id"), F.col(text_column).cast("string").alias("text")).where("item_id is not null")
    return rows.mapInArrow(terms, "item_id bigint, term bigint").distinct()


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight: it grows with tf and falls with the length."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * norm)


def build_shards(vocabulary: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks: documents (id, text) to index shards, for the terms of a sorted vocabulary of hashes."""
    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, lengths, counts, terms, tfs = (np.concatenate(x) for x in zip(*parts))
        docs = np.repeat(np.arange(len(ids)), counts)
        by_term = np.argsort(terms, kind="stable")
        terms, docs, tfs = terms[by_term], docs[by_term].astype(np.uint16), tfs[by_term].astype(np.uint32)
        heads = np.flatnonzero(np.diff(terms, prepend=-1))
        sizes = np.diff(heads, append=len(terms))
        pieces = -(-sizes // BLOCK)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins = np.repeat(heads, pieces) + place * BLOCK
        ends = np.minimum(begins + BLOCK, np.repeat(heads + sizes, pieces))
        bounds = np.zeros((len(TF_LEVELS), 2, len(begins)), np.int64)
        if len(begins):
            level = np.searchsorted(TF_LEVELS, tfs, side="right") - 1
            for i in range(len(TF_LEVELS)):
                at = level == i
                bounds[i] = np.maximum.reduceat(np.where(at, tfs, 0), begins), np.minimum.reduceat(np.where(at, lengths[docs], np.iinfo(np.int64).max), begins)
        packed = [zlib.compress(docs[a:b].tobytes() + tfs[a:b].tobytes(), 1) for a, b in zip(begins.tolist(), ends.tolist())]
        offsets = np.cumsum([0] + [len(p) for p in packed])
        last = docs[ends - 1] if len(ends) else np.zeros(0, np.uint16)
        blocks = np.stack([last.astype(np.int64), ends - begins, offsets[:-1], offsets[1:]])
        row = [int((lengths > 0).sum()), int(lengths.sum()), ids.tobytes(), lengths.tobytes(), terms[heads].tolist(), sizes.tolist(),
               blocks.tobytes(), bounds.tobytes(), b"".join(packed)]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, docs, postings = [], 0, 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, hashes, counts in text_terms(batch.column(1)):
                for at in range(0, len(counts), SHARD_DOCS // 2):
                    some = counts[at : at + SHARD_DOCS // 2]
                    begin = int(counts[:at].sum())
                    found = hashes[begin : begin + int(some.sum())]
                    term = np.searchsorted(vocabulary, found)
                    asked = np.append(vocabulary, np.uint64(0))[term] == found if len(vocabulary) else np.zeros(len(found), bool)
                    keys, tf = np.unique(np.repeat(np.arange(len(some)), some)[asked] * len(vocabulary) + term[asked], return_counts=True)
                    doc, term = np.divmod(keys, max(len(vocabulary), 1))
                    if parts and (docs + len(some) > SHARD_DOCS or postings + len(keys) > SHARD_POSTINGS):
                        yield shard(parts)
                        parts, docs, postings = [], 0, 0
                    parts.append((ids[first + at : first + at + len(some)], some.astype(np.int64), np.bincount(doc, minlength=len(some)), term, tf))
                    docs, postings = docs + len(some), postings + len(keys)
        if parts:
            yield shard(parts)

    return build


class Shard:
    """One shard of the index, with the weights and lengths of the whole collection applied to its bounds."""

    def __init__(self, row: dict, weights: np.ndarray, all_docs: int, all_tokens: int):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.norm = self._norms(np.frombuffer(row["lengths"], np.int64), all_docs, all_tokens)
        self.last, self.count, self.begin, self.end = np.frombuffer(row["blocks"], np.int64).reshape(4, -1)
        sizes = np.asarray(row["sizes"], np.int64)
        self.lists = {}
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.postings = row["postings"]
        bounds = np.frombuffer(row["bounds"], np.int64).reshape(len(TF_LEVELS), 2, -1)
        best = [np.where(tf > 0, impact(tf, self._norms(np.where(tf > 0, length, 0), all_docs, all_tokens)), 0) for tf, length in bounds]
        self.best = np.maximum.reduce(best)
        first = 0
        for term, pieces in zip(row["terms"], (-(-sizes // BLOCK)).tolist()):
            if weights[term] > 0:
                self.lists[term] = (first, first + pieces, int(weights[term]), int(self.best[first : first + pieces].max()) * int(weights[term]))
            first += pieces

    @staticmethod
    def _norms(lengths: np.ndarray, all_docs: int, all_tokens: int) -> np.ndarray:
        return 10 + (90 * lengths * all_docs) // all_tokens

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what its term adds to each; kept for the other queries of this shard."""
        if i not in self.decoded:
            n, raw = int(self.count[i]), zlib.decompress(self.postings[self.begin[i] : self.end[i]])
            docs = np.frombuffer(raw, np.uint16, n).astype(np.int64)
            self.decoded[i] = docs, impact(np.frombuffer(raw, np.uint32, n, 2 * n).astype(np.int64), self.norm[docs])
        return self.decoded[i]

    def search(self, terms: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, equal scores by ascending id."""
        lists = sorted((self.lists[t] for t in terms if t in self.lists), key=lambda found: -found[3])
        rest = np.cumsum([0] + [found[3] for found in reversed(lists)])[::-1]
        scores, place, least = np.zeros(len(self.doc_ids), np.int64), 0, 1
        while place < len(lists) and rest[place] >= least:  # essential: an unseen document could still enter
            first, end, weight, _ = lists[place]
            for i in range(first, end):
                docs, adds = self.block(i)
                scores[docs] += weight * adds
            place += 1
            least = self._least(scores, k)
        met = np.flatnonzero(scores + rest[place] >= least) if least > 1 else np.flatnonzero(scores)
        met = met[scores[met] > 0]
        for place in range(place, len(lists)):
            first, end, weight, _ = lists[place]
            at = first + np.searchsorted(self.last[first:end], met)
            inside = at < end
            bound = np.where(inside, self.best[np.minimum(at, end - 1)] * weight, 0)
            alive = scores[met] + bound + rest[place + 1] >= least
            met, at, inside = met[alive], at[alive], inside[alive]
            for i in np.unique(at[inside]).tolist():
                docs, adds = self.block(i)
                scores[docs] += weight * adds
            least = max(least, self._least(scores[met], k))
        met = met[scores[met] >= least]
        best = met[np.lexsort((self.doc_ids[met], -scores[met]))[:k]]
        return self.doc_ids[best], scores[best]

    @staticmethod
    def _least(scores: np.ndarray, k: int) -> int:
        """The k-th highest score so far: a lower limit for what a result needs."""
        return max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else 1


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """The k best documents for every query: item_id, rank, doc_id, score.

    Equal scores stand by ascending document id; documents without a common term aren't listed, so a
    query can have fewer than k rows or none. Rows that repeat a document are ranked as they are, rows
    that repeat an item's id add their terms to it. Null texts have no terms; rows without id are left out.
    """
    spark = docs.sparkSession
    asked = stored(query_terms(queries, item_column, query_column))
    runs = max(1, math.ceil(asked.count() / MOST_QUERY_TERMS))
    texts = docs.select(F.col(doc_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    found = spark.createDataFrame([], FOUND_SCHEMA)
    for run in range(runs):
        found = found.unionByName(_search(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run), k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents of every shard for one run of queries."""
    pairs = asked.toArrow()
    vocabulary, terms = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    queries: dict[int, list[int]] = {}
    for item, term in zip(pairs["item_id"].to_pylist(), terms.tolist()):
        queries.setdefault(item, []).append(term)
    shards = stored(texts.mapInArrow(build_shards(vocabulary), SHARD_SCHEMA))
    all_docs, all_tokens = shards.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in shards.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes").alias("n")).collect():
        holding[row["terms"]] = row["n"]
    weights = np.floor(1000 * np.log((2 * all_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["tokens"]:
                    shard = Shard(row, weights, all_docs, all_tokens)
                    for item, terms in queries.items():
                        ids, scores = shard.search(terms, k)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return shards.mapInArrow(search, FOUND_SCHEMA)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


# The same result as an SQL statement (DuckDB), by scoring every document for every item.
RANKED_DOCUMENTS_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
n AS (SELECT doc_id, count(*) AS n FROM t GROUP BY doc_id),
s AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS tokens FROM n),
f AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term IN (SELECT term FROM q) GROUP BY ALL),
w AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM f, s GROUP BY term),
m AS (SELECT doc_id, 10 + (90 * n * docs) // tokens AS m FROM n, s),
r AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
      FROM q JOIN f USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""
