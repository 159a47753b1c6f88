"""Groups of near-duplicate documents by an exact Jaccard join over sets of five-word shingles.

Documents with equal sets are one class; only one of each goes on. Its shingles are ordered
from rare to common, and each of a short prefix puts it into a tile: two sets that are similar
enough share a tile. Within a tile, documents are ordered by size, since sizes band the
possible partners. Pairs of plausible size are compared by hashed bitmaps, whose bit counts
bound the overlap from above, and only those that pass by intersecting the sorted sets.

First each document meets the first and the preceding one of its tiles, then one of another
component while that pays. It joins nearly all copies into components, so afterwards only pairs in
different components are left to compare; a bitmap of parities keeps most of those out of the
join's result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.storage import stored
from lodestar.llm.textarrays import LOWER, mix, span_hashes, text_chunks, word_spans
from lodestar.sources.tables import read_table

WORDS = 5
PERCENT = 75
"""Two documents link if 100 * intersection >= PERCENT * union."""

MOST_COMMON = 1_000_000
"""Common shingles that are told apart by their counts; any others are ordered by their hash."""

COMMON = 16
"""Documents from which a shingle counts as common."""

PARITY_WORDS = 16

MOST_BROADCAST_IDS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's distinct shingles; a text of fewer words is one shingle, one without words none."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    shingles = np.zeros(max(len(words) - WORDS + 1, 0), dtype=np.uint64)
    for k in range(WORDS):
        shingles = mix(shingles + np.uint64(k + 1)) + words[k : k + len(shingles)]
    shingles = mix(shingles)
    for a, b in zip(first.tolist(), first.tolist()[1:]):
        if b - a >= WORDS:
            yield np.unique(shingles[a : b - WORDS + 1])
        else:
            short = np.zeros(min(b - a, 1), dtype=np.uint64)
            for w in words[a:b]:
                short = mix(short + np.uint64(WORDS + b - a)) + w
            yield mix(short)


def _per_text(texts: DataFrame, schema: str, row) -> DataFrame:
    """Rows of `schema` from `row(id, set)` for every `id` and `text`; it yields tuples."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    kinds = [types[c.split()[1]] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                ids = batch.column(0).slice(first, end - first).to_pylist()
                rows = [r for i, s in zip(ids, shingle_sets(data, offsets)) for r in row(i, s)]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts.select("id", "text").mapInArrow(run, schema)


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the most common shingles, counted over all texts.

    A shingle is counted where one task meets it twice or more, which the common ones are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                new, n = np.unique(np.concatenate(list(shingle_sets(data, offsets))), return_counts=True)
                seen, at = np.unique(np.concatenate([seen, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(seen)).astype(np.int64)
                if len(seen) > 4 * MOST_COMMON:
                    yield pa.record_batch([pa.array(seen[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "n"])
                    seen, counts = seen[:0], counts[:0]
        yield pa.record_batch([pa.array(seen[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "n"])

    counted = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def in_order(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The rare shingles of a sorted set, then the common ones."""
    if not len(common):
        return shingles
    often = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    return np.concatenate([shingles[~often], shingles[often]])


def bitmap(shingles: np.ndarray) -> bytes:
    """Hashed bitmap of a set with two to four bits per shingle, a power of two so that bitmaps of other sizes fold onto it."""
    size = max(64, 1 << int(2 * len(shingles)).bit_length())
    bits = np.zeros(size, dtype=np.uint8)
    bits[(shingles >> np.uint64(20)) & np.uint64(size - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def overlap_bound(a: bytes, b: bytes, n: int, m: int) -> int:
    """Most shingles that two sets of n and m can share: each bit that only one bitmap has is a shingle of that set alone."""
    x, y = (np.frombuffer(z, dtype=np.uint8) for z in (a, b))
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))


def parities(shingles: np.ndarray) -> list[int]:
    """64 `PARITY_WORDS` bits, each the parity of the shingles hashed to it: two sets differ in at least as many shingles as bits."""
    size = 64 * PARITY_WORDS
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64).tolist()


def _enough(shared: Column | int, n: Column | int, m: Column | int):
    return (100 + PERCENT) * shared >= PERCENT * (n + m)


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose `id` is in a stored table of ids, which is broadcast up to a size."""
    return texts.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids, "id", "left_semi")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose sets are similar enough."""
    pairs = stored(pairs.distinct())
    ends = lambda p: stored(p.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    maps = stored(_per_text(_with_ids(texts, ends(pairs)), "id long, n long, bits binary", lambda i, s: [(i, len(s), bitmap(s))]))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns[2:]))
            yield batch.select(["a", "b"]).filter(pa.array([bool(_enough(overlap_bound(x, y, n, m), n, m)) for n, x, m, y in rows], pa.bool_()))

    def both(pairs: DataFrame, of: DataFrame, value: str) -> DataFrame:
        left = of.select(F.col("id").alias("a"), F.col("n").alias("n"), F.col(value).alias("x"))
        return pairs.join(left, "a").join(of.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col(value).alias("y")), "b").select("a", "b", "n", "x", "m", "y")

    pairs = stored(both(pairs, maps, "bits").mapInArrow(possible, "a long, b long"))
    sets = _per_text(_with_ids(texts, ends(pairs)), "id long, n long, shingles binary", lambda i, s: [(i, len(s), s.tobytes())])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, m, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                at = np.minimum(np.searchsorted(x, y), n - 1)
                keep.append(bool(_enough(int((x[at] == y).sum()), n, m)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(both(pairs, sets, "shingles").mapInArrow(similar, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `n_shingles` (the size of its set) and `component_id`.

    The component is the smallest id reachable by links, the document's own included. Texts
    without words, null ones too, have empty sets and no links. Ids must be integers. Rows that
    repeat an id are linked through it and get a row each; rows without id get no component.
    Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def describe(i: int, s: np.ndarray) -> list[tuple]:
        return [(i, len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64)))]

    sizes = stored(_per_text(texts, "id long, n long, h1 long, h2 long", describe))
    some = sizes.where("n > 0 and id is not null")
    first = stored(some.groupBy("n", "h1", "h2").agg(F.min("id").alias("b")))
    copies = some.select("n", "h1", "h2", F.col("id").alias("a")).join(first, ["n", "h1", "h2"]).select("a", "b")
    singles = _with_ids(texts, stored(first.select(F.col("b").alias("id")).distinct()))
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(singles))

    def tiles(i: int, s: np.ndarray) -> list[tuple]:
        n = len(s)
        keys = in_order(s, common.value)[: n - -(-PERCENT * n // 100) + 1]
        return [(key, i, n, at) for at, key in enumerate(keys.view(np.int64).tolist())]

    tile, place = Window.partitionBy("key").orderBy("n", "id"), F.struct("id", "n")
    members = stored(_per_text(singles, "key long, id long, n int, at int", tiles)
                     .withColumns({"head": F.first(place).over(tile), "before": F.lag(place).over(tile), "after": F.lead("id").over(tile)})
                     .where("before is not null or after is not null"))

    def plausible(rows: DataFrame) -> DataFrame:
        """Distinct ends of the pairs of a row and `e` that sizes allow."""
        rows = rows.where((F.col("id") != F.col("e.id")) & _enough(F.least("n", "e.n"), F.col("n"), F.col("e.n")))
        return rows.select(F.greatest("id", "e.id").alias("a"), F.least("id", "e.id").alias("b"))

    close = members.where("before is not null").select("id", "n", F.explode(F.array("head", "before")).alias("e"))
    links, turn = _linked(plausible(close), singles), 0
    while True:
        found = connected_components(links).withColumnRenamed("node", "id")
        named = members.select("key", "id", "n", "at").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        turn += 1
        one, by = F.struct("id", "n", "component"), F.struct("component", F.xxhash64("id", F.lit(turn)))
        mixed = named.groupBy("key").agg(F.min_by(one, by).alias("x"), F.max_by(one, by).alias("y"), F.count(F.lit(1)).alias("of"))
        named = stored(named.join(mixed.where("x.component < y.component and of > 2").drop("of"), "key"))
        other = F.when(F.col("component") != F.col("x.component"), F.col("x")).otherwise(F.col("y"))
        new = _linked(plausible(named.select("id", "n", other.alias("e"))), singles)
        links = found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(new)  # components are stars by now, which join in fewer rounds
        named = named.drop("x", "y")
        if 200 * new.count() <= named.count():
            break
    marks = stored(_per_text(_with_ids(singles, stored(named.select("id").distinct())), ", ".join(["id long", *[f"p{i} long" for i in range(PARITY_WORDS)]]),
                             lambda i, s: [(i, *parities(s))]))
    named = named.join(marks, "id")
    other = named.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("at").alias("b_at"), F.col("component").alias("other"), *[F.col(f"p{i}").alias(f"q{i}") for i in range(PARITY_WORDS)])
    apart = sum((F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"q{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    shared = F.ceil(PERCENT * (F.col("n") + F.col("m")) / (100 + PERCENT) - 1e-9)  # at least, so the first of these lies early in both
    rest = named.join(other, "key").where((F.col("id") > F.col("b")) & (F.col("component") != F.col("other"))
                                          & (F.col("at") <= F.col("n") - shared) & (F.col("b_at") <= F.col("m") - shared)
                                          & (2 * PERCENT * (F.col("n") + F.col("m")) <= (100 + PERCENT) * (F.col("n") + F.col("m") - apart)))
    links = links.unionByName(_linked(rest.select(F.col("id").alias("a"), "b"), singles)).unionByName(copies)
    found = connected_components(links).withColumnRenamed("node", "id")
    return sizes.join(found, "id", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near-duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
