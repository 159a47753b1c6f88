"""Exact top-k search by inner product over an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it. Queries and vectors meet
block by block. In a block, vectors are sorted by distance to the pivot, so slices of them are
annuli around it. By the triangle inequality an annulus bounds the distance to a query from
below, and so the inner product from above; a query opens its annuli from the nearest on and
stops when no further one can hold a better vector than its k best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.sources.tables import read_table

SCALE = 256
PIVOTS = 32
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
ANNULUS_ROWS = 512


def _matrix(vectors: list[bytes] | pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, dtype=np.int32) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], y.shape[1])
    x, y = (np.pad(z, ((0, 0), (0, width - z.shape[1]))) for z in (x, y))
    return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0))


def search_block(queries: pd.DataFrame, block: pd.DataFrame, pivot: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of a block for each query: `query_id`, `vec_id`, `score`."""
    block = block.sort_values(["distance", "id"])
    q, x, ids = _matrix(queries["vector"]), _matrix(block["vector"]), block["id"].to_numpy()
    width = max(q.shape[1], x.shape[1])
    q, x = (np.pad(z, ((0, 0), (0, width - z.shape[1]))) for z in (q, x))
    own, to_pivot, distance = queries["id"].to_numpy(), _distances(q, pivot)[:, 0], block["distance"].to_numpy()
    norms, q_norms = (x**2).sum(axis=1), (q**2).sum(axis=1)
    slices = [(a, min(a + ANNULUS_ROWS, len(x))) for a in range(0, len(x), ANNULUS_ROWS)]
    bounds = np.empty((len(q), len(slices)))
    for j, (a, b) in enumerate(slices):
        apart = np.maximum(np.maximum(distance[a] - to_pivot, to_pivot - distance[b - 1]) - 1e-6 * (1 + to_pivot), 0)
        bounds[:, j] = (q_norms + norms[a:b].max() - apart**2) / 2
    order = np.argsort(-bounds, axis=1)
    scores, found = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for step in range(len(slices)):
        following = order[active, step]
        active = active[bounds[active, following] >= scores[active, -1] - 1]
        if not len(active):
            break
        following = order[active, step]
        for j in np.unique(following):
            rows, (a, b) = active[following == j], slices[j]
            new = np.where(own[rows][:, None] == ids[a:b], -np.inf, q[rows] @ x[a:b].T)
            s = np.hstack([scores[rows], new])
            i = np.hstack([found[rows], np.broadcast_to(ids[a:b], new.shape)])
            best = np.lexsort((i, -s), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(s, best, 1), np.take_along_axis(i, best, 1)
    at, rank = np.nonzero(np.isfinite(scores))
    return pd.DataFrame({"query_id": own[at], "vec_id": found[at, rank], "score": scores[at, rank].astype(np.int64)})


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the k vectors with the highest inner products with each query.

    Components x count as floor(256 x), so scores are exact integers; ties go to the smaller id.
    Queries are the rows that `is_query` selects; all rows but the query's own are candidates.
    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without id. Repeated rows count once. Ids are integers. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    sample = [np.floor(SCALE * np.array(r.v)).astype(np.int32).tobytes() for r in rows.orderBy(F.xxhash64("id"), "id").select("v").limit(PIVOTS).collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(_matrix(sample), axis=0)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.floor(SCALE * np.array(v, dtype=float)).astype(np.int32).tobytes() for v in batch.column(1).to_pylist()]
            if vectors:
                distances = _distances(_matrix(vectors), pivots)
                yield pa.record_batch([batch.column(0), batch.column(2), pa.array(vectors, pa.binary()), pa.array(distances.argmin(axis=1)),
                                       pa.array(distances.min(axis=1))], ["id", "asks", "vector", "pivot", "distance"])

    indexed = stored(rows.mapInArrow(index, "id long, asks boolean, vector binary, pivot long, distance double"))
    sizes = dict(indexed.groupBy("pivot").count().collect())
    parts = {p: -(-n // BLOCK_ROWS) for p, n in sizes.items()}
    asking = indexed.where("asks")
    query_parts = -(-asking.count() // BLOCK_QUERIES) or 1
    splits = F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("pivot"))
    blocks = indexed.select("id", "vector", "distance", "pivot", F.pmod(F.xxhash64("id"), splits).cast("long").alias("part"),
                            F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("queries"))
    every = F.array(*[F.struct(F.lit(p).cast("long").alias("pivot"), F.lit(n).cast("long").alias("n")) for p, n in parts.items()])
    asked = asking.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int").alias("queries"), F.explode(every).alias("block"))
    asked = asked.select("id", "vector", "queries", "block.pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("block.n") - 1)).alias("part"))

    def search(key: tuple, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return search_block(queries.drop_duplicates("id"), block, pivots[key[0] : key[0] + 1], k)

    keys = ["pivot", "part", "queries"]
    found = asked.groupBy(*keys).cogroup(blocks.dropDuplicates([*keys, "id", "vector"]).groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one by exact integer inner product."""
    return nearest_by_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
