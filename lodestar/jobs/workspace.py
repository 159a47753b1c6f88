"""Workspace catalogue jobs: projects, uploaded datasets, stored relationships and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.jobs.inputs import table
from lodestar.operators.grain import fingerprint
from lodestar.operators.graph import bfs_levels, bfs_paths, undirected
from lodestar.operators.ordering import rank_within_groups
from lodestar.operators.setsim import jaccard_pairs


def priority_rank() -> Column:
    """high > medium > low, as 3 > 2 > 1 (unknown labels last)."""
    return F.when(F.col("priority") == "high", 3).when(F.col("priority") == "medium", 2) \
        .when(F.col("priority") == "low", 1).otherwise(0)


def project_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: dataset count, rows, bytes, empty-file flag, last upload, open recommendations, last activity.

    Each child table is aggregated to one row per project before the join,
    so datasets and recommendations never multiply each other (no fan-out).
    """
    projects = table(spark, data_dir, "projects")
    ds = table(spark, data_dir, "datasets").groupBy("project_id").agg(
        F.count(F.lit(1)).alias("dataset_count"), F.sum("row_count").alias("total_rows"),
        F.sum("byte_size").alias("total_bytes"), F.bool_or(F.col("row_count") == 0).alias("has_empty_dataset"),
        F.max("uploaded_at").alias("last_upload_at"))
    recs = table(spark, data_dir, "recommendations").groupBy("project_id").agg(
        F.count_if(F.col("status") == "open").alias("open_recommendations"),
        F.max("created_at").alias("last_rec_at"))
    j = projects.join(ds, "project_id", "left").join(recs, "project_id", "left")
    return j.select(
        "project_id", F.coalesce("dataset_count", F.lit(0)).cast("bigint").alias("dataset_count"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce("has_empty_dataset", F.lit(False)).alias("has_empty_dataset"), "last_upload_at",
        F.coalesce("open_recommendations", F.lit(0)).cast("bigint").alias("open_recommendations"),
        F.greatest("last_opened_at", "last_upload_at", "last_rec_at").alias("last_activity_at"))


def retention_topk(spark: SparkSession, data_dir: str, keep: int = 25) -> DataFrame:
    """Recommendations beyond the newest `keep` per project: the rows retention removes."""
    recs = table(spark, data_dir, "recommendations").select("rec_id", "project_id", "created_at")
    ranked = rank_within_groups(recs, ["project_id"], [F.col("created_at").desc(), F.col("rec_id").desc()])
    return ranked.where(F.col("rank") > keep)


def active_projects(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00",
                    days: int = 60) -> DataFrame:
    """Projects for the daily batch: not archived, opened within `days` of as_of, with a dataset (semi join)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    projects = table(spark, data_dir, "projects").where(
        ~F.col("archived") & F.col("last_opened_at").isNotNull() & (F.col("last_opened_at") >= cutoff))
    datasets = table(spark, data_dir, "datasets").select("project_id")
    return projects.join(datasets, "project_id", "left_semi").select("project_id", "owner_id", "last_opened_at")


def similar_schemas(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Dataset pairs of one project whose column-name sets have Jaccard above the threshold."""
    ds = table(spark, data_dir, "datasets")
    return jaccard_pairs(ds, "project_id", "dataset_id", "column_names", threshold).select(
        "project_id", "left_dataset_id", "right_dataset_id", "jaccard")


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads with identical content within a project (same content hash, two or more copies)."""
    ds = table(spark, data_dir, "datasets")
    g = ds.groupBy("project_id", "content_hash").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("dataset_id")).alias("dataset_ids"),
        F.min("uploaded_at").alias("first_upload_at"))
    return g.where(F.col("copies") >= 2)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-insensitive content fingerprint and row count of the stored ledger table."""
    return fingerprint(table(spark, data_dir, "ledger_lines"))


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest uploaded dataset of every project (ties by larger dataset id), as a partial aggregate."""
    ds = table(spark, data_dir, "datasets")
    best = ds.groupBy("project_id").agg(F.max_by(F.struct("dataset_id", "file_name", "uploaded_at"),
                                                 F.struct("uploaded_at", "dataset_id")).alias("b"))
    return best.select("project_id", "b.dataset_id", "b.file_name", "b.uploaded_at")


def recommendations_open(spark: SparkSession, data_dir: str, status: str = "open") -> DataFrame:
    """One stored recommendation per (project, type, product) with the given status, in list order."""
    recs = table(spark, data_dir, "recommendations").where(F.col("status") == status)
    order_key = F.struct(priority_rank().alias("p"), F.col("created_at"), F.col("rec_id"))
    best = recs.groupBy("project_id", "rec_type", "product_code").agg(
        F.max_by(F.struct("rec_id", "priority", "created_at"), order_key).alias("b"))
    flat = best.select("b.rec_id", "project_id", "rec_type", "product_code", "b.priority", "b.created_at")
    return rank_within_groups(flat, ["project_id"], [priority_rank().desc(), F.col("created_at").desc(),
                                                     F.col("rec_id").desc()], "list_position")


def candidate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationships usable for a cross-table prediction: confirmed first, high-band proposals, never rejected pairs."""
    rel = table(spark, data_dir, "relationships")
    lo = F.least("left_dataset_id", "right_dataset_id")
    hi = F.greatest("left_dataset_id", "right_dataset_id")
    rel = rel.withColumn("a", lo).withColumn("b", hi)
    rejected = rel.where(F.col("status") == "rejected").select("project_id", "a", "b").distinct()
    eligible = rel.where((F.col("status") == "confirmed") | ((F.col("status") == "proposed") & (F.col("band") == "high")))
    eligible = eligible.join(rejected, ["project_id", "a", "b"], "left_anti").withColumn(
        "score", F.when(F.col("status") == "confirmed", F.col("confidence") + 1).otherwise(F.col("confidence")))
    best = eligible.groupBy("project_id", "a", "b").agg(
        F.max_by(F.struct("edge_id", "left_dataset_id", "right_dataset_id", "score"),
                 F.struct(F.col("score"), (-F.col("edge_id")).alias("neg_id"))).alias("e"))
    flat = best.select("project_id", "e.edge_id", "e.left_dataset_id", "e.right_dataset_id", "e.score")
    return rank_within_groups(flat, ["project_id"], [F.col("score").desc(), F.col("edge_id")])


def _usable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "relationships").where(F.col("status") != "rejected")


def reachable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets reachable from each project's smallest dataset id over non-rejected edges, with hops."""
    rel = _usable_edges(spark, data_dir)
    edges = undirected(rel)
    starts = edges.groupBy("project_id").agg(F.min("src").alias("node"))
    return bfs_levels(edges, starts).select("project_id", F.col("node").alias("dataset_id"),
                                            F.col("hops").cast("int"))


def join_path_multihop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest join path per project between its first and last dataset, confirmed edges first."""
    rel = _usable_edges(spark, data_dir)
    all_edges = undirected(rel)
    ends = all_edges.groupBy("project_id").agg(F.min("src").alias("source"), F.max("src").alias("target"))
    starts = ends.select("project_id", F.col("source").alias("node"))
    confirmed = undirected(rel.where(F.col("status") == "confirmed"))
    first = bfs_paths(confirmed, starts).join(ends, "project_id").where(F.col("node") == F.col("target")) \
        .select("project_id", "hops", "path", F.lit(False).alias("used_proposed"))
    missing = ends.join(first, "project_id", "left_anti")
    second = bfs_paths(all_edges, missing.select("project_id", F.col("source").alias("node"))) \
        .join(missing, "project_id").where(F.col("node") == F.col("target")) \
        .select("project_id", "hops", "path", F.lit(True).alias("used_proposed"))
    return first.unionByName(second).select("project_id", F.col("hops").cast("int"), "path", "used_proposed")


# SQL statements (DuckDB, tables registered as views under their names) stating
# the same results; tests compare the jobs above with them.

PROJECT_ROLLUP_SQL = """
WITH d AS (
  SELECT project_id, count(*) AS dataset_count, sum(row_count) AS total_rows, sum(byte_size) AS total_bytes,
         bool_or(row_count = 0) AS has_empty_dataset, max(uploaded_at) AS last_upload_at
  FROM datasets GROUP BY project_id),
r AS (
  SELECT project_id, count(*) FILTER (WHERE status = 'open') AS open_recommendations, max(created_at) AS last_rec_at
  FROM recommendations GROUP BY project_id)
SELECT p.project_id, coalesce(d.dataset_count, 0)::BIGINT AS dataset_count,
       coalesce(d.total_rows, 0)::BIGINT AS total_rows, coalesce(d.total_bytes, 0)::BIGINT AS total_bytes,
       coalesce(d.has_empty_dataset, false) AS has_empty_dataset, d.last_upload_at,
       coalesce(r.open_recommendations, 0)::BIGINT AS open_recommendations,
       greatest(p.last_opened_at, d.last_upload_at, r.last_rec_at) AS last_activity_at
FROM projects p LEFT JOIN d USING (project_id) LEFT JOIN r USING (project_id)
"""

RETENTION_TOPK_SQL = """
SELECT rec_id, project_id, created_at, rank::INTEGER AS rank FROM (
  SELECT rec_id, project_id, created_at,
         row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, rec_id DESC) AS rank
  FROM recommendations) t
WHERE rank > 25
"""

ACTIVE_PROJECTS_SQL = """
SELECT project_id, owner_id, last_opened_at FROM projects p
WHERE NOT archived AND last_opened_at IS NOT NULL
  AND last_opened_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 60 DAY
  AND EXISTS (SELECT 1 FROM datasets d WHERE d.project_id = p.project_id)
"""

DUPLICATE_UPLOADS_SQL = """
SELECT project_id, content_hash, count(*)::BIGINT AS copies, list_sort(list(dataset_id)) AS dataset_ids,
       min(uploaded_at) AS first_upload_at
FROM datasets GROUP BY project_id, content_hash HAVING count(*) >= 2
"""

LATEST_PER_GROUP_SQL = """
SELECT project_id, dataset_id, file_name, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY uploaded_at DESC, dataset_id DESC) AS rn
  FROM datasets) t
WHERE rn = 1
"""

SIMILAR_SCHEMAS_SQL = """
SELECT project_id, left_dataset_id, right_dataset_id, jaccard FROM (
  SELECT a.project_id, a.dataset_id AS left_dataset_id, b.dataset_id AS right_dataset_id,
         len(list_intersect(list_distinct(a.column_names), list_distinct(b.column_names)))::DOUBLE
         / len(list_distinct(list_concat(a.column_names, b.column_names)))::DOUBLE AS jaccard
  FROM datasets a JOIN datasets b ON a.project_id = b.project_id AND a.dataset_id < b.dataset_id
  WHERE len(a.column_names) > 0 AND len(b.column_names) > 0) t
WHERE jaccard > 0.7
"""

RECOMMENDATIONS_OPEN_SQL = """
WITH ranked AS (
  SELECT *, CASE priority WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END AS p
  FROM recommendations WHERE status = 'open'),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, rec_type, product_code
                                 ORDER BY p DESC, created_at DESC, rec_id DESC) AS rn
    FROM ranked) t WHERE rn = 1)
SELECT rec_id, project_id, rec_type, product_code, priority, created_at,
       row_number() OVER (PARTITION BY project_id ORDER BY p DESC, created_at DESC, rec_id DESC)::INTEGER
         AS list_position
FROM best
"""

CANDIDATE_EDGES_SQL = """
WITH e AS (
  SELECT *, least(left_dataset_id, right_dataset_id) AS a, greatest(left_dataset_id, right_dataset_id) AS b
  FROM relationships),
rej AS (SELECT DISTINCT project_id, a, b FROM e WHERE status = 'rejected'),
el AS (
  SELECT e.*, CASE WHEN status = 'confirmed' THEN confidence + 1 ELSE confidence END AS score FROM e
  WHERE (status = 'confirmed' OR (status = 'proposed' AND band = 'high'))
    AND NOT EXISTS (SELECT 1 FROM rej WHERE rej.project_id = e.project_id AND rej.a = e.a AND rej.b = e.b)),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, a, b ORDER BY score DESC, edge_id) AS rn FROM el) t
  WHERE rn = 1)
SELECT project_id, edge_id, left_dataset_id, right_dataset_id, score,
       row_number() OVER (PARTITION BY project_id ORDER BY score DESC, edge_id)::INTEGER AS rank
FROM best
"""

REACHABLE_TABLES_SQL = """
WITH RECURSIVE e AS (
  SELECT project_id, left_dataset_id AS src, right_dataset_id AS dst FROM relationships WHERE status <> 'rejected'
  UNION SELECT project_id, right_dataset_id, left_dataset_id FROM relationships WHERE status <> 'rejected'),
e2 AS (SELECT * FROM e WHERE src <> dst),
starts AS (SELECT project_id, min(src) AS node FROM e2 GROUP BY project_id),
walk(project_id, node, hops) AS (
  SELECT project_id, node, 0 FROM starts
  UNION SELECT w.project_id, e2.dst, w.hops + 1 FROM walk w JOIN e2 ON e2.project_id = w.project_id AND e2.src = w.node
        WHERE w.hops < 64)
SELECT project_id, node AS dataset_id, min(hops)::INTEGER AS hops FROM walk GROUP BY project_id, node
"""

JOIN_PATH_MULTIHOP_SQL = """
WITH RECURSIVE r AS (SELECT * FROM relationships WHERE status <> 'rejected' AND left_dataset_id <> right_dataset_id),
ends AS (SELECT project_id, min(least(left_dataset_id, right_dataset_id)) AS source,
                max(greatest(left_dataset_id, right_dataset_id)) AS target FROM r GROUP BY 1),
e AS (SELECT project_id, left_dataset_id AS src, right_dataset_id AS dst, status = 'confirmed' AS conf FROM r
      UNION SELECT project_id, right_dataset_id, left_dataset_id, status = 'confirmed' FROM r),
walk(project_id, node, path, all_confirmed) AS (
  SELECT project_id, source, [source], true FROM ends
  UNION ALL
  SELECT w.project_id, e.dst, list_append(w.path, e.dst), w.all_confirmed AND e.conf
  FROM walk w JOIN e ON e.project_id = w.project_id AND e.src = w.node
  WHERE NOT list_contains(w.path, e.dst) AND len(w.path) < 12),
hits AS (SELECT w.project_id, w.path, w.all_confirmed FROM walk w JOIN ends USING (project_id) WHERE w.node = ends.target),
conf AS (SELECT project_id, min(len(path)) AS l FROM hits WHERE all_confirmed GROUP BY 1),
best_conf AS (SELECT h.project_id, min(h.path) AS path, false AS used_proposed FROM hits h JOIN conf USING (project_id)
              WHERE h.all_confirmed AND len(h.path) = conf.l GROUP BY 1),
anyp AS (SELECT project_id, min(len(path)) AS l FROM hits WHERE project_id NOT IN (SELECT project_id FROM conf)
         GROUP BY 1),
best_any AS (SELECT h.project_id, min(h.path) AS path, true AS used_proposed FROM hits h JOIN anyp USING (project_id)
             WHERE len(h.path) = anyp.l GROUP BY 1)
SELECT project_id, (len(path) - 1)::INTEGER AS hops, path, used_proposed
FROM (SELECT * FROM best_conf UNION ALL SELECT * FROM best_any) t
"""
