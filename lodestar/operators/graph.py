"""Breadth-first search over relationship edges, many projects at once.

Each level is one join of the frontier with the undirected edge list and
an anti join against the visited set, so the work is distributed across
projects and edges; the driver only loops over levels (the graph diameter)
and checks whether the frontier is empty. Each level is checkpointed into
the folder the session names, so the plan stays short however deep the
search goes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.materialise import materialise


def undirected(edges: DataFrame, a: str = "left_dataset_id", b: str = "right_dataset_id") -> DataFrame:
    """(project_id, src, dst) in both directions, self loops dropped, duplicates removed."""
    e = edges.select("project_id", F.col(a).alias("src"), F.col(b).alias("dst"))
    return e.unionByName(e.select("project_id", F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise one BFS level and cut its lineage (checkpoint folder of the session)."""
    return materialise(df)


def _expand(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("project_id").alias("e_project"), F.col("src").alias("e_src"),
                     F.col("dst").alias("e_dst"))
    return frontier.join(e, (F.col("project_id") == F.col("e_project")) & (F.col("node") == F.col("e_src")))


def bfs_levels(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Hop distance from each project's start node to every reachable node.

    edges: (project_id, src, dst) directed both ways; starts: (project_id, node).
    Returns (project_id, node, hops).
    """
    visited = _cut(starts.select("project_id", "node", F.lit(0).alias("hops")))
    frontier = visited
    for level in count(1):
        step = _expand(frontier, edges).select("project_id", F.col("e_dst").alias("node")).distinct()
        new = _cut(step.join(visited, ["project_id", "node"], "left_anti").withColumn("hops", F.lit(level)))
        if new.isEmpty():
            break
        visited = _cut(visited.unionByName(new))
        frontier = new
    return visited


def bfs_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Shortest paths from each start, keeping per node the element-wise smallest path.

    A prefix of the smallest shortest path is itself the smallest shortest
    path to its end node, so keeping one path per node and level is exact.
    Returns (project_id, node, hops, path).
    """
    visited = _cut(starts.select("project_id", "node", F.lit(0).alias("hops"),
                                 F.array(F.col("node")).alias("path")))
    frontier = visited
    for level in count(1):
        step = _expand(frontier, edges).select(
            "project_id", F.col("e_dst").alias("node"), F.concat(F.col("path"), F.array(F.col("e_dst"))).alias("path"))
        new = _cut(step.join(visited.select("project_id", "node"), ["project_id", "node"], "left_anti")
                   .groupBy("project_id", "node").agg(F.min("path").alias("path"))
                   .withColumn("hops", F.lit(level)))
        if new.isEmpty():
            break
        visited = _cut(visited.unionByName(new))
        frontier = new
    return visited
