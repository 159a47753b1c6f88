"""Invariants and brute-force checks for jobs without a SQL statement of their result."""

import collections
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lodestar.jobs import amounts, ledger, quality, workspace
from lodestar.operators.ordering import rank_and_running_sum


def test_pivot_levels_add_up(spark, sf001):
    rows = ledger.pivot_subtotals(spark, sf001).collect()
    cells = [r for r in rows if r.level == 0]
    subs = {r.company: r for r in rows if r.level == 1}
    total = [r for r in rows if r.level == 2]
    assert len(total) == 1
    for company, sub in subs.items():
        kids = [c for c in cells if c.company == company]
        assert math.isclose(sub.amount_sum, sum(c.amount_sum for c in kids), rel_tol=1e-9, abs_tol=1e-6)
        assert sub.lines == sum(c.lines for c in kids)
    assert total[0].lines == sum(s.lines for s in subs.values())
    led = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    assert total[0].docs == led.select("doc_number").distinct().count()
    cell = [c for c in cells if c.company == "1000" and c.fiscal_year == 2023][0]
    drill = ledger.explain_cell(spark, sf001).agg(F.sum("value")).first()[0]
    assert math.isclose(drill, cell.amount_sum, rel_tol=1e-9)


def test_grand_total_equals_details(spark, sf001):
    rows = ledger.ledger_amount_by_year(spark, sf001).collect()
    detail = [r for r in rows if not r.is_total]
    total = [r for r in rows if r.is_total][0]
    assert math.isclose(total.amount_sum, sum(r.amount_sum for r in detail), rel_tol=1e-9)
    assert total.row_count == sum(r.row_count for r in detail)


def test_trace_and_status_counts_agree(spark, sf001):
    trace = {(r.table_name, r.column_name): r for r in amounts.calc_trace(spark, sf001).collect()}
    counts = {(r.table_name, r.column_name): r for r in amounts.parse_status_counts(spark, sf001).collect()}
    for k, t in trace.items():
        c = counts[k]
        assert t.valid_rows + t.null_rows + t.unparseable_rows == t.total_rows == c.total_rows
        assert math.isclose(t.total, c.parsed_sum, rel_tol=1e-12)


def test_running_sum_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("double").alias("v"), F.col("id").alias("k"))
    got = {r.k: (r.rank, r.running) for r in rank_and_running_sum(df, [F.col("v").desc(), F.col("k")], "v").collect()}
    pdf = df.toPandas().sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    pdf["rank"] = np.arange(1, len(pdf) + 1)
    pdf["running"] = pdf["v"].cumsum()
    for r in pdf.itertuples():
        assert got[r.k][0] == r.rank and math.isclose(got[r.k][1], r.running)


def test_reachable_and_paths_match_python_bfs(spark, sf001):
    rel = spark.read.parquet(f"{sf001}/relationships.parquet").toPandas()
    rel = rel[rel["status"] != "rejected"]
    reach = workspace.reachable_tables(spark, sf001).toPandas()
    for pid, g in rel.groupby("project_id"):
        adj = collections.defaultdict(set)
        for a, b in zip(g["left_dataset_id"], g["right_dataset_id"]):
            if a != b:
                adj[a].add(b)
                adj[b].add(a)
        if not adj:
            continue
        start = min(adj)
        dist, frontier = {start: 0}, [start]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        got = dict(zip(reach[reach["project_id"] == pid]["dataset_id"], reach[reach["project_id"] == pid]["hops"]))
        assert got == dist


def test_pareto_shares(spark, sf001):
    p = quality.pareto(spark, sf001).toPandas().sort_values("rank")
    assert list(p["rank"]) == list(range(1, len(p) + 1))
    assert p["cum_share"].is_monotonic_increasing and math.isclose(p["cum_share"].iloc[-1], 1.0)


def test_rank_within_groups_on_a_hot_group(spark):
    from pyspark.sql import Window
    from lodestar.operators.ordering import rank_within_groups
    # Made-up rows for the test: group 0 holds half of all rows, with ties in the order column.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50).alias("g"),
                                      (F.col("id") % 113).alias("o"), F.col("id"))
    got = {r.id: r.rank for r in rank_within_groups(df, ["g"], [F.col("o").desc(), F.col("id")]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("o").desc(), F.col("id"))
    want = {r.id: r.rank for r in df.select("id", F.row_number().over(w).alias("rank")).collect()}
    assert got == want


def test_exact_percentiles_match_spark(spark):
    from lodestar.operators.quantiles import exact_percentiles, most_frequent
    # Made-up values for the test: one large group with many ties, one tiny group, one single value.
    df = spark.range(0, 50000).select(F.when(F.col("id") < 49990, "big").otherwise("tiny").alias("g"),
                                      (F.col("id") % 1013).cast("double").alias("x"))
    df = df.unionByName(spark.createDataFrame([("one", 7.0), ("one", None)], "g string, x double"))
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r.g, r.p): r.value for r in exact_percentiles(df, "g", "x", probs, accuracy=50).collect()}
    for r in df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect():
        for p, v in zip(probs, r.q):
            assert math.isclose(got[(r.g, p)], v), (r.g, p, got[(r.g, p)], v)
    modes = {r.g: r.mode for r in most_frequent(df, "g", "x").collect()}
    for r in df.groupBy("g").agg(F.mode("x", True).alias("m")).collect():
        assert modes[r.g] == r.m
