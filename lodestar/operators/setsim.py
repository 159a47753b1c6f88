"""Exact set-similarity self join (Jaccard above a threshold) without comparing all pairs.

Prefix filtering: order the tokens of each group by ascending global
frequency; two sets with Jaccard >= t must share a token among the first
|s| - ceil(t |s|) + 1 tokens of each. Only prefix tokens are joined, so a
token present in every set (a common column name such as "id") is almost
never a join key, and candidate pairs are verified exactly afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def jaccard_pairs(sets: DataFrame, group: str, key: str, tokens: str, threshold: float) -> DataFrame:
    """Pairs (left key < right key) within a group whose token sets have Jaccard > threshold.

    sets: one row per (group, key) with an array column of tokens.
    Returns (group, left_key, right_key, jaccard).
    """
    base = (sets.select(group, key, F.array_distinct(F.col(tokens)).alias("toks"))
            .where(F.size("toks") > 0))
    exploded = base.select(group, key, F.size("toks").alias("n"), F.explode("toks").alias("tok"))
    freq = exploded.groupBy(group, "tok").agg(F.count(F.lit(1)).alias("freq"))
    ranked = exploded.join(freq, [group, "tok"]).withColumn(
        "pos", F.row_number().over(Window.partitionBy(group, key).orderBy("freq", "tok")))
    # Prefix length, one token longer than needed to stay safe from float rounding.
    prefix = F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - F.lit(1e-9)) + 1
    pref = ranked.where(F.col("pos") <= prefix).select(group, key, "n", "tok")
    left = pref.select(group, F.col(key).alias("lk"), F.col("n").alias("ln"), "tok")
    right = pref.select(group, F.col(key).alias("rk"), F.col("n").alias("rn"), "tok")
    cands = (left.join(right, [group, "tok"])
             .where((F.col("lk") < F.col("rk"))
                    # Size filter: Jaccard >= t needs t |a| <= |b| <= |a| / t.
                    & (F.col("rn") >= F.lit(threshold) * F.col("ln") - 1e-9)
                    & (F.col("ln") >= F.lit(threshold) * F.col("rn") - 1e-9))
             .select(group, "lk", "rk").distinct())
    lsets = base.select(group, F.col(key).alias("lk"), F.col("toks").alias("lt"))
    rsets = base.select(group, F.col(key).alias("rk"), F.col("toks").alias("rt"))
    scored = (cands.join(lsets, [group, "lk"]).join(rsets, [group, "rk"])
              .select(group, F.col("lk").alias(f"left_{key}"), F.col("rk").alias(f"right_{key}"),
                      (F.size(F.array_intersect("lt", "rt")) / F.size(F.array_union("lt", "rt"))).alias("jaccard")))
    return scored.where(F.col("jaccard") > threshold)
