"""Exact quantiles per group with bounded memory per task.

Spark's exact `percentile` keeps every distinct value of a group in one
task during its final aggregation; for a column of billions of distinct
amounts that task runs out of memory. Here each requested quantile is found
in two passes:

1. an approximate percentile sketch (bounded size) brackets the wanted order
   statistics: values at p - 2/A and p + 2/A, where A is the sketch accuracy,
   enclose rank p (n - 1) for every group;
2. one pass counts the rows below the bracket and keeps only the rows inside
   it (about 4 n / A per group), which a window ranks within the group.
   Groups of at most 4 A values are ranked whole, so no task ever ranks
   more than about 4 A values of one group and probability.

The result interpolates linearly between the two order statistics around
p (n - 1), the same definition as Spark's `percentile`, NumPy and DuckDB's
`quantile_cont`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000


def exact_percentiles(df: DataFrame, group: str, value: str, probs: list[float],
                      accuracy: int = ACCURACY) -> DataFrame:
    """(group, p, value) for each group and each probability; null for a group without values."""
    x = F.col(value).cast("double")
    # No predicate on the value itself before the join: a filter on a derived
    # column (such as a parsed amount) would be pushed below the projections
    # that compute it and inline them. Nulls are ignored by the aggregates and
    # fail the bracket test after the join.
    base = df.select(F.col(group), x.alias("x"))
    margin = 2.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    bounds = base.groupBy(group).agg(
        F.count("x").alias("n"),
        F.percentile_approx("x", F.array(*[F.lit(v) for v in lows]), accuracy).alias("lo"),
        F.percentile_approx("x", F.array(*[F.lit(v) for v in highs]), accuracy).alias("hi"),
        F.min("x").alias("mn"), F.max("x").alias("mx"))
    per_p = bounds.select(group, "n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"),
                          "lo", "hi", "mn", "mx")
    # The sketch's rank error is at most n / A, so for n > 4 A the bracket
    # p -/+ 2/A strictly encloses ranks floor and ceil of p (n - 1). Smaller
    # groups (at most 4 A values) are ranked whole.
    small = F.col("n") <= 4 * accuracy
    per_p = per_p.select(group, "n", "i", "p",
                         F.when(small | (F.col("p") - margin <= 0), F.col("mn"))
                         .otherwise(F.col("lo")[F.col("i")]).alias("blo"),
                         F.when(small | (F.col("p") + margin >= 1), F.col("mx"))
                         .otherwise(F.col("hi")[F.col("i")]).alias("bhi"),
                         (F.col("p") * (F.col("n") - 1)).alias("pos"))
    # One row per (group, probability) with its bracket. Groups here are few
    # (columns of a table), so the bracket table is broadcast to the values.
    joined = base.join(F.broadcast(per_p), group)
    below = joined.groupBy(group, "i").agg(F.count_if(F.col("x") < F.col("blo")).alias("below"))
    in_bracket = F.when((F.col("x") >= F.col("blo")) & (F.col("x") <= F.col("bhi")), F.col("x"))
    inside = joined.withColumn("xb", in_bracket).where(F.col("xb").isNotNull())
    w = Window.partitionBy(group, "i").orderBy("xb")
    ranked = inside.select(group, "i", "p", "pos", F.col("xb").alias("x"), (F.row_number().over(w) - 1).alias("r")) \
        .join(below, [group, "i"]).withColumn("rank", F.col("r") + F.col("below"))
    k_lo, k_hi = F.floor("pos"), F.ceil("pos")
    picked = ranked.where((F.col("rank") == k_lo) | (F.col("rank") == k_hi))
    res = picked.groupBy(group, "i", "p", "pos").agg(
        F.max(F.when(F.col("rank") == F.floor("pos"), F.col("x"))).alias("v_lo"),
        F.max(F.when(F.col("rank") == F.ceil("pos"), F.col("x"))).alias("v_hi"))
    frac = F.col("pos") - F.floor("pos")
    return res.select(group, "p", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("value"))


def percentile_columns(df: DataFrame, group: str, value: str, probs: dict[str, float],
                       accuracy: int = ACCURACY) -> DataFrame:
    """Wide form: one row per group with one column per named probability."""
    long = exact_percentiles(df, group, value, list(probs.values()), accuracy)
    aggs = [F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name) for name, p in probs.items()]
    return long.groupBy(group).agg(*aggs)



def most_frequent(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, mode): the most frequent non-null value per group, smallest on ties.

    Values are counted with a distributed (group, value) aggregate; the pick
    per group is a partial `min_by`, so no task holds a group's distinct values.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    # Null values form their own (group, null) count and are skipped by min_by's key test below.
    counts = counts.withColumn("__c", F.when(F.col(value).isNotNull(), F.col("__c")))
    return counts.groupBy(group).agg(
        F.min_by(F.col(value), F.when(F.col("__c").isNotNull(),
                                      F.struct((-F.col("__c")).alias("c"), F.col(value).alias("v")))).alias("mode"))
