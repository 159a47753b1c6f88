"""Global rank and running total over a sorted frame, without a single-partition window.

`orderBy` range-partitions the rows (contiguous, balanced ranges); each
range gets its local row numbers and running sums in its own task; the
per-range totals (one row per partition) are read back to compute offsets,
which are added in a final pass. Nothing but the partition totals meets in
one place.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.materialise import materialise


def rank_and_running_sum(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Adds `rank` (1-based global position) and `running` (sum of value up to and including the row)."""
    sorted_df = df.orderBy(*order).withColumn("__pid", F.spark_partition_id())
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Written once, so that the partition totals and the final pass see the same ranges even if an executor is lost.
    local = materialise(sorted_df.select("*", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)).alias("__lrank"),
                             F.sum(value).over(w).alias("__lsum")))
    parts = sorted(local.groupBy("__pid").agg(F.count(F.lit(1)).alias("n"),
                                                  F.coalesce(F.sum(value), F.lit(0.0)).alias("s")).collect(),
                   key=lambda r: r["__pid"])
    counts = [0] + list(accumulate(r["n"] for r in parts))[:-1]
    sums = [0.0] + list(accumulate(float(r["s"]) for r in parts))[:-1]
    offsets = df.sparkSession.createDataFrame(
        [(r["__pid"], c, s) for r, c, s in zip(parts, counts, sums)], "__pid int, __coff bigint, __soff double")
    out = local.join(F.broadcast(offsets), "__pid")
    return out.select(*[c for c in df.columns],
                      (F.col("__lrank") + F.col("__coff")).cast("int").alias("rank"),
                      (F.col("__lsum") + F.col("__soff")).alias("running"))


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based row number within each group by `order`, safe for a group holding most of the rows.

    The rows are range-partitioned on (group, order), so a large group spans
    several balanced partitions; each piece is numbered locally, and the
    offset of a piece is the row count of the same group's pieces in earlier
    partitions (a window over the small per-piece count table).
    """
    keys = [F.col(g) for g in group]
    sorted_df = df.orderBy(*keys, *order).withColumn("__pid", F.spark_partition_id())
    local = materialise(sorted_df.select("*", F.row_number().over(
        Window.partitionBy("__pid", *group).orderBy(*order)).alias("__lrank")))
    pieces = local.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(F.struct("__pid", *group).alias("__piece"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = local.join(offsets, F.struct("__pid", *group).eqNullSafe(F.col("__piece")))
    return out.select(*df.columns, (F.col("__lrank") + F.col("__off")).cast("int").alias(name))
