"""Metric-by-metric comparison of two profiles of the same column (snapshots, cohorts)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["rows", "non_null", "mean", "std", "min", "max", "sum"]


def change_pct(cur: Column, prev: Column) -> Column:
    """100 (cur - prev) / |prev|; 0 when both are 0; null when prev is 0 or null and cur is not."""
    return (F.when((cur == 0) & (prev == 0), F.lit(0.0))
            .when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
            .otherwise(100 * (cur - prev) / F.abs(prev)))


def compare_metrics(df: DataFrame, column: str, in_prev: Column, in_cur: Column,
                    prev_name: str = "previous", cur_name: str = "current") -> DataFrame:
    """Both profiles come out of one aggregate with conditional aggregates (one scan)."""
    x = F.col(column)

    def prof(cond: Column, suffix: str) -> list[Column]:
        v = F.when(cond, x)
        return [F.count_if(cond).cast("double").alias(f"rows_{suffix}"), F.count(v).cast("double").alias(f"non_null_{suffix}"),
                F.avg(v).alias(f"mean_{suffix}"), F.stddev_samp(v).alias(f"std_{suffix}"),
                F.min(v).cast("double").alias(f"min_{suffix}"), F.max(v).cast("double").alias(f"max_{suffix}"),
                F.coalesce(F.sum(v), F.lit(0.0)).cast("double").alias(f"sum_{suffix}")]

    agg = df.agg(*prof(in_prev, "p"), *prof(in_cur, "c"))
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_p").alias(prev_name), F.col(f"{m}_c").alias(cur_name))
        for m in METRICS])))
    long = long.withColumn("change_pct", change_pct(F.col(cur_name), F.col(prev_name)))
    w = Window.orderBy(F.abs(F.col("change_pct")).desc_nulls_last(), F.col("metric"))
    return long.select("metric", prev_name, cur_name, "change_pct", F.row_number().over(w).cast("int").alias("order_rank"))
