"""Join building blocks: size-checked broadcast, exact size projection, validation, fan-out checks.

Most checks work on per-key counts (a partial aggregate of each side), so
they never materialise the join they reason about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when the frame has at most max_rows rows (stops counting past the limit)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only after the row count is checked; otherwise a shuffled join (AQE may still pick)."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def key_counts(df: DataFrame, key: Column, name: str = "n") -> DataFrame:
    """Rows per non-null key value: (k, n)."""
    return df.select(key.alias("k")).where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias(name))


def project_join_size(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Exact output rows of inner/left/right/full joins from per-key counts; nulls never match.

    Null keys are counted as their own group on each side; the full outer
    join of the two count tables never pairs them (SQL null semantics), so
    they land in the unmatched totals. Returns one row per join kind: how,
    rows, matched_keys, unmatched_left_rows, unmatched_right_rows.
    """
    lc = left.select(left_key.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("ln"))
    rc = right.select(right_key.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("rn"))
    both = lc.join(rc, lc.k == rc.k, "full")
    agg = both.agg(
        F.coalesce(F.sum(F.col("ln") * F.col("rn")), F.lit(0)).alias("inner"),
        F.count_if(F.col("ln").isNotNull() & F.col("rn").isNotNull()).alias("matched_keys"),
        F.coalesce(F.sum(F.when(F.col("rn").isNull(), F.col("ln"))), F.lit(0)).alias("ul"),
        F.coalesce(F.sum(F.when(F.col("ln").isNull(), F.col("rn"))), F.lit(0)).alias("ur"))
    ul, ur = F.col("ul"), F.col("ur")
    rows = F.array(
        F.struct(F.lit("inner").alias("how"), F.col("inner").alias("rows")),
        F.struct(F.lit("left").alias("how"), (F.col("inner") + ul).alias("rows")),
        F.struct(F.lit("right").alias("how"), (F.col("inner") + ur).alias("rows")),
        F.struct(F.lit("full").alias("how"), (F.col("inner") + ul + ur).alias("rows")))
    return agg.select(F.inline(rows), "matched_keys", ul.alias("unmatched_left_rows"),
                      ur.alias("unmatched_right_rows")).select(
        "how", F.col("rows").cast("bigint"), F.col("matched_keys").cast("bigint"),
        F.col("unmatched_left_rows").cast("bigint"), F.col("unmatched_right_rows").cast("bigint"))


def validate_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Grain, cardinality and fan-out of a proposed join, from per-key counts of both sides."""
    lc = key_counts(left, left_key, "ln")
    rc = key_counts(right, right_key, "rn")
    sides = lc.join(rc, "k", "full")
    agg = sides.agg(
        F.coalesce(F.sum("ln"), F.lit(0)).alias("left_rows"), F.count("ln").alias("left_keys"),
        F.coalesce(F.sum("rn"), F.lit(0)).alias("right_rows"), F.count("rn").alias("right_keys"),
        F.count_if(F.col("ln").isNotNull() & F.col("rn").isNotNull()).alias("matched_keys"),
        F.avg(F.when(F.col("ln").isNotNull(), F.col("rn"))).alias("mean_fanout"),
        F.max(F.when(F.col("ln").isNotNull(), F.col("rn"))).alias("max_fanout"))
    l_rep = F.col("left_rows") > F.col("left_keys")
    r_rep = F.col("right_rows") > F.col("right_keys")
    card = (F.when(l_rep & r_rep, "N:N").when(l_rep, "N:1").when(r_rep, "1:N").otherwise("1:1"))
    return agg.select(
        F.col("left_rows").cast("bigint"), F.col("left_keys").cast("bigint"), F.col("right_rows").cast("bigint"),
        F.col("right_keys").cast("bigint"), F.col("matched_keys").cast("bigint"), card.alias("cardinality"),
        "mean_fanout", F.col("max_fanout").cast("bigint"),
        F.when(card == "N:N", "error").when(F.col("mean_fanout") > 5, "warning").otherwise("ok").alias("verdict"))


def fanout_ratio(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                 measure: str) -> DataFrame:
    """Sum of a measure before and after a left join, from per-key sums (the join is never built).

    Each left row appears max(1, matching right rows) times in a left join,
    so after = sum over keys of (measure sum of the key) x max(1, right rows).
    """
    lsum = left.select(left_key.alias("k"), F.col(measure).alias("m")).groupBy("k").agg(F.sum("m").alias("s"))
    rc = key_counts(right, right_key, "rn")
    j = lsum.join(rc, "k", "left")
    agg = j.agg(F.coalesce(F.sum("s"), F.lit(0.0)).alias("before"),
                F.coalesce(F.sum(F.col("s") * F.greatest(F.coalesce("rn", F.lit(1)), F.lit(1))), F.lit(0.0))
                .alias("after"))
    ratio = F.when(F.col("before") != 0, F.col("after") / F.col("before"))
    return agg.select(F.col("before").cast("double"), F.col("after").cast("double"), ratio.alias("ratio"),
                      F.coalesce(F.abs(ratio - 1) > 0.01, F.lit(False)).alias("fanned_out"))
