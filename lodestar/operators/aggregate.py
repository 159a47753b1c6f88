"""Grouped building blocks: top values, histograms, contingency tables, quantile summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.materialise import materialise
from lodestar.operators.quantiles import percentile_columns


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values (ties by smaller value): value, rows, rank.

    Counting is a partial + final hash aggregate; only the distinct-value
    table reaches the ordered top-k (TakeOrderedAndProject keeps k per task).
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("value").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("value").asc())
    return top.select("value", "rows", F.row_number().over(w).cast("int").alias("rank"))


def top_values_per_column(df: DataFrame, columns: list[str], k: int) -> DataFrame:
    """Top k values of several text columns at once: column_name, rank, value, rows, share."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    # Each task passes on its own top rows only; the totals are one row per column.
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = df.agg(*[F.count(c).alias(c) for c in columns]).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in columns])))
    return top.join(F.broadcast(totals), "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "rows", (F.col("rows") / F.col("non_null")).alias("share"))


def text_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: values, missing_pct, distinct, and the most and least common value with their rows (ties: the smaller value)."""
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("x")).select("x.*")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("value").isNotNull(), F.struct("value", "n"))
    most = F.min_by(known, F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    least = F.min_by(known, F.when(F.col("value").isNotNull(), F.struct("n", "value")))
    found = counts.groupBy("column_name").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("values"),
                                              F.count("value").alias("distinct"), most.alias("most"), least.alias("least"))
    return found.select("column_name", "values", (100 * (1 - F.col("values") / F.col("rows"))).alias("missing_pct"), "distinct", F.col("most.value").alias("most_common"),
                        F.col("most.n").alias("most_rows"), F.col("least.value").alias("least_common"), F.col("least.n").alias("least_rows"))


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins between min and max of the non-null values; the maximum falls in the last bin.

    Null values are ignored without a filter: a filter on a parsed column
    would be pushed below the parser's projections and inline the whole
    parser into the predicate. One small job finds min and max; a second
    counts rows per bin with a map-side partial aggregate, and the at most
    bins + 1 counts are read back to lay out every bin, empty ones included.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        rows = [(i, None, None, 0) for i in range(bins)]
        return spark.createDataFrame(rows, "bin int, lower double, upper double, rows bigint")
    w = (hi - lo) / bins
    x = F.col(column)
    if w == 0:
        b = F.when(x.isNotNull(), F.lit(0))
    else:
        guess = F.least(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
        # Settle values sitting on an edge by comparing with the edge itself.
        # `least` skips nulls, so a missing value needs a case of its own.
        b = (F.when(x.isNull(), F.lit(None)).when(x < F.lit(lo) + guess * F.lit(w), guess - 1)
             .when((guess < bins - 1) & (x >= F.lit(lo) + (guess + 1) * F.lit(w)), guess + 1)
             .otherwise(guess))
    counts = {r["bin"]: r["rows"] for r in
              values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows")).collect()}
    rows = [(i, lo + i * w, lo + (i + 1) * w, counts.get(i, 0)) for i in range(bins)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double, rows bigint")


def crosstab_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every pair of an a value and a b value, zero cells included: as many rows as the table has cells."""
    counts = materialise(df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("rows")))
    cells = counts.select(a).distinct().crossJoin(counts.select(b).distinct())
    return cells.join(counts, [a, b], "left").select(a, b, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def quantile_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """min, q1, median, q3, max and count of non-null values per numeric column.

    Quantiles interpolate linearly between order statistics, computed with
    the bounded-memory exact method of `operators.quantiles` over the cells
    laid out long (one group per column).
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("v")).select("v.*")
    basic = long.groupBy("column_name").agg(F.min("x").alias("min_value"), F.max("x").alias("max_value"),
                                            F.count("x").alias("count"))
    q = percentile_columns(long, "column_name", "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return basic.join(q, "column_name", "left").select(
        "column_name", "min_value", "q1", "median", "q3", "max_value", "count")
