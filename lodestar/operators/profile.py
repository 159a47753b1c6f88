"""Column profiling: summary statistics, moments, outliers, anomalies, normality.

Numeric columns are laid out long as (column_name, x) and grouped by column
name, so one aggregate serves any number of columns, with map-side partial
aggregation per column before the shuffle.
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lodestar.operators.materialise import materialise
from lodestar.operators.ordering import rank_within_groups
from lodestar.operators.quantiles import most_frequent, percentile_columns


def long_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, x double) for every cell of the numeric columns, nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("v")).select("v.column_name", "v.x")


def ordered_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Small frame of column names with their position, to order or left-join results."""
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                           "column_name string, pos int")


def corrected_skew(n: Column, g1: Column, m2_zero: Column) -> Column:
    """Bias-corrected sample skewness G1 from the population skewness g1."""
    return F.when((n >= 3) & ~m2_zero, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurtosis(n: Column, g2: Column, m2_zero: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from the population excess kurtosis g2."""
    return F.when((n >= 4) & ~m2_zero, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))


def moments(long: DataFrame) -> DataFrame:
    """Per column: n, rows, mean, std, variance, min, max, quartiles, mode, g1, g2, skew, kurtosis."""
    x = F.col("x")
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"), F.var_samp(x).alias("variance"),
        F.var_pop(x).alias("m2"),
        F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"))
    q = percentile_columns(long, "column_name", "x",
                           {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95})
    agg = agg.join(q, "column_name", "left").join(most_frequent(long, "column_name", "x"), "column_name", "left")
    n = F.col("n").cast("double")
    m2_zero = F.col("m2").isNull() | (F.col("m2") == 0)
    return agg.select(
        "*",
        corrected_skew(n, F.col("g1"), m2_zero).alias("skew"),
        corrected_kurtosis(n, F.col("g2"), m2_zero).alias("kurtosis"),
        m2_zero.alias("constant"))


def skewness_z(n: Column, skewness: Column) -> Column:
    """Skewness of a sample on the scale of a standard normal variable, if the sample is from a normal distribution.

    D'Agostino (1970): the skewness follows a Johnson SU curve, fitted by its variance and kurtosis.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3 * (n + 1) * (n + 3) * (n * n + 27 * n - 70) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    square = F.sqrt(2 * kurtosis - 2) - 1
    return F.asinh(skewness * F.sqrt((square - 1) / (2 * variance))) * F.sqrt(2 / F.log(square))


def kurtosis_z(n: Column, excess: Column) -> Column:
    """Kurtosis of a sample on the scale of a standard normal variable, if the sample is from a normal distribution.

    Anscombe and Glynn (1983): the kurtosis follows a shifted inverse chi-square with as many degrees of
    freedom as fit its own skewness; a cube root makes that normal.
    """
    away = excess + 6 / (n + 1)  # from the expected 3 (n - 1) / (n + 1)
    standard = away * (n + 1) * F.sqrt((n + 3) * (n + 5) / (24 * n * (n - 2) * (n - 3)))
    skewness = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + (16 + 8 * F.sqrt(skewness * skewness + 4)) / (skewness * skewness)
    root = F.cbrt(F.try_divide(1 - 2 / freedom, 1 + standard * F.sqrt(2 / (freedom - 4))))
    return (1 - 2 / (9 * freedom) - root) * F.sqrt(9 * freedom / 2)


def normality(n: Column, skewness: Column, excess: Column) -> Column:
    """Omnibus statistic against normality: near chi-square with two degrees of freedom for normal samples."""
    n = n.cast("double")
    return F.pow(skewness_z(n, skewness), 2) + F.pow(kurtosis_z(n, excess), 2)


def outlier_fences(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column: q1, q3 and the k x IQR fences."""
    q = percentile_columns(long, "column_name", "x", {"q1": 0.25, "q3": 0.75})
    n = long.groupBy("column_name").agg(F.count("x").alias("n"))
    iqr = F.col("q3") - F.col("q1")
    return n.join(q, "column_name", "left").select(
        "column_name", "n", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def outlier_report(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Outlier counts and extremes per column; the fence table (one row per column) is broadcast."""
    fences = outlier_fences(long, k)
    joined = long.where(F.col("x").isNotNull()).join(F.broadcast(fences), "column_name")
    out = F.when((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper")), F.col("x"))
    agg = joined.groupBy("column_name", "lower", "upper").agg(
        F.count(out).alias("outliers"), F.count(F.lit(1)).alias("n"),
        F.min(out).alias("min_outlier"), F.max(out).alias("max_outlier"))
    return agg.select("column_name", "lower", "upper", "outliers",
                      (F.lit(100.0) * F.col("outliers") / F.col("n")).alias("outlier_pct"),
                      "min_outlier", "max_outlier")


def zscore_counts(long: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per column: n, mean, sample std and how many values lie more than `threshold` std from the mean."""
    stats = long.groupBy("column_name").agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                            F.stddev_samp("x").alias("std"))
    joined = long.where(F.col("x").isNotNull()).join(F.broadcast(stats), "column_name")
    z_hit = (F.col("std") > 0) & (F.abs(F.col("x") - F.col("mean")) / F.col("std") > threshold)
    counts = joined.groupBy("column_name").agg(F.count_if(z_hit).alias("anomalies"))
    return stats.join(counts, "column_name", "left").select(
        "column_name", "n", "mean", "std", F.coalesce(F.col("anomalies"), F.lit(0)).alias("anomalies"))


@F.pandas_udf(DoubleType())
def _normal_quantile(share: pd.Series) -> pd.Series:
    return share.map(NormalDist().inv_cdf)


def normal_points(long: DataFrame) -> DataFrame:
    """Points of a normal Q-Q chart per column: column_name, rank, x, normal, fitted and r2.

    The values of a column in ascending order stand against the normal quantiles of their places; the nearer
    the points are to the fitted line, the nearer is the column to a normal distribution. Values are ranked in
    ranges, so a long column fills many tasks. Constant columns have no r2.
    """
    ranked = materialise(rank_within_groups(long.where("x is not null"), ["column_name"], [F.col("x")]))
    sizes = ranked.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    points = ranked.join(F.broadcast(sizes), "column_name").withColumn("normal", _normal_quantile((F.col("rank") - 0.5) / F.col("n")))
    points = materialise(points.select("column_name", "rank", "x", "normal"))
    lines = points.groupBy("column_name").agg(F.regr_slope("x", "normal").alias("slope"), F.regr_intercept("x", "normal").alias("start"),
                                              F.when(F.min("x") < F.max("x"), F.regr_r2("x", "normal")).alias("r2"))
    return points.join(F.broadcast(lines), "column_name").select("column_name", "rank", "x", "normal", (F.col("start") + F.col("slope") * F.col("normal")).alias("fitted"), "r2")
