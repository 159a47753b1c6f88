"""Per-column statistics of parsed amount text: status counts, trace, gate, reconciliation.

All statistics of all amount columns of one table come out of a single
aggregate over one scan, then are turned long (one row per column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.materialise import materialise
from lodestar.operators.quantiles import percentile_columns
from lodestar.functions.parse import (STATUS_BAD, STATUS_NULL, STATUS_OK, add_parsed,
                                      currency_markers, marker_order, naive_number)

GATE_MIN_SUCCESS = 0.5
GATE_MAX_INFLATION = 50.0


def with_amounts(df: DataFrame, columns: list[str], mode: str = "auto") -> DataFrame:
    """Add `<col>_value` and `<col>_status` for every amount text column."""
    for c in columns:
        df = add_parsed(df, c, f"{c}_value", f"{c}_status", mode)
    return df


def long_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, text) pairs: one row per cell of the given columns."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text")) for c in columns
    ])).alias("x")).select("x.column_name", "x.text")


def amount_column_stats(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per amount column with counts by status, sums, range, median |value|, naive cast.

    Columns: table_name, column_name, total_rows, ok_rows, null_rows, bad_rows,
    parsed_sum, min_value, max_value, median_abs, naive_sum, naive_rows, rescued_rows.

    The cells are laid out long, parsed by one parser instance, and grouped
    by column name; the map-side partial aggregate leaves one row per column
    and task before the shuffle.
    """
    long = add_parsed(long_text(df, columns), "text", "v", "st").withColumn("nv", naive_number(F.col("text")))
    # Parsed once: the aggregates and the exact median read the narrow result.
    long = materialise(long.select("column_name", "v", "st", "nv"))
    v, st, nv = F.col("v"), F.col("st"), F.col("nv")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(st == STATUS_OK).alias("ok_rows"),
        F.count_if(st == STATUS_NULL).alias("null_rows"),
        F.count_if(st == STATUS_BAD).alias("bad_rows"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("parsed_sum"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.coalesce(F.sum(nv), F.lit(0.0)).alias("naive_sum"),
        F.count(nv).alias("naive_rows"),
        F.count_if((st == STATUS_OK) & nv.isNull()).alias("rescued_rows"))
    med = percentile_columns(long.select("column_name", F.abs(v).alias("av")), "column_name", "av",
                             {"median_abs": 0.5})
    stats = stats.join(med, "column_name", "left")
    return stats.select(F.lit(table_name).alias("table_name"), "column_name", "total_rows", "ok_rows", "null_rows",
                        "bad_rows", "parsed_sum", "min_value", "max_value", "median_abs", "naive_sum", "naive_rows",
                        "rescued_rows")


def calc_trace(stats: DataFrame) -> DataFrame:
    """How a summed amount was computed: rows by status, success rate, range, magnitude."""
    usable = F.col("total_rows") - F.col("null_rows")
    return stats.select(
        "table_name", "column_name", "total_rows",
        F.col("ok_rows").alias("valid_rows"), "null_rows",
        F.col("bad_rows").alias("unparseable_rows"),
        F.when(usable == 0, F.lit(1.0)).otherwise(F.col("ok_rows") / usable).alias("success_rate"),
        "min_value", "max_value", F.col("parsed_sum").alias("total"), "median_abs",
        F.when(F.col("ok_rows") == 0, F.lit(0.0))
        .otherwise(F.col("parsed_sum") / F.col("ok_rows")).alias("implied_per_row"),
    )


def validation_gate(trace: DataFrame) -> DataFrame:
    """Block a sum when too little parses or when the per-row value is implausibly large."""
    inflation = (F.when(F.col("median_abs").isNull() | (F.col("median_abs") == 0), F.lit(0.0))
                 .otherwise(F.abs(F.col("implied_per_row")) / F.col("median_abs")))
    low = (F.col("success_rate") < GATE_MIN_SUCCESS) & (F.col("unparseable_rows") > 0)
    return (trace.withColumn("inflation", inflation)
            .select("table_name", "column_name", "success_rate", "inflation",
                    (low | (F.col("inflation") > GATE_MAX_INFLATION)).alias("blocked"),
                    F.when(low, F.lit("low_success"))
                    .when(F.col("inflation") > GATE_MAX_INFLATION, F.lit("inflation")).alias("reason")))


def parse_status_counts(stats: DataFrame) -> DataFrame:
    ok_bad = F.col("ok_rows") + F.col("bad_rows")
    return stats.select(
        "table_name", "column_name", "total_rows", "ok_rows", "null_rows", "bad_rows",
        F.when(ok_bad == 0, F.lit(None).cast("double")).otherwise(F.col("ok_rows") / ok_bad)
        .alias("success_rate"),
        "parsed_sum")


def reconciliation(stats: DataFrame) -> DataFrame:
    """Naive numeric cast versus canonical parse, and what the naive cast loses."""
    return stats.select(
        "table_name", "column_name", "naive_sum", "naive_rows", "parsed_sum", "ok_rows",
        "null_rows", F.col("bad_rows").alias("unparseable_rows"),
        (F.col("parsed_sum") - F.col("naive_sum")).alias("difference"), "rescued_rows")


def dominant_currency(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Most frequent currency marker per column (symbols beat codes on ties, then list order).

    Markers are exploded and counted with a map-side partial aggregate; the
    per-column pick happens on the tiny (column, marker) count table.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), currency_markers(F.col(c)).alias("markers"))
        for c in columns])).alias("x")).select("x.column_name", "x.markers")
    # One row per marker occurrence, or one marker-less row per value; pos 0
    # marks the first marker of a value, so values_with_marker needs no second scan.
    counts = (long.select("column_name", F.posexplode_outer("markers").alias("pos", "marker"))
              .groupBy("column_name", "marker")
              .agg(F.count(F.lit(1)).alias("marker_count"), F.count_if(F.col("pos") == 0).alias("first_hits")))
    has = F.col("marker").isNotNull()
    best = counts.groupBy("column_name").agg(
        F.sum("first_hits").alias("values_with_marker"),
        F.min_by(F.when(has, F.struct("marker", "marker_count")),
                 F.when(has, F.struct((-F.col("marker_count")).alias("neg"),
                                      marker_order(F.col("marker")).alias("o")))).alias("b"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(best, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("b.marker").alias("marker"),
                    F.coalesce(F.col("b.marker_count"), F.lit(0)).cast("bigint").alias("marker_count"),
                    F.coalesce(F.col("values_with_marker"), F.lit(0)).cast("bigint").alias("values_with_marker")))
