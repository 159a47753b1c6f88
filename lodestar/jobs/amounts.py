"""Jobs on text amount columns: parsing, status counts, trace, gate, reconciliation, currencies.

The amount columns examined are the ledger's local and document amounts and
the campaign budget. Every job reuses the canonical parser, so a number is the
same whichever job reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.parse import (PARSE_MODES, STATUS_OK, add_parsed, currency_markers,
                                      strip_ws)
from lodestar.jobs.inputs import LEDGER_AMOUNTS, ledger_with_amounts, table
from lodestar.operators import amounts as ops


def _amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = ops.amount_column_stats(table(spark, data_dir, "ledger_lines"), "ledger_lines", LEDGER_AMOUNTS)
    camp = ops.amount_column_stats(table(spark, data_dir, "campaigns"), "campaigns", ["budget"])
    return ledger.unionByName(camp)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger amount as a number plus parse status (ok / null_token / unparseable)."""
    return ledger_with_amounts(spark, data_dir).select(
        "line_id", "amount_local_value", "amount_local_status", "amount_doc_value", "amount_doc_status")


def parse_amounts_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign budgets parsed under each explicit separator mode, so a user can force a locale."""
    explicit = [m for m in PARSE_MODES if m != "auto"]
    camp = table(spark, data_dir, "campaigns").select(
        "campaign_id", "budget", F.explode(F.array(*[F.lit(m) for m in explicit])).alias("mode"))
    parsed = add_parsed(camp, "budget", "value", "status", mode=F.col("mode"))
    return parsed.select("campaign_id", "mode", "budget", "value", "status")


def parse_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per amount column: rows that parse, are empty markers, or are broken."""
    return ops.parse_status_counts(_amount_stats(spark, data_dir))


def calc_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each amount measure is computed: status counts, success rate, range, magnitude."""
    return ops.calc_trace(_amount_stats(spark, data_dir))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each amount column may be summed, and why not."""
    return ops.validation_gate(ops.calc_trace(_amount_stats(spark, data_dir)))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive numeric-cast total versus canonical parsed total per amount column."""
    return ops.reconciliation(_amount_stats(spark, data_dir))


def dominant_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used currency marker of each amount text column."""
    ledger = ops.dominant_currency(table(spark, data_dir, "ledger_lines"), "ledger_lines", LEDGER_AMOUNTS)
    camp = ops.dominant_currency(table(spark, data_dir, "campaigns"), "campaigns", ["budget"])
    return ledger.unionByName(camp)


def detect_multi_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amount columns (and the ledger currency column) that mix more than one currency."""
    ledger = table(spark, data_dir, "ledger_lines")
    camp = table(spark, data_dir, "campaigns")

    def markers_long(df: DataFrame, tname: str, cols: list[str]) -> DataFrame:
        return (df.select(F.explode(F.array(*[
            F.struct(F.lit(tname).alias("table_name"), F.lit(c).alias("column_name"),
                     currency_markers(F.col(c)).alias("m")) for c in cols])).alias("x"))
            .select("x.table_name", "x.column_name", F.explode("x.m").alias("marker")))

    codes = ledger.select(F.lit("ledger_lines").alias("table_name"), F.lit("currency").alias("column_name"),
                          F.upper(strip_ws(F.col("currency"))).alias("marker"))
    long = (markers_long(ledger, "ledger_lines", LEDGER_AMOUNTS)
            .unionByName(markers_long(camp, "campaigns", ["budget"]))
            .unionByName(codes)
            .where(F.col("marker").isNotNull() & (F.col("marker") != ""))
            .distinct())
    sets = long.groupBy("table_name", "column_name").agg(F.array_sort(F.collect_list("marker")).alias("markers"))
    names = spark.createDataFrame(
        [("ledger_lines", "amount_local"), ("ledger_lines", "amount_doc"), ("ledger_lines", "currency"),
         ("campaigns", "budget")], "table_name string, column_name string")
    out = names.join(sets, ["table_name", "column_name"], "left").withColumn(
        "markers", F.coalesce(F.col("markers"), F.array().cast("array<string>")))
    return out.select("table_name", "column_name", "markers",
                      F.size("markers").cast("int").alias("marker_count"),
                      (F.size("markers") > 1).alias("mixed"))


def _string_column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of a table: kind, non-null count, parsed count, trimmed-value counts.

    Text cells are laid out long, reduced to distinct values with counts and
    parsed once per distinct value; numeric columns only need non-null counts.
    """
    numeric_types = ("tinyint", "smallint", "int", "bigint", "float", "double")
    text_cols = [c for c, t in df.dtypes if t == "string"]
    num_cols = [c for c, t in df.dtypes if t in numeric_types or t.startswith("decimal")]
    parts = []
    if text_cols:
        # Distinct (column, text) pairs with their counts: each distinct text is parsed once.
        distinct_cells = ops.long_text(df, text_cols).groupBy("column_name", "text").agg(
            F.count(F.lit(1)).alias("n"))
        long = add_parsed(distinct_cells, "text", "v", "st")
        trimmed = strip_ws(F.col("text"))
        seen = trimmed.isNotNull() & (trimmed != "")
        ok = F.col("st") == STATUS_OK
        n = F.col("n")

        def weighted(cond):
            return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

        parts.append(long.groupBy("column_name").agg(
            F.lit("parsed").alias("kind"), weighted(F.col("text").isNotNull()).alias("non_null"),
            weighted(ok).alias("parsed"), weighted(seen).alias("values_seen"),
            weighted(seen & ok).alias("numeric_values"),
            F.min(F.when(seen & ~ok, trimmed)).alias("example_text")))
    if num_cols:
        one = df.agg(*[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(num_cols)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit("numeric").alias("kind"),
                                  F.col(f"nn{i}").alias("non_null"), F.col(f"nn{i}").alias("parsed"),
                                  F.lit(None).cast("bigint").alias("values_seen"),
                                  F.lit(None).cast("bigint").alias("numeric_values"),
                                  F.lit(None).cast("string").alias("example_text"))
                         for i, c in enumerate(num_cols)])
        parts.append(one.select(F.inline(rows)))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select(F.lit(table_name).alias("table_name"), "*")


def _stats_for_tables(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    out = None
    for n in names:
        s = _string_column_stats(table(spark, data_dir, n), n)
        out = s if out is None else out.unionByName(s)
    return out


def numeric_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns usable as numbers: numeric columns plus text columns where half the values parse."""
    s = _stats_for_tables(spark, data_dir, ["ledger_lines", "campaigns", "page_metrics"])
    return s.select("table_name", "column_name", "kind", "non_null", "parsed",
                    ((F.col("kind") == "numeric") |
                     ((F.col("non_null") > 0) & (F.col("parsed") >= 0.5 * F.col("non_null")))).alias("included"))


def detect_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns mixing numbers and words (25 % to 92 % numeric, at least 20 values)."""
    s = _stats_for_tables(spark, data_dir, ["ledger_lines", "campaigns", "page_metrics"])
    s = s.where((F.col("kind") == "parsed") & (F.col("values_seen") >= 20))
    share = F.col("numeric_values") / F.col("values_seen")
    return s.select("table_name", "column_name", "values_seen", share.alias("numeric_share"),
                    share.between(0.25, 0.92).alias("flagged"), "example_text")
