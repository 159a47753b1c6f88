"""General-ledger jobs: pivots with totals, drill-through, histogram, grain, typed ingest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import cast_date_text
from lodestar.functions.parse import add_parsed, strip_ws
from lodestar.jobs.inputs import ledger_with_amounts, table
from lodestar.operators import amounts as amount_ops
from lodestar.operators.aggregate import equal_width_histogram, top_values
from lodestar.operators.grain import detect_grain as grain_of
from lodestar.plans.pivot import Measure, PivotResult, PivotSpec, build_pivot

log = logging.getLogger(__name__)


def pivot_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amounts by company and fiscal year with company subtotals and a grand total.

    level 0 = (company, fiscal_year) cells, 1 = company subtotals, 2 = grand total.
    """
    ledger = table(spark, data_dir, "ledger_lines").withColumn("company", strip_ws(F.col("company_code")))
    spec = PivotSpec(rows=["company", "fiscal_year"], subtotals=True, grand_total=True, measures=[
        Measure("amount_local", "sum", "amount_sum", parse=True),
        Measure(None, "count", "lines"),
        Measure("doc_number", "count_distinct", "docs")])
    res = build_pivot(ledger, spec)
    return res.df.select("level", "company", "fiscal_year", F.col("amount_sum").cast("double"),
                         "lines", "docs")


def amount_by_year(spark: SparkSession, data_dir: str) -> tuple[PivotResult, DataFrame, DataFrame]:
    """Pivot 'local amount by fiscal year' behind its validation gate.

    Returns (pivot, trace, gate). The gate is evaluated first, in a small job
    of its own; when it blocks, the pivot holds no rows and the reason is in
    its warnings.
    """
    ledger = table(spark, data_dir, "ledger_lines")
    stats = amount_ops.amount_column_stats(ledger, "ledger_lines", ["amount_local"])
    trace = amount_ops.calc_trace(stats)
    gate = amount_ops.validation_gate(trace)
    verdict = gate.select("blocked", "reason").first()
    spec = PivotSpec(rows=["fiscal_year"], grand_total=True, measures=[
        Measure("amount_local", "sum", "amount_sum", parse=True),
        Measure(None, "count", "row_count"),
        Measure("amount_local", "count", "ok_rows", parse=True)])
    res = build_pivot(ledger, spec)
    out = res.df.select("fiscal_year", (F.col("level") == 1).alias("is_total"),
                        F.col("amount_sum").cast("double"), "row_count", "ok_rows")
    if verdict is not None and verdict["blocked"]:
        reason = f"sum of amount_local blocked by the validation gate: {verdict['reason']}"
        log.warning(reason)
        res.warnings.append(reason)
        out = out.limit(0)
    return PivotResult(out, res.warnings), trace, gate


def ledger_amount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local amount by fiscal year with a grand total, gated and traced."""
    return amount_by_year(spark, data_dir)[0].df


def explain_cell(spark: SparkSession, data_dir: str, company: str = "1000",
                 fiscal_year: int = 2023) -> DataFrame:
    """Drill through one pivot cell: the ledger rows behind (company, fiscal year) and their values."""
    ledger = table(spark, data_dir, "ledger_lines").where(
        (strip_ws(F.col("company_code")) == company) & (F.col("fiscal_year") == fiscal_year))
    return add_parsed(ledger, "amount_local", "value", "status").select(
        "line_id", "amount_local", "value", "status")


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of parsed local amounts, empty bins included."""
    values = ledger_with_amounts(spark, data_dir, ["amount_local"]).select(F.col("amount_local_value").alias("x"))
    return equal_width_histogram(values, "x", bins)


def value_counts_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five most frequent cost centres with their line counts."""
    return top_values(table(spark, data_dir, "ledger_lines"), "cost_center", k)


def detect_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest candidate key of the ledger that identifies every row."""
    candidates = [["line_id"], ["doc_number"], ["doc_number", "line_no"], ["company_code", "doc_number"],
                  ["line_id", "loaded_at"]]
    return grain_of(table(spark, data_dir, "ledger_lines"), candidates)


def cast_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting-date text to dates: year-first when it starts with a year, else day-first."""
    d = cast_date_text(F.col("posting_date"))
    return table(spark, data_dir, "ledger_lines").select(
        "line_id", "posting_date", d.getField("day").alias("posting_day"),
        d.getField("status").alias("date_status"))


def detect_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether day/month order of a/b/yyyy-shaped dates can be told from the data."""
    t = strip_ws(F.col("posting_date"))
    shape = r"^([0-9]{1,2})([/.\-])([0-9]{1,2})\2[0-9]{4}$"
    shaped = table(spark, data_dir, "ledger_lines").select(
        t.rlike(shape).alias("ok"), F.regexp_extract(t, shape, 1).alias("a"),
        F.regexp_extract(t, shape, 3).alias("b")).where("ok")
    a, b = F.col("a").cast("int"), F.col("b").cast("int")
    agg = shaped.agg(F.count(F.lit(1)).alias("shaped_values"),
                     F.count_if(a > 12).alias("first_over_12"),
                     F.count_if(b > 12).alias("second_over_12"),
                     F.count_if((a <= 12) & (b <= 12)).alias("both_le_12"))
    return agg.select(
        "*",
        ((F.col("shaped_values") >= 5) & (F.col("first_over_12") == 0) & (F.col("second_over_12") == 0))
        .alias("ambiguous"),
        F.when((F.col("first_over_12") > 0) & (F.col("second_over_12") == 0), F.lit("day_first"))
        .when((F.col("second_over_12") > 0) & (F.col("first_over_12") == 0), F.lit("month_first"))
        .otherwise(F.lit("unknown")).alias("likely_order"))


# SQL statement (DuckDB) stating the same result as value_counts_topk.
VALUE_COUNTS_TOPK_SQL = """
SELECT value, rows, rank::INTEGER AS rank FROM (
  SELECT cost_center AS value, count(*)::BIGINT AS rows,
         row_number() OVER (ORDER BY count(*) DESC, cost_center) AS rank
  FROM ledger_lines WHERE cost_center IS NOT NULL GROUP BY cost_center) t
WHERE rank <= 5
"""

DETECT_GRAIN_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM ledger_lines) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_lines) t) AS distinct_full),
k AS (
  SELECT 0 AS pos, ['line_id'] AS columns, (SELECT count(*) FROM (SELECT DISTINCT line_id FROM ledger_lines) t) AS d
  UNION ALL SELECT 1, ['doc_number'], (SELECT count(*) FROM (SELECT DISTINCT doc_number FROM ledger_lines) t)
  UNION ALL SELECT 2, ['doc_number', 'line_no'],
                   (SELECT count(*) FROM (SELECT DISTINCT doc_number, line_no FROM ledger_lines) t)
  UNION ALL SELECT 3, ['company_code', 'doc_number'],
                   (SELECT count(*) FROM (SELECT DISTINCT company_code, doc_number FROM ledger_lines) t)
  UNION ALL SELECT 4, ['line_id', 'loaded_at'],
                   (SELECT count(*) FROM (SELECT DISTINCT line_id, loaded_at FROM ledger_lines) t)),
u AS (SELECT k.*, c.*, k.d = c.total_rows AS is_unique FROM k, c)
SELECT columns, d::BIGINT AS distinct_rows, total_rows::BIGINT AS total_rows, is_unique AS "unique",
       coalesce(pos = (SELECT min(pos) FROM u WHERE is_unique), false) AS is_grain,
       (total_rows - distinct_full)::BIGINT AS duplicate_rows
FROM u
"""

DETECT_AMBIGUOUS_DATES_SQL = """
WITH t AS (SELECT regexp_extract(trim(posting_date), '^([0-9]{1,2})([/.-])([0-9]{1,2})([/.-])[0-9]{4}$',
                                 ['a', 's1', 'b', 's2']) AS m
           FROM ledger_lines),
s AS (SELECT m['a']::INTEGER AS a, m['b']::INTEGER AS b FROM t WHERE m['a'] <> '' AND m['s1'] = m['s2']),
c AS (SELECT count(*)::BIGINT AS shaped_values, count(*) FILTER (WHERE a > 12)::BIGINT AS first_over_12,
             count(*) FILTER (WHERE b > 12)::BIGINT AS second_over_12,
             count(*) FILTER (WHERE a <= 12 AND b <= 12)::BIGINT AS both_le_12 FROM s)
SELECT *, shaped_values >= 5 AND first_over_12 = 0 AND second_over_12 = 0 AS ambiguous,
       CASE WHEN first_over_12 > 0 AND second_over_12 = 0 THEN 'day_first'
            WHEN second_over_12 > 0 AND first_over_12 = 0 THEN 'month_first' ELSE 'unknown' END AS likely_order
FROM c
"""
