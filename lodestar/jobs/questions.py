"""Everyday questions to uploaded tables: grouped totals, best cells of a filtered pivot, repeated exports, page traffic."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.filters import apply_filters
from lodestar.jobs.inputs import table
from lodestar.jobs.shaping import page_metrics_import
from lodestar.operators.grain import rows_with_repeated_keys
from lodestar.operators.group_by import group_by_step
from lodestar.operators.ordering import rank_and_running_sum
from lodestar.operators.quantiles import exact_percentiles

MOVE_TOTALS = [
    {"column": "quantity", "how": "sum", "name": "total"},
    {"column": "quantity", "how": "count", "name": "total"},
    {"column": "quantity", "how": "mean"},
    {"column": "quantity", "how": "min"},
    {"column": "quantity", "how": "max"},
    {"column": "quantity", "how": "first"},
    {"column": "product_code", "how": "nunique"},
]

SALES_FILTERS = [
    {"column": "ordered_on", "op": "between", "min": datetime.date(2024, 4, 1), "max": datetime.date(2024, 12, 31)},
    {"column": "status", "op": "!=", "value": "cancelled"},
    {"column": "product_code", "op": "not_null"},
]


def step_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the stock movements per warehouse and unit."""
    return group_by_step(table(spark, data_dir, "stock_moves"), ["warehouse", "unit"], MOVE_TOTALS, ["recorded_at", "move_id"])


def pivot_top_cells(spark: SparkSession, data_dir: str, cells: int = 20) -> DataFrame:
    """The product months with the highest sales, and a grand total over all orders that pass the filters.

    Medians are worked out for the returned cells alone, so no task collects the amounts of a product.
    """
    orders, _ = apply_filters(table(spark, data_dir, "shop_orders"), SALES_FILTERS)
    orders = orders.select(F.date_format("ordered_on", "yyyy-MM").alias("month"), "product_code", "amount")
    measures = [F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"), F.avg("amount").alias("amount_avg"), F.count(F.lit(1)).alias("orders")]
    best = orders.groupBy("month", "product_code").agg(*measures).orderBy(F.desc("amount_sum"), "month", "product_code").limit(cells).collect()
    rows = [(i + 1, *r) for i, r in enumerate(best)] + [(0, None, None, *orders.agg(*measures).first())]
    found = spark.createDataFrame(rows, "position int, month string, product_code string, amount_sum double, amount_avg double, orders bigint")
    places = F.broadcast(found.where("position > 0").select("month", "product_code", "position"))
    amounts = orders.join(places, ["month", "product_code"]).select("position", "amount").unionByName(orders.select(F.lit(0).alias("position"), "amount"))
    medians = exact_percentiles(amounts, "position", "amount", [0.5]).select("position", F.col("value").alias("amount_median"))
    total = F.col("position") == 0
    return found.join(medians, "position", "left").select(
        total.alias("is_total"), F.when(~total, F.col("position")).alias("position"), "month", "product_code", "amount_sum", "amount_avg", "amount_median", "orders")


def ledger_grain_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger line ids on more than one row, with the number of different versions and the columns that differ.

    Cells are compared by 64-bit hashes, so the long line texts stay out of the shuffle, as do nearly all
    lines whose id doesn't repeat.
    """
    lines = table(spark, data_dir, "ledger_lines")
    others = [c for c in lines.columns if c != "line_id"]
    hashed = rows_with_repeated_keys(lines, "line_id").select("line_id", *[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(c) for c in others])
    differing = F.array_compact(F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in others]))
    found = hashed.withColumn("version", F.xxhash64(*others)).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("version").alias("versions"), differing.alias("differing"))
    return found.where("copies > 1")


def page_traffic_review(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Pages of a site as dead, winner or other, by their clicks and impressions in the latest days."""
    rows = page_metrics_import(spark, data_dir)
    latest = rows.agg(F.max("report_date").alias("latest"))
    recent = rows.join(F.broadcast(latest), F.col("report_date") >= F.date_sub("latest", days))
    pages = recent.groupBy("slug").agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    ranked = rank_and_running_sum(pages, [F.desc("clicks"), F.asc("slug")], "clicks")
    winners = ranked.agg(F.greatest(F.floor(F.count_if(F.col("clicks") > 0) / 4), F.lit(1)).alias("winners"))
    bucket = (F.when((F.col("clicks") == 0) & (F.col("impressions") == 0), "dead")
              .when((F.col("clicks") > 0) & (F.col("rank") <= F.col("winners")), "winner").otherwise("other"))
    return ranked.join(F.broadcast(winners)).select("slug", "clicks", "impressions", bucket.alias("bucket"))


# The same results as SQL statements (DuckDB).

STEP_GROUP_BY_SQL = """
SELECT warehouse, unit, coalesce(sum(quantity), 0.0) AS total, count(quantity) AS total_2, avg(quantity) AS quantity_mean,
       min(quantity) AS quantity_min, max(quantity) AS quantity_max,
       first(quantity ORDER BY recorded_at NULLS FIRST, move_id NULLS FIRST, quantity) FILTER (quantity IS NOT NULL) AS quantity_first,
       count(DISTINCT product_code) AS product_code_nunique
FROM stock_moves GROUP BY warehouse, unit
"""

PIVOT_TOP_CELLS_SQL = """
WITH o AS (
  SELECT strftime(ordered_on, '%Y-%m') AS month, product_code, amount FROM shop_orders
  WHERE ordered_on BETWEEN DATE '2024-04-01' AND DATE '2024-12-31' AND status IS DISTINCT FROM 'cancelled' AND product_code IS NOT NULL),
g AS (
  SELECT month, product_code, coalesce(sum(amount), 0.0) AS s, avg(amount) AS a, median(amount) AS m, count(*) AS n FROM o GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY s DESC, month, product_code)::INT AS position, * FROM g)
SELECT false AS is_total, position, month, product_code, s AS amount_sum, a AS amount_avg, m AS amount_median, n AS orders FROM r WHERE position <= 20
UNION ALL
SELECT true, NULL, NULL, NULL, coalesce(sum(amount), 0.0), avg(amount), median(amount), count(*) FROM o
"""

LEDGER_GRAIN_REPEATS_SQL = """
WITH c AS (
  SELECT line_id, unnest(['company_code', 'fiscal_year', 'doc_number', 'line_no', 'posting_date', 'gl_account', 'cost_center', 'currency',
                          'amount_local', 'amount_doc', 'line_text', 'loaded_at']) AS name, generate_subscripts(range(12), 1) AS i,
         unnest([company_code, fiscal_year::VARCHAR, doc_number, line_no::VARCHAR, posting_date, gl_account, cost_center, currency,
                 amount_local, amount_doc, line_text, loaded_at::VARCHAR]) AS cell
  FROM ledger_lines),
d AS (
  SELECT line_id, name, i FROM c GROUP BY ALL
  HAVING count(DISTINCT cell) + (count(*) > count(cell))::INT > 1),
v AS (SELECT line_id, count(*) AS versions, sum(n)::BIGINT AS copies FROM (SELECT *, count(*) AS n FROM ledger_lines GROUP BY ALL) GROUP BY line_id)
SELECT v.line_id, copies, versions, coalesce(list(name ORDER BY i) FILTER (name IS NOT NULL), []) AS differing
FROM v LEFT JOIN d ON v.line_id IS NOT DISTINCT FROM d.line_id WHERE copies > 1 GROUP BY ALL
"""
