"""Questions to the web shop: totals per product category, a printed sales report, customer cohorts, a chart sample."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws
from lodestar.functions.text import product_key
from lodestar.jobs.inputs import table
from lodestar.operators.sample import sample_rows
from lodestar.plans.detail_query import Detail, Total, answer_by_detail
from lodestar.plans.model_query import Answer, infer_edges_by_name
from lodestar.plans.pivot import Measure, PivotSpec, build_pivot, in_display_order

log = logging.getLogger(__name__)

CATEGORY_DETAILS = [
    Detail("products", [Total("products", "count"), Total("price_sum", "sum", "unit_price")]),
    Detail("stock_moves", [Total("units_moved", "sum", "quantity")]),
    Detail("shop_orders", [Total("revenue", "sum", "amount")], [{"column": "status", "op": "==", "value": "paid"}]),
    Detail("recommendations", [Total("open_recommendations", "count")], [{"column": "status", "op": "==", "value": "open"}]),
]


def category_answer(spark: SparkSession, data_dir: str, details: list[Detail] | None = None) -> Answer:
    """Measures of several detail tables per product category, with the echo of the question."""
    details = details or CATEGORY_DETAILS
    frames = {d.table: table(spark, data_dir, d.table) for d in details}
    frames = {name: df if name == "products" else df.withColumn("product_code", product_key("product_code")) for name, df in frames.items()}
    frames.setdefault("products", table(spark, data_dir, "products"))
    return answer_by_detail(frames, "products", ["category"], details, infer_edges_by_name(frames))


def category_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price, units moved, order revenue and open recommendations per product category."""
    answer = category_answer(spark, data_dir)
    log.info("question: %s", answer.echo)
    return answer.df


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders by country, segment and channel in printing order, each subtotal after its details."""
    orders = table(spark, data_dir, "shop_orders").where("status = 'paid'").select(
        "customer_no", F.lower(strip_ws(F.col("channel"))).alias("channel"), "amount")
    customers = table(spark, data_dir, "shop_customers").select(
        "customer_id", F.upper(strip_ws(F.col("country"))).alias("country"), "segment")
    sales = orders.join(customers, F.col("customer_no") == F.col("customer_id"), "left")
    rows = ["country", "segment", "channel"]
    measures = [Measure(None, "count", alias="orders"), Measure("customer_no", "count_distinct", alias="customers"),
                Measure("amount", "sum", alias="amount_sum")]
    cells = build_pivot(sales, PivotSpec(rows, measures, subtotals=True)).df
    return in_display_order(cells, rows, "amount_sum").select(
        "position", (len(rows) - F.col("level")).cast("int").alias("level"), *rows, "orders", "customers", F.col("amount_sum").cast("double"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend.

    Orders shrink to one row per customer and month before anything is compared, so a customer with
    many orders is as light as any other.
    """
    orders = table(spark, data_dir, "shop_orders").where("customer_no is not null and not status <=> 'cancelled'")
    months = orders.groupBy("customer_no", F.trunc("ordered_on", "month").alias("month")).agg(F.sum("amount").alias("amount"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_no")))
    number = F.months_between("month", "cohort").cast("int").alias("month_number")
    active = months.groupBy("cohort", number).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("amount_sum"))
    last = active.agg(F.max(F.add_months("cohort", F.col("month_number"))).alias("last"))
    sizes = active.where("month_number = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    numbers = F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("month_number")
    grid = sizes.join(F.broadcast(last)).select("cohort", "cohort_size", numbers)
    found = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort", "month_number"], "left").select(
        "cohort", "month_number", "cohort_size", found.alias("active_customers"), (found / F.col("cohort_size")).alias("retention"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"))


def scatter_sample(spark: SparkSession, data_dir: str, points: int = 500) -> DataFrame:
    """Random points of a chart of spend against conversions, the same ones on every run."""
    campaigns = table(spark, data_dir, "campaigns").where("spend is not null and conversions is not null")
    return sample_rows(campaigns.select("campaign_id", "spend", "conversions"), points)


# The same results as SQL statements (DuckDB).

CATEGORY_QUESTION_SQL = """
WITH m AS (SELECT upper(trim(product_code)) AS k, sum(quantity) AS v FROM stock_moves GROUP BY 1),
o AS (SELECT upper(trim(product_code)) AS k, sum(amount) AS v FROM shop_orders WHERE status = 'paid' GROUP BY 1),
r AS (SELECT upper(trim(product_code)) AS k, count(*) AS v FROM recommendations WHERE status = 'open' GROUP BY 1)
SELECT category, count(*)::BIGINT AS products, coalesce(sum(unit_price), 0)::DOUBLE AS price_sum, coalesce(sum(m.v), 0)::DOUBLE AS units_moved,
       coalesce(sum(o.v), 0)::DOUBLE AS revenue, coalesce(sum(r.v), 0)::BIGINT AS open_recommendations
FROM products p LEFT JOIN m ON m.k = p.product_code LEFT JOIN o ON o.k = p.product_code LEFT JOIN r ON r.k = p.product_code
GROUP BY category
"""

SALES_REPORT_SQL = """
WITH s AS (
  SELECT upper(trim(country)) AS country, segment, lower(trim(channel)) AS channel, customer_no, amount
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_no = c.customer_id WHERE o.status = 'paid'),
g AS (
  SELECT 3 - grouping(country) - grouping(segment) - grouping(channel) AS level, country, segment, channel, count(*) AS orders,
         count(DISTINCT customer_no) AS customers, coalesce(sum(amount), 0)::DOUBLE AS amount_sum
  FROM s GROUP BY ROLLUP (country, segment, channel)),
k AS (
  SELECT *, max(round(amount_sum, 2)) FILTER (level = 1) OVER (PARTITION BY level = 0, country) AS by_country,
         max(round(amount_sum, 2)) FILTER (level = 2) OVER (PARTITION BY level < 2, country, segment) AS by_segment FROM g)
SELECT row_number() OVER (ORDER BY level = 0, by_country DESC NULLS LAST, country NULLS LAST, level = 1, by_segment DESC NULLS LAST,
                                   segment NULLS LAST, level = 2, round(amount_sum, 2) DESC, channel NULLS LAST)::INT AS position,
       level::INT AS level, country, segment, channel, orders, customers, amount_sum
FROM k
"""

CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT customer_no AS c, date_trunc('month', ordered_on)::DATE AS month, amount FROM shop_orders
           WHERE customer_no IS NOT NULL AND status IS DISTINCT FROM 'cancelled'),
f AS (SELECT c, min(month) AS cohort FROM o GROUP BY c),
n AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
g AS (SELECT *, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS month_number FROM n),
a AS (SELECT cohort, date_diff('month', cohort, month) AS month_number, count(DISTINCT c) AS active, sum(amount) AS amount
      FROM o JOIN f USING (c) GROUP BY ALL)
SELECT cohort, month_number::INT AS month_number, cohort_size, coalesce(active, 0)::BIGINT AS active_customers,
       coalesce(active, 0) / cohort_size AS retention, coalesce(amount, 0)::DOUBLE AS amount_sum
FROM g LEFT JOIN a USING (cohort, month_number)
"""
