"""Inventory jobs on stock movements: product signals, stock-out risk, ageing tiers, recommendations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.jobs.inputs import stock_moves_keyed, table
from lodestar.operators import inventory as inv
from lodestar.operators.materialise import materialise
from lodestar.sources.results import append_new, results_folder


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.product_signals(stock_moves_keyed(spark, data_dir))


def inventory_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product history length, average daily quantity, trend line, idle days and forecast sums."""
    return _signals(spark, data_dir)


def inventory_declining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose daily demand trend is falling."""
    return inv.declining(_signals(spark, data_dir))


def inventory_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at risk of running out within 14 days."""
    return inv.stockout(_signals(spark, data_dir))


def inventory_discount_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ageing-stock discount tiers from days since the product last moved."""
    return inv.discount_tiers(_signals(spark, data_dir))


def recommendation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation candidates from the six inventory rules."""
    return inv.recommendation_candidates(_signals(spark, data_dir))


def new_recommendations(candidates: DataFrame, stored: DataFrame, project: int, day) -> DataFrame:
    """Candidates that the project doesn't hold a recommendation of the same day for, with type and product equal."""
    today = stored.where((F.col("project_id") == project) & (F.to_date("created_at") == F.lit(day)))
    fresh = candidates.join(today.select("rec_type", "product_code"), ["rec_type", "product_code"], "left_anti")
    return fresh.select(F.lit(project).cast("bigint").alias("project_id"), "rec_type", "product_code", "priority",
                        "confidence", "deadline_days", F.lit("open").alias("status"))


def inventory_recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run for the first project: the recommendations that the table doesn't hold for the latest day of movements.

    They are appended to the job's own store, where a second run on the same day adds nothing.
    """
    moves = stock_moves_keyed(spark, data_dir)
    day = moves.where(F.col("quantity").isNotNull()).agg(F.max("move_date")).first()[0]
    project = table(spark, data_dir, "projects").agg(F.min("project_id")).first()[0]
    candidates = inv.recommendation_candidates(inv.product_signals(moves))
    fresh = materialise(new_recommendations(candidates, table(spark, data_dir, "recommendations"), project, day))
    append_new(fresh.withColumn("created_at", F.lit(day).cast("timestamp")),
               os.path.join(results_folder(spark, "inventory_recommendations_refresh", data_dir), "recommendations"),
               ["project_id", "rec_type", "product_code", "created_at"])
    return fresh


# SQL statement (DuckDB): signals from an explicitly gap-filled daily series and a
# least-squares fit over it (the job itself uses the closed form without gap filling).
INVENTORY_SIGNALS_CTE = """
WITH k AS (SELECT upper(trim(product_code)) AS product_code, move_date, quantity FROM stock_moves
           WHERE quantity IS NOT NULL),
last_move AS (SELECT max(move_date) AS as_of FROM k),
d AS (SELECT product_code, move_date, sum(quantity) AS q FROM k GROUP BY 1, 2),
b AS (SELECT product_code, min(move_date) AS lo, max(move_date) AS hi FROM d GROUP BY 1),
cal AS (SELECT b.product_code, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS day FROM b),
s AS (SELECT cal.product_code, cal.day, coalesce(d.q, 0.0) AS q,
             (cal.day - b.lo)::DOUBLE AS x FROM cal JOIN b USING (product_code)
      LEFT JOIN d ON d.product_code = cal.product_code AND d.move_date = cal.day),
f AS (SELECT product_code, count(*) AS n, avg(q) AS avg_daily,
             coalesce(regr_slope(q, x), 0.0) AS slope, max(day) AS last_day,
             arg_max(q, day) AS last_day_qty FROM s GROUP BY 1),
g AS (SELECT *, avg_daily - slope * (n - 1) / 2.0 AS intercept FROM f),
signals AS (
  SELECT product_code, n::INTEGER AS history_days, avg_daily, slope, intercept,
         ((SELECT as_of FROM last_move) - last_day)::INTEGER AS days_since_last_activity, last_day_qty,
         7 * intercept + slope * (7 * n + 21) AS next_7_days,
         14 * intercept + slope * (14 * n + 91) AS next_14_days,
         30 * intercept + slope * (30 * n + 435) AS next_30_days
  FROM g),
risk AS (
  SELECT product_code, last_day_qty AS stock_remaining, avg_daily AS avg_daily_outflow,
         last_day_qty / avg_daily AS days_to_zero
  FROM signals WHERE avg_daily > 0 AND last_day_qty / avg_daily <= 14),
tiers AS (
  SELECT product_code, days_since_last_activity,
         CASE WHEN days_since_last_activity > 120 THEN 'bundle_clearance'
              WHEN days_since_last_activity > 90 THEN 'deep_discount' ELSE 'light_discount' END AS tier,
         CASE WHEN days_since_last_activity > 120 THEN NULL
              WHEN days_since_last_activity > 90 THEN 30 ELSE 20 END::INTEGER AS discount_pct,
         avg_daily
  FROM signals WHERE days_since_last_activity > 60),
rules AS (
  SELECT 'investigate' AS rec_type, product_code, 'high' AS priority, 0.7 AS confidence, 14 AS deadline_days
  FROM signals WHERE slope < 0
  UNION ALL
  SELECT 'reorder', product_code, CASE WHEN days_to_zero <= 3 THEN 'high' ELSE 'medium' END,
         CASE WHEN days_to_zero <= 3 THEN 0.85 ELSE 0.7 END, greatest(1, trunc(days_to_zero))::INTEGER FROM risk
  UNION ALL
  SELECT 'discount', product_code, CASE WHEN tier = 'deep_discount' THEN 'high' ELSE 'medium' END,
         CASE WHEN tier = 'deep_discount' THEN 0.65 ELSE 0.55 END, 14 FROM tiers
  WHERE tier IN ('light_discount', 'deep_discount')
  UNION ALL
  SELECT CASE WHEN avg_daily > 0 THEN 'bundle' ELSE 'clearance' END, product_code,
         CASE WHEN avg_daily > 0 THEN 'medium' ELSE 'high' END, CASE WHEN avg_daily > 0 THEN 0.55 ELSE 0.7 END,
         CASE WHEN avg_daily > 0 THEN 21 ELSE 30 END FROM tiers WHERE tier = 'bundle_clearance'
  UNION ALL
  SELECT 'promote', product_code, 'medium', 0.6, 14 FROM signals
  WHERE slope > 0 AND days_since_last_activity <= 7 AND history_days >= 7
    AND product_code NOT IN (SELECT product_code FROM risk))
"""

INVENTORY_PRODUCTS_SQL = INVENTORY_SIGNALS_CTE + "SELECT * FROM signals"
INVENTORY_DECLINING_SQL = INVENTORY_SIGNALS_CTE + "SELECT product_code, slope FROM signals WHERE slope < 0"
INVENTORY_STOCKOUT_SQL = INVENTORY_SIGNALS_CTE + "SELECT * FROM risk"
INVENTORY_DISCOUNT_TIER_SQL = INVENTORY_SIGNALS_CTE + \
    "SELECT product_code, days_since_last_activity, tier, discount_pct FROM tiers"
RECOMMENDATION_RULES_SQL = INVENTORY_SIGNALS_CTE + \
    "SELECT rec_type, product_code, priority, confidence::DOUBLE AS confidence, deadline_days::INTEGER AS deadline_days FROM rules"
INVENTORY_RECOMMENDATIONS_REFRESH_SQL = INVENTORY_SIGNALS_CTE + """, p AS (SELECT min(project_id) AS project_id FROM projects)
SELECT p.project_id, rec_type, product_code, priority, confidence::DOUBLE AS confidence, deadline_days::INTEGER AS deadline_days, 'open' AS status
FROM rules, p WHERE NOT EXISTS (
  SELECT 1 FROM recommendations r WHERE r.project_id = p.project_id AND r.rec_type = rules.rec_type AND r.product_code = rules.product_code
    AND r.created_at::DATE = (SELECT as_of FROM last_move))
"""
