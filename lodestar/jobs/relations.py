"""Joins between uploaded tables: normalised keys, size projection, validation, fan-out, questions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws
from lodestar.functions.text import account_code, normalised_key, product_key
from lodestar.jobs.inputs import table
from lodestar.operators import joins as J
from lodestar.operators.features import join_features, links_from
from lodestar.operators.relate import propose_relationships as propose
from lodestar.plans.model_query import Condition, Edge, Metric, Question, answer, infer_edges_by_name

log = logging.getLogger(__name__)

PROPOSAL_TABLES = ["gl_accounts", "ledger_lines", "products", "stock_moves", "recommendations", "campaigns"]


def join_normalised_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of ledger lines and chart of accounts on normalised text keys.

    The chart is a lookup table: after a row-count check it is broadcast
    for the ledger-side left join, and chart rows without a ledger match come
    from an anti join against the ledger's distinct keys. The large ledger is
    scanned once and never shuffled, however skewed its accounts are.
    """
    ledger = table(spark, data_dir, "ledger_lines").select(
        "line_id", F.col("gl_account").alias("ledger_account"), normalised_key("gl_account").alias("k"))
    chart = table(spark, data_dir, "gl_accounts").select(
        "gl_account", "account_type", normalised_key("gl_account").alias("ck"))
    left = ledger.join(J.broadcast_if_small(chart), ledger.k == chart.ck, "left").select(
        "line_id", "ledger_account", "gl_account", "account_type", F.col("ck").isNotNull().alias("matched"))
    ledger_keys = ledger.where(F.col("k").isNotNull()).select("k").distinct()
    orphans = chart.join(ledger_keys, chart.ck == ledger_keys.k, "left_anti").select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("string").alias("ledger_account"),
        "gl_account", "account_type", F.lit(False).alias("matched"))
    return left.unionByName(orphans)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger account keys with no chart entry and their line counts (missing keys as one null row)."""
    counts = table(spark, data_dir, "ledger_lines").groupBy(normalised_key("gl_account").alias("gl_account")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    chart = table(spark, data_dir, "gl_accounts").select(normalised_key("gl_account").alias("ck")).where("ck is not null")
    return counts.join(chart, counts.gl_account == chart.ck, "left_anti")


def join_size_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of each join kind between stock movements and products, before joining."""
    moves = table(spark, data_dir, "stock_moves")
    products = table(spark, data_dir, "products")
    proj = J.project_join_size(moves, products, F.col("product_code"), F.col("product_code"))
    return proj


def validate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain, cardinality and fan-out check of stock movements joined to recommendations on product."""
    return J.validate_join(table(spark, data_dir, "stock_moves"), table(spark, data_dir, "recommendations"),
                           product_key("product_code"), product_key("product_code"))


def join_fanout_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total moved quantity before and after a left join to recommendations on product."""
    return J.fanout_ratio(table(spark, data_dir, "stock_moves"), table(spark, data_dir, "recommendations"),
                          product_key("product_code"), product_key("product_code"), "quantity")


def fan_trap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: products, list-price sum and moved quantity without one-to-many inflation.

    Movements are aggregated to one row per product first (the many side is
    reduced to the key of the unique side), then joined to products.
    """
    moves = table(spark, data_dir, "stock_moves").groupBy(product_key("product_code").alias("k")).agg(
        F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("moves"))
    products = table(spark, data_dir, "products").withColumn("k", product_key("product_code"))
    j = products.join(moves, "k", "left")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("unit_price"), F.lit(0.0)).alias("price_sum"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("quantity_sum"),
        F.count_if(F.col("moves") > 0).alias("moving_products"))


def account_type_question(spark: SparkSession, data_dir: str, company: str = "1000"):
    """Local amount, lines and documents by account type and fiscal year for one company.

    Planned as a cross-table question: the join path ledger -> chart of
    accounts comes from relationships inferred by column name, with the
    ledger's account normalised as in the typed ledger table.
    """
    return account_type_answer(spark, data_dir, company).df


def account_type_answer(spark: SparkSession, data_dir: str, company: str = "1000"):
    frames = {"ledger_lines": table(spark, data_dir, "ledger_lines"),
              "gl_accounts": table(spark, data_dir, "gl_accounts")}
    edges = [Edge(e.left_table, e.left_column, e.right_table, e.right_column, e.status, key=account_code)
             for e in infer_edges_by_name(frames)]
    q = Question(
        base="ledger_lines",
        metrics=[Metric("ledger_lines", "amount_local", "sum", "amount_sum", parse=True),
                 Metric("ledger_lines", None, "count", "line_count"),
                 Metric("ledger_lines", "doc_number", "nunique", "doc_count")],
        group_by=[("gl_accounts", "account_type"), ("ledger_lines", "fiscal_year")],
        filters=[Condition("ledger_lines", f"trim(ledger_lines.company_code) = '{company}'",
                           strip_ws(F.col("`ledger_lines.company_code`")) == company)])
    ans = answer(frames, q, edges)
    log.info("query echo: %s", ans.echo)
    ans.df = ans.df.select("account_type", "fiscal_year", F.col("amount_sum").cast("double"),
                           F.col("line_count").cast("bigint"), F.col("doc_count").cast("bigint"))
    return ans


def propose_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join proposals between every column pair of different tables from name, type and full value overlap."""
    frames = [(name, table(spark, data_dir, name)) for name in PROPOSAL_TABLES]
    return propose(frames)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for predicting stock movements, from the tables that scored relationships tie to them, the surest first."""
    frames = {name: table(spark, data_dir, name) for name in ("stock_moves", "products", "recommendations")}
    features, names, plan = join_features(frames["stock_moves"], frames, links_from("stock_moves", None, propose(list(frames.items())), ("high", "medium")))
    log.info("features from: %s", plan)
    own = [c for c in frames["stock_moves"].columns]
    return features.select(*own, *[F.col(f"`{c}`").alias(c.replace(".", "_")) for c in names])


# SQL statement (DuckDB) for the join checks above.

JOIN_SIZE_PROJECTION_SQL = """
WITH l AS (SELECT product_code AS k, count(*) AS n FROM stock_moves GROUP BY 1),
r AS (SELECT product_code AS k, count(*) AS n FROM products GROUP BY 1),
m AS (SELECT coalesce(sum(l.n * r.n), 0) AS inner_rows, count(*) AS matched FROM l JOIN r ON l.k = r.k),
ul AS (SELECT coalesce(sum(n), 0) AS u FROM l WHERE k IS NULL OR k NOT IN (SELECT k FROM r WHERE k IS NOT NULL)),
ur AS (SELECT coalesce(sum(n), 0) AS u FROM r WHERE k IS NULL OR k NOT IN (SELECT k FROM l WHERE k IS NOT NULL))
SELECT how,
       (CASE how WHEN 'inner' THEN inner_rows WHEN 'left' THEN inner_rows + ul.u
                 WHEN 'right' THEN inner_rows + ur.u ELSE inner_rows + ul.u + ur.u END)::BIGINT AS rows,
       matched::BIGINT AS matched_keys, ul.u::BIGINT AS unmatched_left_rows, ur.u::BIGINT AS unmatched_right_rows
FROM m, ul, ur, (VALUES ('inner'), ('left'), ('right'), ('full')) v(how)
"""

JOIN_FANOUT_RATIO_SQL = """
WITH j AS (
  SELECT m.quantity FROM stock_moves m
  LEFT JOIN recommendations r ON upper(trim(m.product_code)) = upper(trim(r.product_code))),
t AS (SELECT (SELECT coalesce(sum(quantity), 0) FROM stock_moves)::DOUBLE AS before,
             (SELECT coalesce(sum(quantity), 0) FROM j)::DOUBLE AS after)
SELECT before, after, CASE WHEN before = 0 THEN NULL ELSE after / before END AS ratio,
       coalesce(abs(CASE WHEN before = 0 THEN NULL ELSE after / before END - 1) > 0.01, false) AS fanned_out
FROM t
"""

FAN_TRAP_TOTALS_SQL = """
WITH mv AS (SELECT upper(trim(product_code)) AS k, sum(quantity) AS qty, count(*) AS moves
            FROM stock_moves GROUP BY 1),
p AS (SELECT *, upper(trim(product_code)) AS k FROM products)
SELECT category, count(*)::BIGINT AS products, coalesce(sum(unit_price), 0)::DOUBLE AS price_sum,
       coalesce(sum(qty), 0)::DOUBLE AS quantity_sum, count(*) FILTER (WHERE moves > 0)::BIGINT AS moving_products
FROM p LEFT JOIN mv USING (k) GROUP BY category
"""

VALIDATE_JOIN_SQL = """
WITH l AS (SELECT upper(trim(product_code)) AS k, count(*) AS n FROM stock_moves WHERE product_code IS NOT NULL GROUP BY 1),
r AS (SELECT upper(trim(product_code)) AS k, count(*) AS n FROM recommendations WHERE product_code IS NOT NULL GROUP BY 1),
s AS (SELECT (SELECT sum(n) FROM l) AS left_rows, (SELECT count(*) FROM l) AS left_keys,
             (SELECT sum(n) FROM r) AS right_rows, (SELECT count(*) FROM r) AS right_keys,
             (SELECT count(*) FROM l JOIN r USING (k)) AS matched_keys,
             (SELECT avg(r.n) FROM l JOIN r USING (k)) AS mean_fanout,
             (SELECT max(r.n) FROM l JOIN r USING (k)) AS max_fanout),
c AS (SELECT *, CASE WHEN left_rows > left_keys AND right_rows > right_keys THEN 'N:N'
                     WHEN left_rows > left_keys THEN 'N:1' WHEN right_rows > right_keys THEN '1:N' ELSE '1:1' END
                  AS cardinality FROM s)
SELECT left_rows::BIGINT AS left_rows, left_keys::BIGINT AS left_keys, right_rows::BIGINT AS right_rows,
       right_keys::BIGINT AS right_keys, matched_keys::BIGINT AS matched_keys, cardinality, mean_fanout,
       max_fanout::BIGINT AS max_fanout,
       CASE WHEN cardinality = 'N:N' THEN 'error' WHEN mean_fanout > 5 THEN 'warning' ELSE 'ok' END AS verdict
FROM c
"""

_NORMALISED_KEY = """CASE WHEN regexp_replace(trim({c}), '^([0-9]+)\\.0$', '\\1') IN ('', 'nan', 'None') THEN NULL
          ELSE regexp_replace(trim({c}), '^([0-9]+)\\.0$', '\\1') END"""

UNMATCHED_KEYS_SQL = f"""
WITH l AS (SELECT {_NORMALISED_KEY.format(c='gl_account')} AS gl_account FROM ledger_lines),
c AS (SELECT {_NORMALISED_KEY.format(c='gl_account')} AS k FROM gl_accounts)
SELECT gl_account, count(*)::BIGINT AS lines FROM l
WHERE gl_account IS NULL OR gl_account NOT IN (SELECT k FROM c WHERE k IS NOT NULL)
GROUP BY gl_account
"""

JOIN_NORMALISED_KEYS_SQL = f"""
WITH l AS (SELECT line_id, gl_account AS ledger_account, {_NORMALISED_KEY.format(c='gl_account')} AS k FROM ledger_lines),
c AS (SELECT gl_account, account_type, {_NORMALISED_KEY.format(c='gl_account')} AS k FROM gl_accounts)
SELECT l.line_id, l.ledger_account, c.gl_account, c.account_type, (l.k IS NOT NULL AND c.k IS NOT NULL
       AND l.line_id IS NOT NULL AND c.gl_account IS NOT NULL) AS matched
FROM l FULL OUTER JOIN c ON l.k = c.k
"""
