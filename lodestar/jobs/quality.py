"""Data-quality and profiling jobs: Pareto, near duplicates, snapshots, insights, schema and role inference."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.jobs.inputs import CAMPAIGN_NUMERIC, ledger_with_amounts, stock_moves_keyed, table
from lodestar.operators import profile as prof
from lodestar.operators.amounts import amount_column_stats
from lodestar.operators.materialise import materialise
from lodestar.operators.ordering import rank_and_running_sum
from lodestar.operators.semantics import field_roles, infer_column_types
from lodestar.operators.snapshots import change_pct, compare_metrics
from lodestar.sources.results import replace_days, results_folder


def pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moved quantity by product: rank, cumulative share, the products making 80 %, whether 80/20 holds."""
    totals = stock_moves_keyed(spark, data_dir).groupBy(F.col("product_key").alias("product_code")) \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total"))
    ranked = rank_and_running_sum(totals, [F.col("total").desc(), F.col("product_code").asc()], "total")
    stats = ranked.agg(F.sum("total").alias("grand"), F.count(F.lit(1)).alias("products")).first()
    grand, products = stats["grand"] or 0.0, stats["products"]
    share = F.col("running") / F.lit(grand) if grand else F.lit(None).cast("double")
    ranked = ranked.withColumn("cum_share", share)
    k80 = ranked.where(F.col("cum_share") >= 0.8).agg(F.min("rank")).first()[0]
    holds = k80 is not None and k80 <= 0.3 * products
    return ranked.select("product_code", "total", "rank", "cum_share",
                         (F.col("rank") <= F.lit(k80 if k80 is not None else -1)).alias("in_head"),
                         F.lit(holds).alias("pareto_holds"))


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of campaign rows equal in all but one column, counted per differing column.

    For each column j every row is keyed by all its other cells (as stored text, nulls equal). Two rows
    differ exactly in column j when they share that key but not column j, so per key: C(n, 2) minus
    the same-value pairs sum C(m_v, 2). Only counts are aggregated; no pair is ever built, and a key
    holding many rows costs one partial aggregate. Cells are hashed once, to 128 bits with their place:
    a key is the exclusive-or of all of them without one, so no text is shuffled.
    """
    camp = table(spark, data_dir, "campaigns")
    cols = camp.columns
    lanes = [f"h{lane}" for lane in (1, 2)]
    cells = camp.select(*[F.xxhash64(F.lit(lane), F.lit(c), F.col(c).isNull(), F.col(c).cast("string")).alias(f"{lane}.{c}") for lane in lanes for c in cols])
    whole = {lane: reduce(Column.bitwiseXOR, [F.col(f"`{lane}.{c}`") for c in cols]) for lane in lanes}
    cells = cells.select("*", *[x.alias(lane) for lane, x in whole.items()])
    variants = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(lane).bitwiseXOR(F.col(f"`{lane}.{c}`")).alias(f"rest_{lane}") for lane in lanes],
                                  F.col(f"`h1.{c}`").alias("v")) for c in cols])
    key = ["column_name", *[f"rest_{lane}" for lane in lanes]]
    per_value = cells.select(F.inline(variants)).groupBy(*key, "v").agg(F.count(F.lit(1)).alias("m"))
    per_key = per_value.groupBy(*key).agg(F.sum("m").alias("n"), F.sum(F.col("m") * (F.col("m") - 1) / 2).alias("same"))
    pairs = per_key.select("column_name", (F.col("n") * (F.col("n") - 1) / 2 - F.col("same")).alias("p"))
    out = pairs.groupBy("column_name").agg(F.sum("p").cast("bigint").alias("pairs"))
    return out.where(F.col("pairs") > 0)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock quantity profile by mid-year versus by year end, metric by metric, largest change first."""
    moves = table(spark, data_dir, "stock_moves")
    prev = F.col("recorded_at") < F.lit("2024-07-01 00:00:00").cast("timestamp")
    cur = F.col("recorded_at") < F.lit("2025-01-01 00:00:00").cast("timestamp")
    return compare_metrics(moves, "quantity", prev, cur, "previous", "current")


PULSE_METRICS = {"row_count": lambda rows, v: F.count(rows).cast("double"), "value_count": lambda rows, v: F.count(v).cast("double"),
                 "total": lambda rows, v: F.coalesce(F.sum(v), F.lit(0.0)), "mean": lambda rows, v: F.avg(v),
                 "std": lambda rows, v: F.stddev_samp(v), "min": lambda rows, v: F.min(v), "max": lambda rows, v: F.max(v)}


def pulse_of_days(amounts: DataFrame, day: str) -> DataFrame:
    """Profile of the amounts loaded by the end of `day`, beside that of the day before: metric, value, previous_value.

    `amounts`: loaded_at, x. Both profiles come from one pass.
    """
    ends = {"value": F.date_add(F.lit(day).cast("date"), 1), "previous_value": F.lit(day).cast("date")}
    sides = {side: (F.when(F.col("loaded_at") < end.cast("timestamp"), 1), F.when(F.col("loaded_at") < end.cast("timestamp"), F.col("x")))
             for side, end in ends.items()}
    row = amounts.agg(*[measure(*of).alias(f"{side}_{name}") for side, of in sides.items() for name, measure in PULSE_METRICS.items()])
    return row.select(F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), *[F.col(f"{side}_{name}").alias(side) for side in sides])
                                         for name in PULSE_METRICS])))


def daily_pulse_snapshot(spark: SparkSession, data_dir: str, day: str = "2024-12-31") -> DataFrame:
    """Ledger amount profile as loaded by `day`, compared with the previous day's.

    The snapshot and the day's anomaly flags are stored, one partition per day; another run replaces that day.
    """
    ledger = ledger_with_amounts(spark, data_dir, ["amount_local"])
    # Parsed once for the profile and the flags.
    amounts = materialise(ledger.select("loaded_at", F.lit("amount_local").alias("column_name"), F.col("amount_local_value").alias("x")))
    snapshot = materialise(pulse_of_days(amounts, day).select(
        F.lit(day).cast("date").alias("snapshot_date"), "metric", "value", "previous_value",
        change_pct(F.col("value"), F.col("previous_value")).alias("change_pct")))
    by_then = amounts.where(F.col("loaded_at") < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp"))
    flags = prof.zscore_counts(by_then).select(
        F.lit(day).cast("date").alias("snapshot_date"), "column_name", "n", "mean", "std", "anomalies", F.try_divide("anomalies", "n").alias("share"))
    folder = results_folder(spark, "daily_pulse_snapshot", data_dir)
    replace_days(snapshot, os.path.join(folder, "metrics"))
    replace_days(flags, os.path.join(folder, "anomalies"))
    return snapshot


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type with confidence for every column of the uploaded tables."""
    out = None
    for name in ["ledger_lines", "campaigns", "stock_moves", "page_metrics"]:
        t = infer_column_types(table(spark, data_dir, name), name)
        out = t if out is None else out.unionByName(t)
    return out


def field_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """BI role, default aggregation, format and warnings per column."""
    out = None
    for name in ["ledger_lines", "campaigns", "kpi_months"]:
        t = field_roles(table(spark, data_dir, name), name)
        out = t if out is None else out.unionByName(t)
    return out


def insights(spark: SparkSession, data_dir: str, limit: int = 8) -> DataFrame:
    """Up to eight ranked automatic insights over the campaign export and the ledger.

    Kinds: worst missingness, duplicate rows, parse failures of amount
    columns, strongest correlation, Pareto concentration, outlier share,
    time coverage and dominant class. Each kind is one small aggregate; the
    candidates are unioned and ranked by a severity score.
    """
    camp = table(spark, data_dir, "campaigns")
    cols = camp.columns
    rows = camp.count()
    missing = camp.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    worst = max(cols, key=lambda c: (missing[c], c))
    cand = []
    if rows and missing[worst]:
        share = missing[worst] / rows
        cand.append(("missingness", "campaigns", worst, share, share, f"{worst} is missing in {share:.1%} of rows"))
    dups = rows - camp.dropDuplicates().count()
    if dups:
        cand.append(("duplicates", "campaigns", None, float(dups), dups / max(rows, 1),
                     f"{dups} campaign rows are exact repeats"))
    stats = amount_column_stats(table(spark, data_dir, "ledger_lines"), "ledger_lines", ["amount_local", "amount_doc"])
    for r in stats.collect():
        if r["bad_rows"]:
            share = r["bad_rows"] / r["total_rows"]
            cand.append(("parse_failures", "ledger_lines", r["column_name"], float(r["bad_rows"]), share,
                         f"{r['bad_rows']} values of {r['column_name']} cannot be read as numbers"))
    pairs = [(a, b) for i, a in enumerate(CAMPAIGN_NUMERIC) for b in CAMPAIGN_NUMERIC[i + 1:]]
    rr = camp.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs]).first()
    best = max(((k, v) for k, v in rr.asDict().items() if v is not None and v == v), key=lambda kv: abs(kv[1]),
               default=None)
    if best and abs(best[1]) >= 0.7:
        a, b = best[0].split("__")
        cand.append(("correlation", "campaigns", f"{a},{b}", best[1], abs(best[1]), f"{a} and {b} move together (r={best[1]:.2f})"))
    spend = camp.groupBy("channel").agg(F.sum("spend").alias("s")).where("s is not null").orderBy(F.col("s").desc())
    tot = spend.agg(F.sum("s")).first()[0]
    if tot:
        top = spend.first()
        cand.append(("pareto", "campaigns", "channel", top["s"] / tot, top["s"] / tot,
                     f"channel {top['channel']} carries {top['s'] / tot:.1%} of spend"))
    z = prof.zscore_counts(prof.long_numeric(camp, CAMPAIGN_NUMERIC)).where(F.col("n") > 0) \
        .select("column_name", (F.col("anomalies") / F.col("n")).alias("share")).orderBy(F.col("share").desc()).first()
    if z and z["share"] >= 0.02:
        cand.append(("outliers", "campaigns", z["column_name"], z["share"], z["share"],
                     f"{z['share']:.1%} of {z['column_name']} lie beyond 3 standard deviations"))
    span = camp.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi"),
                    F.count_distinct(F.trunc("start_date", "month")).alias("months")).first()
    if span["lo"] is not None:
        days = (span["hi"] - span["lo"]).days
        cand.append(("time_coverage", "campaigns", "start_date", float(days), 0.1,
                     f"start dates cover {days} days over {span['months']} months"))
    dom = camp.where(F.col("status").isNotNull()).groupBy("status").count().orderBy(F.col("count").desc()).first()
    nn = camp.where(F.col("status").isNotNull()).count()
    if dom and nn and dom["count"] / nn >= 0.8:
        cand.append(("dominant_class", "campaigns", "status", dom["count"] / nn, dom["count"] / nn,
                     f"status is {dom['status']} in {dom['count'] / nn:.1%} of rows"))
    df = spark.createDataFrame(cand, "kind string, table_name string, column_name string, value double, "
                                     "severity double, message string")
    w = Window.orderBy(F.col("severity").desc(), F.col("kind"))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "*").where(F.col("rank") <= limit)



# SQL statement (DuckDB): near pairs by brute force over all row pairs (small tables only).
NEAR_DUPLICATE_ROWS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid,
         [campaign_id::VARCHAR, campaign_name::VARCHAR, channel::VARCHAR, status::VARCHAR, region::VARCHAR,
          strftime(start_date, '%Y-%m-%d'), budget::VARCHAR, spend::VARCHAR, impressions::VARCHAR, clicks::VARCHAR,
          leads::VARCHAR, conversions::VARCHAR, ctr::VARCHAR, cpl::VARCHAR, conversion_rate::VARCHAR] AS v
  FROM campaigns),
names AS (SELECT ['campaign_id', 'campaign_name', 'channel', 'status', 'region', 'start_date', 'budget', 'spend',
                  'impressions', 'clicks', 'leads', 'conversions', 'ctr', 'cpl', 'conversion_rate'] AS n),
p AS (
  SELECT list_filter(range(1, 16), lambda i: a.v[i] IS DISTINCT FROM b.v[i]) AS diff
  FROM r a JOIN r b ON a.rid < b.rid)
SELECT names.n[diff[1]] AS column_name, count(*)::BIGINT AS pairs FROM p, names WHERE len(diff) = 1
GROUP BY 1
"""

SNAPSHOT_DIFF_SQL = """
WITH p AS (SELECT * FROM stock_moves WHERE recorded_at < TIMESTAMP '2024-07-01 00:00:00'),
c AS (SELECT * FROM stock_moves WHERE recorded_at < TIMESTAMP '2025-01-01 00:00:00'),
m AS (
  SELECT 'rows' AS metric, (SELECT count(*) FROM p)::DOUBLE AS previous, (SELECT count(*) FROM c)::DOUBLE AS current
  UNION ALL SELECT 'non_null', (SELECT count(quantity) FROM p), (SELECT count(quantity) FROM c)
  UNION ALL SELECT 'mean', (SELECT avg(quantity) FROM p), (SELECT avg(quantity) FROM c)
  UNION ALL SELECT 'std', (SELECT stddev_samp(quantity) FROM p), (SELECT stddev_samp(quantity) FROM c)
  UNION ALL SELECT 'min', (SELECT min(quantity) FROM p), (SELECT min(quantity) FROM c)
  UNION ALL SELECT 'max', (SELECT max(quantity) FROM p), (SELECT max(quantity) FROM c)
  UNION ALL SELECT 'sum', (SELECT coalesce(sum(quantity), 0) FROM p), (SELECT coalesce(sum(quantity), 0) FROM c)),
x AS (
  SELECT *, CASE WHEN current = 0 AND previous = 0 THEN 0.0
                 WHEN previous IS NULL OR previous = 0 THEN NULL
                 ELSE 100 * (current - previous) / abs(previous) END AS change_pct FROM m)
SELECT metric, previous, current, change_pct,
       row_number() OVER (ORDER BY abs(change_pct) DESC NULLS LAST, metric)::INTEGER AS order_rank
FROM x
"""

PARETO_SQL = """
WITH t AS (SELECT upper(trim(product_code)) AS product_code, coalesce(sum(quantity), 0)::DOUBLE AS total
           FROM stock_moves GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, product_code) AS rank,
             sum(total) OVER (ORDER BY total DESC, product_code ROWS UNBOUNDED PRECEDING) / sum(total) OVER ()
               AS cum_share FROM t),
k AS (SELECT min(rank) AS k80, (SELECT count(*) FROM t) AS products FROM r WHERE cum_share >= 0.8)
SELECT product_code, total, rank::INTEGER AS rank, cum_share, coalesce(rank <= k80, false) AS in_head,
       coalesce(k80 <= 0.3 * products, false) AS pareto_holds
FROM r, k
"""
