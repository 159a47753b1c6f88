"""Campaign export jobs: ratio measures, profiles, distributions, cross-tabs, dashboards."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.parse import add_parsed
from lodestar.jobs.inputs import CAMPAIGN_NUMERIC, CAMPAIGN_TEXT, table
from lodestar.operators import profile as prof
from lodestar.operators.aggregate import crosstab_counts, quantile_summary, text_statistics, top_values_per_column
from lodestar.operators.grain import table_quality
from lodestar.operators.quantiles import percentile_columns
from lodestar.plans.dashboard import build_dashboard, choose_columns
from lodestar.plans.pivot import Measure, PivotSpec, build_pivot
from lodestar.sources.results import results_folder, store_result

log = logging.getLogger(__name__)

BOX_COLUMNS = ["spend", "impressions", "clicks", "leads", "conversions", "cpl"]
CORRELATION_COLUMNS = ["budget", "spend", "impressions", "clicks", "leads", "conversions", "ctr", "cpl",
                       "conversion_rate"]
QUALITY_TABLES = ["ledger_lines", "gl_accounts", "products", "stock_moves", "campaigns", "kpi_months",
                  "projects", "datasets", "relationships", "recommendations", "page_metrics"]


def campaign_ratio_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per lead, click-through and conversion per channel as ratios of sums, plus a total row."""
    camp = table(spark, data_dir, "campaigns")

    def s(c: str) -> Measure:
        return Measure(c, "sum", f"{c}_sum")

    spec = PivotSpec(rows=["channel"], grand_total=True, measures=[
        s("spend"), s("leads"), s("clicks"), s("impressions"), s("conversions"),
        Measure(alias="cost_per_lead", numerator=s("spend"), denominator=s("leads")),
        Measure(alias="click_through", numerator=s("clicks"), denominator=s("impressions")),
        Measure(alias="conversion_rate", numerator=s("conversions"), denominator=s("leads"))])
    res = build_pivot(camp, spec)
    for w in res.warnings:
        log.warning(w)
    return res.df.select(
        "channel", (F.col("level") == 1).alias("is_total"), F.col("spend_sum").cast("double"),
        F.col("leads_sum").cast("bigint"), F.col("clicks_sum").cast("bigint"),
        F.col("impressions_sum").cast("bigint"), F.col("conversions_sum").cast("bigint"),
        F.col("cost_per_lead").cast("double"), F.col("click_through").cast("double"),
        F.col("conversion_rate").cast("double"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, quartiles, max and count of the numeric campaign columns."""
    return quantile_summary(table(spark, data_dir, "campaigns"), BOX_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of campaign measures with pairwise deletion; strong when |r| >= 0.7."""
    camp = add_parsed(table(spark, data_dir, "campaigns"), "budget", "budget_value")
    cols = {c: F.col("budget_value" if c == "budget" else c).cast("double") for c in CORRELATION_COLUMNS}
    pairs = [(a, b) for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = cols[a].isNotNull() & cols[b].isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(cols[a], cols[b]).alias(f"r{i}")]
    one = camp.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("n_pairs"),
                              F.col(f"r{i}").alias("r")) for i, (a, b) in enumerate(pairs)])
    out = one.select(F.inline(rows))
    r = F.when(~F.isnan(F.col("r")) & (F.col("n_pairs") >= 2), F.col("r"))
    return out.select("col_a", "col_b", "n_pairs", r.alias("r"),
                      F.coalesce(F.abs(r) >= 0.7, F.lit(False)).alias("strong"))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign counts by channel and status, zero cells included."""
    return crosstab_counts(table(spark, data_dir, "campaigns"), "channel", "status")


def export_crosstab_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions by channels, summed spend; cells without rows stay empty (null).

    Column names ignore case, so a channel that differs from an earlier one only in case gets a number.
    """
    camp = table(spark, data_dir, "campaigns").where(F.col("channel").isNotNull())
    channels = sorted(r[0] for r in camp.select("channel").distinct().collect())
    wide = camp.groupBy("region").pivot("channel", channels).agg(F.sum("spend"))
    names: list[str] = []
    for channel in ["region", *channels]:
        alike = sum(n.lower() == channel.lower() for n in ["region", *channels][:len(names)])
        names.append(f"{channel} ({alike + 1})" if alike else channel)
    wide = wide.toDF(*names)
    return wide.orderBy(F.col("region").asc_nulls_last())


def export_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of summed spend (regions by channels), also written as one CSV file with blanks for empty cells."""
    return store_result(export_crosstab_frame(spark, data_dir), results_folder(spark, "export_crosstab", data_dir), csv=True)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign column: non-null count, missing share, distinct values, numeric summary."""
    camp = table(spark, data_dir, "campaigns")
    cols = camp.columns
    long = camp.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.lit(None).cast("string") if c in CAMPAIGN_NUMERIC else F.col(c).cast("string")).alias("s"),
                 (F.col(c).cast("double") if c in CAMPAIGN_NUMERIC else F.lit(None).cast("double")).alias("x"),
                 F.col(c).isNotNull().alias("present"))
        for c in cols])).alias("v")).select("v.*")
    value = F.coalesce(F.col("s"), F.col("x").cast("string"))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("present").alias("non_null"),
        F.count_distinct(value).alias("distinct"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"))
    q = percentile_columns(long.where(F.col("column_name").isin(CAMPAIGN_NUMERIC)), "column_name", "x",
                           {"median": 0.5, "p05": 0.05, "p95": 0.95})
    names = prof.ordered_names(camp, cols)
    return names.join(agg, "column_name").join(q, "column_name", "left").orderBy("pos").select(
        "column_name", "non_null",
        (F.lit(100.0) * (F.col("rows") - F.col("non_null")) / F.col("rows")).alias("missing_pct"),
        "distinct", "min_value", "max_value", "mean", "median", "std", "p05", "p95")


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five values of every campaign text column with counts and shares."""
    return top_values_per_column(table(spark, data_dir, "campaigns"), CAMPAIGN_TEXT, 5)


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics with mode and bias-corrected skewness and kurtosis."""
    m = prof.moments(prof.long_numeric(table(spark, data_dir, "campaigns"), CAMPAIGN_NUMERIC))
    return m.select(
        "column_name", F.col("n").alias("count"), "mean", "std", "variance", "min_value", "q1", "median",
        "q3", "max_value", "mode", "skew", "kurtosis",
        (F.lit(100.0) * (F.col("rows") - F.col("n")) / F.col("rows")).alias("missing_pct"))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences, outlier count and share, smallest and largest outlier per column."""
    return prof.outlier_report(prof.long_numeric(table(spark, data_dir, "campaigns"), CAMPAIGN_NUMERIC))


def distribution_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, kurtosis and D'Agostino-Pearson normality p-value per column with >= 8 values."""
    m = prof.moments(prof.long_numeric(table(spark, data_dir, "campaigns"), CAMPAIGN_NUMERIC))
    m = m.where(F.col("n") >= 8)
    k2 = F.when(~F.col("constant"), prof.normality(F.col("n"), F.col("g1"), F.col("g2")))
    return m.select("column_name", "n", "skew", "kurtosis", k2.alias("k2")) \
        .withColumn("p_value", F.exp(-F.col("k2") / 2))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with values beyond three standard deviations, most affected first."""
    z = prof.zscore_counts(prof.long_numeric(table(spark, data_dir, "campaigns"), CAMPAIGN_NUMERIC))
    z = z.where(F.col("anomalies") > 0)
    w = Window.orderBy(F.col("anomalies").desc(), F.col("column_name"))
    return z.select("column_name", "n", "mean", "std", "anomalies",
                    (F.col("anomalies") / F.col("n")).alias("share"),
                    F.row_number().over(w).cast("int").alias("rank"))


def normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign numbers against the quantiles of a normal distribution, with the fitted line and r2 of each column."""
    return prof.normal_points(prof.long_numeric(table(spark, data_dir, "campaigns"), CAMPAIGN_NUMERIC))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known about the campaign export in one long table: section, column_name, metric, value, text.

    Sections: numbers, texts, outliers, shape (all measures of the jobs of their own), strong correlations, and the table as a whole.
    """
    camp = table(spark, data_dir, "campaigns")

    def lines(section: str, df: DataFrame) -> DataFrame:
        metrics = [F.struct(F.lit(c).alias("metric"), (F.lit(None) if kind == "string" else F.col(c)).cast("double").alias("value"),
                            (F.col(c) if kind == "string" else F.lit(None)).cast("string").alias("text")) for c, kind in df.dtypes if c != "column_name"]
        return df.select(F.lit(section).alias("section"), "column_name", F.inline(F.array(*metrics)))

    strong = correlation_matrix(spark, data_dir).where("strong").select(F.concat_ws(" / ", "col_a", "col_b").alias("column_name"), "r", "n_pairs")
    whole = table_quality(camp, "campaigns").withColumnRenamed("table_name", "column_name")
    parts = [("numbers", numeric_stats(spark, data_dir)), ("texts", text_statistics(camp, CAMPAIGN_TEXT)), ("outliers", outlier_report(spark, data_dir)),
             ("shape", distribution_info(spark, data_dir)), ("correlations", strong), ("table", whole)]
    return reduce(DataFrame.unionByName, [lines(section, df) for section, df in parts])


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, uniqueness and their weighted total for every raw workspace table."""
    out = None
    for name in QUALITY_TABLES:
        q = table_quality(table(spark, data_dir, name), name)
        out = q if out is None else out.unionByName(q)
    return out


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns started in 2023 (A) versus 2024 (B): row change and per-column statistics."""
    camp = table(spark, data_dir, "campaigns")
    year = F.year("start_date")
    camp = camp.withColumn("cohort", F.when(year == 2023, "a").when(year == 2024, "b")).where("cohort is not null")
    text_cols = ["channel", "status", "region"]
    long = camp.select("cohort", F.explode(F.array(*(
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"),
                  F.lit(None).cast("string").alias("s")) for c in CAMPAIGN_NUMERIC]
        + [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("x"),
                    F.col(c).alias("s")) for c in text_cols]))).alias("v")).select("cohort", "v.*")
    a, b = F.col("cohort") == "a", F.col("cohort") == "b"
    x, s = F.col("x"), F.col("s")
    agg = long.groupBy("column_name").agg(
        F.avg(F.when(a, x)).alias("mean_a"), F.avg(F.when(b, x)).alias("mean_b"),
        F.stddev_samp(F.when(a, x)).alias("std_a"), F.stddev_samp(F.when(b, x)).alias("std_b"),
        F.min(F.when(a, x)).alias("min_a"), F.min(F.when(b, x)).alias("min_b"),
        F.max(F.when(a, x)).alias("max_a"), F.max(F.when(b, x)).alias("max_b"),
        F.count_distinct(F.when(a, s)).alias("distinct_a"), F.count_distinct(F.when(b, s)).alias("distinct_b"))
    metrics = F.when(F.col("column_name").isin(text_cols), F.array(F.lit("distinct"))) \
        .otherwise(F.array(*[F.lit(m) for m in ("mean", "std", "min", "max")]))
    per_col = agg.select("*", F.explode(metrics).alias("metric"))
    va = F.coalesce(*[F.when(F.col("metric") == m, F.col(f"{m}_a").cast("double"))
                      for m in ("mean", "std", "min", "max", "distinct")])
    vb = F.coalesce(*[F.when(F.col("metric") == m, F.col(f"{m}_b").cast("double"))
                      for m in ("mean", "std", "min", "max", "distinct")])
    stats = per_col.select("column_name", "metric", va.alias("value_a"), vb.alias("value_b"))
    rows = camp.agg(F.count_if(a).cast("double").alias("value_a"), F.count_if(b).cast("double").alias("value_b")) \
        .select(F.lit("*").alias("column_name"), F.lit("rows").alias("metric"), "value_a", "value_b")
    out = rows.unionByName(stats)
    pct = F.when(F.col("value_a").isNull() | (F.col("value_a") == 0), F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * (F.col("value_b") - F.col("value_a")) / F.abs(F.col("value_a")))
    return out.select("column_name", "metric", "value_a", "value_b", pct.alias("pct_change"))


STARTED = [{"column": "status", "op": "!=", "value": "Planned"}]


def dashboard_tiles(spark: SparkSession, data_dir: str, slicers: list[dict] | None = None) -> DataFrame:
    """Automatic dashboard of the campaigns: KPIs, monthly trend, breakdown, top 10 and slicers, chosen from column roles.

    It opens on the campaigns that have started; `slicers` replaces that choice in all tiles.
    """
    camp = table(spark, data_dir, "campaigns")
    return build_dashboard(camp, choose_columns(camp, "campaigns"), STARTED if slicers is None else slicers)


# SQL statements (DuckDB, tables registered as views under their names) stating
# the same results; tests compare the jobs above with them.

CAMPAIGN_RATIO_MEASURES_SQL = """
WITH g AS (
  SELECT channel, false AS is_total, coalesce(sum(spend), 0)::DOUBLE AS spend_sum,
         coalesce(sum(leads), 0)::BIGINT AS leads_sum, coalesce(sum(clicks), 0)::BIGINT AS clicks_sum,
         coalesce(sum(impressions), 0)::BIGINT AS impressions_sum,
         coalesce(sum(conversions), 0)::BIGINT AS conversions_sum
  FROM campaigns GROUP BY channel
  UNION ALL
  SELECT NULL, true, coalesce(sum(spend), 0)::DOUBLE, coalesce(sum(leads), 0)::BIGINT,
         coalesce(sum(clicks), 0)::BIGINT, coalesce(sum(impressions), 0)::BIGINT,
         coalesce(sum(conversions), 0)::BIGINT
  FROM campaigns)
SELECT *, CASE WHEN leads_sum = 0 THEN NULL ELSE spend_sum / leads_sum END AS cost_per_lead,
       CASE WHEN impressions_sum = 0 THEN NULL ELSE clicks_sum::DOUBLE / impressions_sum END AS click_through,
       CASE WHEN leads_sum = 0 THEN NULL ELSE conversions_sum::DOUBLE / leads_sum END AS conversion_rate
FROM g
"""

BOX_STATS_SQL = """
SELECT column_name, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value, count(x)::BIGINT AS count
FROM (UNPIVOT (SELECT spend::DOUBLE AS spend, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
                      leads::DOUBLE AS leads, conversions::DOUBLE AS conversions, cpl::DOUBLE AS cpl
               FROM campaigns)
      ON spend, impressions, clicks, leads, conversions, cpl INTO NAME column_name VALUE x) u
GROUP BY column_name
"""

CROSSTAB_SQL = """
WITH b AS (SELECT channel, status FROM campaigns WHERE channel IS NOT NULL AND status IS NOT NULL),
ch AS (SELECT DISTINCT channel FROM b), st AS (SELECT DISTINCT status FROM b),
c AS (SELECT channel, status, count(*) AS n FROM b GROUP BY channel, status)
SELECT ch.channel, st.status, coalesce(c.n, 0)::BIGINT AS rows
FROM ch CROSS JOIN st LEFT JOIN c ON c.channel = ch.channel AND c.status = st.status
"""

ZSCORE_ANOMALIES_SQL = """
WITH u AS (
  SELECT column_name, x FROM (UNPIVOT (
    SELECT spend::DOUBLE AS spend, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
           leads::DOUBLE AS leads, conversions::DOUBLE AS conversions, ctr::DOUBLE AS ctr, cpl::DOUBLE AS cpl,
           conversion_rate::DOUBLE AS conversion_rate FROM campaigns)
    ON spend, impressions, clicks, leads, conversions, ctr, cpl, conversion_rate INTO NAME column_name VALUE x) t),
s AS (SELECT column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std FROM u GROUP BY column_name),
a AS (
  SELECT s.column_name, s.n, s.mean, s.std,
         count(*) FILTER (WHERE s.std > 0 AND abs(u.x - s.mean) / s.std > 3)::BIGINT AS anomalies
  FROM s JOIN u USING (column_name) GROUP BY s.column_name, s.n, s.mean, s.std)
SELECT column_name, n, mean, std, anomalies, anomalies::DOUBLE / n AS share,
       row_number() OVER (ORDER BY anomalies DESC, column_name)::INTEGER AS rank
FROM a WHERE anomalies > 0
"""

PROFILE_TOP_VALUES_SQL = """
WITH u AS (
  SELECT column_name, v FROM (UNPIVOT (SELECT campaign_id, campaign_name, channel, status, region, budget FROM campaigns)
    ON campaign_id, campaign_name, channel, status, region, budget INTO NAME column_name VALUE v) t),
c AS (SELECT column_name, v AS value, count(*) AS rows FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rank,
             sum(rows) OVER (PARTITION BY column_name) AS nn FROM c)
SELECT column_name, rank::INTEGER AS rank, value, rows::BIGINT AS rows, rows::DOUBLE / nn AS share FROM r WHERE rank <= 5
"""

OUTLIER_REPORT_SQL = """
WITH u AS (
  SELECT column_name, x FROM (UNPIVOT (
    SELECT spend::DOUBLE AS spend, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
           leads::DOUBLE AS leads, conversions::DOUBLE AS conversions, ctr::DOUBLE AS ctr, cpl::DOUBLE AS cpl,
           conversion_rate::DOUBLE AS conversion_rate FROM campaigns)
    ON spend, impressions, clicks, leads, conversions, ctr, cpl, conversion_rate INTO NAME column_name VALUE x) t),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM u GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, lower, upper, count(*) FILTER (WHERE x < lower OR x > upper)::BIGINT AS outliers,
       100.0 * count(*) FILTER (WHERE x < lower OR x > upper) / count(*) AS outlier_pct,
       min(x) FILTER (WHERE x < lower OR x > upper) AS min_outlier,
       max(x) FILTER (WHERE x < lower OR x > upper) AS max_outlier
FROM f JOIN u USING (column_name) GROUP BY f.column_name, lower, upper
"""

# Completeness and uniqueness of every raw table, one SELECT per table.
QUALITY_SCORE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, rows, cells, missing_cells, duplicate_rows,
       CASE WHEN cells = 0 THEN 100.0 ELSE 100.0 * (cells - missing_cells) / cells END AS completeness,
       CASE WHEN rows = 0 THEN 100.0 ELSE 100.0 * (rows - duplicate_rows) / rows END AS uniqueness,
       0.6 * (CASE WHEN cells = 0 THEN 100.0 ELSE 100.0 * (cells - missing_cells) / cells END)
       + 0.4 * (CASE WHEN rows = 0 THEN 100.0 ELSE 100.0 * (rows - duplicate_rows) / rows END) AS overall
FROM (WITH s_{t} AS (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(1) || 'null' || chr(1)) FROM {t})
      SELECT (SELECT count(*) FROM {t})::BIGINT AS rows,
             count(*)::BIGINT AS cells, count(*) FILTER (WHERE v = chr(1) || 'null' || chr(1))::BIGINT AS missing_cells,
             ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d))::BIGINT
               AS duplicate_rows
      FROM (UNPIVOT s_{t} ON COLUMNS(*) INTO NAME c VALUE v) u) q"""
    for t in QUALITY_TABLES)

_CAMPAIGN_NUMERIC_CELLS = """
WITH u AS (
  SELECT column_name, x FROM (UNPIVOT (
    SELECT spend::DOUBLE AS spend, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
           leads::DOUBLE AS leads, conversions::DOUBLE AS conversions, ctr::DOUBLE AS ctr, cpl::DOUBLE AS cpl,
           conversion_rate::DOUBLE AS conversion_rate FROM campaigns)
    ON spend, impressions, clicks, leads, conversions, ctr, cpl, conversion_rate INTO NAME column_name VALUE x) t)
"""

NUMERIC_STATS_SQL = _CAMPAIGN_NUMERIC_CELLS + """
, rows AS (SELECT count(*) AS n_rows FROM campaigns),
c AS (SELECT column_name, x, count(*) AS k FROM u GROUP BY 1, 2),
m AS (SELECT column_name, x AS mode FROM (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, x) AS rn FROM c) t WHERE rn = 1),
s AS (SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, var_samp(x) AS variance,
             min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3, max(x) AS max_value FROM u GROUP BY 1),
mo AS (SELECT u.column_name, avg(power(x - s.mean, 2)) AS m2, avg(power(x - s.mean, 3)) AS m3,
              avg(power(x - s.mean, 4)) AS m4 FROM u JOIN s USING (column_name) GROUP BY 1)
SELECT s.column_name, s.n::BIGINT AS count, mean, std, variance, min_value, q1, median, q3, max_value, m.mode,
       CASE WHEN s.n >= 3 AND m2 > 0 THEN (m3 / power(m2, 1.5)) * sqrt(s.n * (s.n - 1)) / (s.n - 2) END AS skew,
       CASE WHEN s.n >= 4 AND m2 > 0 THEN (s.n - 1.0) / ((s.n - 2) * (s.n - 3)) * ((s.n + 1) * (m4 / (m2 * m2) - 3) + 6)
       END AS kurtosis,
       100.0 * (rows.n_rows - s.n) / rows.n_rows AS missing_pct
FROM s JOIN mo USING (column_name) JOIN m USING (column_name), rows
"""

COMPARE_DATASETS_SQL = """
WITH c AS (SELECT *, CASE year(start_date) WHEN 2023 THEN 'a' WHEN 2024 THEN 'b' END AS cohort FROM campaigns),
n AS (SELECT column_name, cohort, x FROM (UNPIVOT (
        SELECT cohort, spend::DOUBLE AS spend, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
               leads::DOUBLE AS leads, conversions::DOUBLE AS conversions, ctr::DOUBLE AS ctr, cpl::DOUBLE AS cpl,
               conversion_rate::DOUBLE AS conversion_rate FROM c WHERE cohort IS NOT NULL)
      ON spend, impressions, clicks, leads, conversions, ctr, cpl, conversion_rate INTO NAME column_name VALUE x) t),
num AS (
  SELECT column_name, metric, value_a, value_b FROM (
    SELECT column_name,
           avg(x) FILTER (WHERE cohort = 'a') AS mean_a, avg(x) FILTER (WHERE cohort = 'b') AS mean_b,
           stddev_samp(x) FILTER (WHERE cohort = 'a') AS std_a, stddev_samp(x) FILTER (WHERE cohort = 'b') AS std_b,
           min(x) FILTER (WHERE cohort = 'a') AS min_a, min(x) FILTER (WHERE cohort = 'b') AS min_b,
           max(x) FILTER (WHERE cohort = 'a') AS max_a, max(x) FILTER (WHERE cohort = 'b') AS max_b
    FROM n GROUP BY column_name) g,
  LATERAL (VALUES ('mean', mean_a, mean_b), ('std', std_a, std_b), ('min', min_a, min_b), ('max', max_a, max_b))
    v(metric, value_a, value_b)),
txt AS (
  SELECT col AS column_name, 'distinct' AS metric,
         count(DISTINCT v) FILTER (WHERE cohort = 'a')::DOUBLE AS value_a,
         count(DISTINCT v) FILTER (WHERE cohort = 'b')::DOUBLE AS value_b
  FROM (SELECT cohort, 'channel' AS col, channel AS v FROM c UNION ALL SELECT cohort, 'status', status FROM c
        UNION ALL SELECT cohort, 'region', region FROM c) t
  WHERE cohort IS NOT NULL GROUP BY col),
rws AS (SELECT '*' AS column_name, 'rows' AS metric, count(*) FILTER (WHERE cohort = 'a')::DOUBLE AS value_a,
               count(*) FILTER (WHERE cohort = 'b')::DOUBLE AS value_b FROM c),
allm AS (SELECT * FROM rws UNION ALL SELECT * FROM num UNION ALL SELECT * FROM txt)
SELECT column_name, metric, value_a, value_b,
       CASE WHEN value_a IS NULL OR value_a = 0 THEN NULL ELSE 100 * (value_b - value_a) / abs(value_a) END AS pct_change
FROM allm
"""

_CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "channel", "status", "region", "start_date", "budget",
                     "spend", "impressions", "clicks", "leads", "conversions", "ctr", "cpl", "conversion_rate"]

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS non_null,
       100.0 * (count(*) - count({c})) / count(*) AS missing_pct, count(DISTINCT {c})::BIGINT AS distinct,
       """ + (f"""min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, avg({c}) AS mean,
       quantile_cont({c}::DOUBLE, 0.5) AS median, stddev_samp({c}) AS std,
       quantile_cont({c}::DOUBLE, 0.05) AS p05, quantile_cont({c}::DOUBLE, 0.95) AS p95"""
              if c in CAMPAIGN_NUMERIC else
              """NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS median,
       NULL::DOUBLE AS std, NULL::DOUBLE AS p05, NULL::DOUBLE AS p95""") + " FROM campaigns"
    for c in _CAMPAIGN_COLUMNS)
