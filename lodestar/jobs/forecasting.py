"""Monthly KPI series per project: trend, seasonality, autocorrelation, forecasts, accuracy, unit roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.jobs.inputs import table
from lodestar.operators import series as S
from lodestar.operators.quantiles import exact_percentiles

KEY = "project_id"
HORIZON = 6


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(project_id, month, x, t, n) of total revenue over present months; repeated (project, month) rows are copies."""
    kpi = table(spark, data_dir, "kpi_months").dropDuplicates([KEY, "month"])
    return S.indexed(kpi, KEY, "month", "total_revenue")


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up, down or stable revenue trend per project from the least-squares slope."""
    fit = S.line_fit(revenue_series(spark, data_dir), KEY).where(F.col("n") >= 2)
    direction = (F.when(F.abs(F.col("b")) < 0.01 * F.col("sd"), "stable")
                 .when(F.col("b") > 0, "up").when(F.col("b") < 0, "down").otherwise("stable"))
    return fit.select(KEY, F.col("b").alias("slope"), "sd", direction.alias("direction"))


def infer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series frequency from the median day gap between consecutive months."""
    months = table(spark, data_dir, "kpi_months").select(KEY, "month").distinct()
    w = Window.partitionBy(KEY).orderBy("month")
    gaps = months.select(KEY, F.datediff("month", F.lag("month").over(w)).alias("gap"))
    agg = gaps.groupBy(KEY).agg(F.count(F.lit(1)).alias("points"), F.median("gap").alias("median_gap"))
    agg = agg.where(F.col("points") >= 2)
    g = F.col("median_gap")
    freq = F.when(g <= 1.5, "D").when(g <= 8, "W").when(g <= 45, "MS").when(g <= 110, "QS").otherwise("YS")
    return agg.select(KEY, "points", g.cast("double").alias("median_gap"), freq.alias("freq"))


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation up to lag 20 per project with significance band and strongest lag."""
    r = S.autocorrelation(revenue_series(spark, data_dir), KEY)
    band = 1.96 / F.sqrt(F.col("n"))
    best = Window.partitionBy(KEY).orderBy(F.abs(F.col("acf")).desc_nulls_last(), F.col("lag"))
    return r.select(KEY, "lag", "acf", F.coalesce(F.abs("acf") > band, F.lit(False)).alias("significant"),
                    (F.row_number().over(best) == 1).alias("strongest"))


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation per project from its autocorrelations (Durbin-Levinson)."""
    return S.levinson_pacf(S.autocorrelation(revenue_series(spark, data_dir), KEY), KEY)


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred seasonal index per month position for projects with at least 24 months."""
    return S.seasonal_index(revenue_series(spark, data_dir), KEY).select(
        KEY, F.col("position").cast("int"), "seasonal_index")


def _forecast(spark: SparkSession, data_dir: str, seasonal: bool) -> DataFrame:
    s = revenue_series(spark, data_dir)
    fit = S.line_fit(s, KEY).where(F.col("n") >= 8)
    last = s.groupBy(KEY).agg(F.max("month").alias("last_month"))
    fit = fit.join(last, KEY)
    if seasonal:
        idx = S.seasonal_index(s, KEY).select(KEY, "position", F.col("seasonal_index").alias("si"))
    else:
        idx = s.limit(0).select(KEY, F.lit(0).cast("bigint").alias("position"), F.lit(0.0).alias("si"))
    pts = (s.join(fit.select(KEY, "a", "b"), KEY)
           .withColumn("position", F.col("t") % 12)
           .join(idx, [KEY, "position"], "left"))
    resid = F.col("x") - (F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("si"), F.lit(0.0)))
    sigma = pts.groupBy(KEY).agg(F.stddev_pop(resid).alias("sigma"))
    steps = fit.join(sigma, KEY).select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"))
    steps = steps.withColumn("t_f", F.col("n") - 1 + F.col("step")).withColumn("position", F.col("t_f") % 12)
    steps = steps.join(idx, [KEY, "position"], "left")
    fc = F.col("a") + F.col("b") * F.col("t_f") + F.coalesce(F.col("si"), F.lit(0.0))
    return steps.select(KEY, F.col("step").cast("int"), F.add_months("last_month", F.col("step")).alias("month"),
                        fc.alias("forecast"), (fc - 1.96 * F.col("sigma")).alias("lower"),
                        (fc + 1.96 * F.col("sigma")).alias("upper"), "b", "sst", "sigma", "n")


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month revenue forecast per project: trend line plus seasonal index (>= 24 months), 95 % band."""
    return _forecast(spark, data_dir, seasonal=True).select(KEY, "step", "month", "forecast", "lower", "upper")


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month straight-line revenue forecast per project with residual band, R2 and trend label."""
    f = _forecast(spark, data_dir, seasonal=False)
    ssr = F.col("sigma") * F.col("sigma") * F.col("n")
    r2 = F.when(F.col("sst") > 0, 1 - ssr / F.col("sst"))
    trend = F.when(F.col("b") > 0, "up").when(F.col("b") < 0, "down").otherwise("flat")
    return f.select(KEY, "step", "month", "forecast", "lower", "upper", r2.alias("r2"), trend.alias("trend"))


def forecast_quality(spark: SparkSession, data_dir: str, holdout: int = HORIZON) -> DataFrame:
    """Walk-forward check: fit on all but the last six months, score the hold-out against a naive forecast."""
    s = revenue_series(spark, data_dir).where(F.col("n") >= 12)
    train = s.where(F.col("t") < F.col("n") - holdout)
    test = s.where(F.col("t") >= F.col("n") - holdout)
    fit = S.line_fit(train, KEY)
    w = Window.partitionBy(KEY).orderBy("t")
    scale = train.select(KEY, F.abs(F.col("x") - F.lag("x").over(w)).alias("step_abs")) \
        .groupBy(KEY).agg(F.avg("step_abs").alias("scale"))
    e = test.join(fit.select(KEY, "a", "b"), KEY).select(
        KEY, "x", (F.col("x") - (F.col("a") + F.col("b") * F.col("t"))).alias("e"))
    m = e.groupBy(KEY).agg(
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("e")).alias("mae"),
        F.avg(F.when(F.col("x") != 0, 100 * F.abs(F.col("e")) / F.abs(F.col("x")))).alias("mape"))
    m = m.join(scale, KEY, "left")
    mase = F.when(F.col("scale") > 0, F.col("mae") / F.col("scale"))
    status = F.when(mase.isNull(), "UNKNOWN").when(mase > 1, "FAIL").otherwise("PASS")
    return m.select(KEY, "rmse", "mae", "mape", mase.alias("mase"), status.alias("status"))


def adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller unit-root test with AIC lag choice per project revenue series."""
    return S.adf_test(revenue_series(spark, data_dir).where(F.col("n") >= 8), KEY)


def clean_fill_median(spark: SparkSession, data_dir: str, cap: float = 0.5) -> DataFrame:
    """Fill missing average deal sizes with the column median unless more than half are missing."""
    kpi = table(spark, data_dir, "kpi_months")
    missing = kpi.agg((F.count_if(F.col("avg_deal_size").isNull()) / F.count(F.lit(1))).alias("missing")).first()[0]
    med = exact_percentiles(kpi.select(F.lit(1).alias("g"), "avg_deal_size"), "g", "avg_deal_size", [0.5]).first()
    stats = {"missing": missing, "median": med["value"] if med is not None else None}
    fill = stats["missing"] is not None and stats["missing"] <= cap and stats["median"] is not None
    was = F.col("avg_deal_size").isNull() & F.lit(bool(fill))
    value = F.when(was, F.lit(stats["median"])).otherwise(F.col("avg_deal_size"))
    return kpi.select(KEY, "month", value.cast("double").alias("avg_deal_size"), was.alias("was_filled"))


# SQL statement (DuckDB) for the closed-form series statistics above.

TREND_DIRECTION_SQL = """
WITH k AS (SELECT DISTINCT ON (project_id, month) project_id, month, total_revenue FROM kpi_months),
s AS (SELECT project_id, total_revenue AS x,
             (row_number() OVER (PARTITION BY project_id ORDER BY month) - 1)::DOUBLE AS t FROM k),
f AS (SELECT project_id, count(*) AS n, regr_slope(x, t) AS slope, stddev_pop(x) AS sd FROM s GROUP BY project_id)
SELECT project_id, slope, sd,
       CASE WHEN abs(slope) < 0.01 * sd THEN 'stable' WHEN slope > 0 THEN 'up' WHEN slope < 0 THEN 'down'
            ELSE 'stable' END AS direction
FROM f WHERE n >= 2
"""

INFER_FREQUENCY_SQL = """
WITH m AS (SELECT DISTINCT project_id, month FROM kpi_months),
g AS (SELECT project_id, month - lag(month) OVER (PARTITION BY project_id ORDER BY month) AS gap FROM m),
a AS (SELECT project_id, count(*)::BIGINT AS points, quantile_cont(gap, 0.5)::DOUBLE AS median_gap
      FROM g GROUP BY project_id)
SELECT project_id, points, median_gap,
       CASE WHEN median_gap <= 1.5 THEN 'D' WHEN median_gap <= 8 THEN 'W' WHEN median_gap <= 45 THEN 'MS'
            WHEN median_gap <= 110 THEN 'QS' ELSE 'YS' END AS freq
FROM a WHERE points >= 2
"""

CLEAN_FILL_MEDIAN_SQL = """
WITH s AS (SELECT count(*) FILTER (WHERE avg_deal_size IS NULL)::DOUBLE / count(*) AS missing,
                  quantile_cont(avg_deal_size, 0.5) AS med FROM kpi_months)
SELECT project_id, month,
       CASE WHEN avg_deal_size IS NULL AND s.missing <= 0.5 THEN s.med ELSE avg_deal_size END AS avg_deal_size,
       (avg_deal_size IS NULL AND s.missing <= 0.5 AND s.med IS NOT NULL) AS was_filled
FROM kpi_months, s
"""

# Monthly revenue series, least-squares line and seasonal index per project (DuckDB).
REVENUE_SERIES_CTE = """
WITH k AS (SELECT DISTINCT ON (project_id, month) project_id, month, total_revenue AS x FROM kpi_months),
s AS (SELECT project_id, month, x, (row_number() OVER (PARTITION BY project_id ORDER BY month) - 1)::DOUBLE AS t
      FROM k),
fit AS (SELECT project_id, count(*) AS n, regr_slope(x, t) AS b, regr_intercept(x, t) AS a, regr_syy(x, t) AS sst,
               max(month) AS last_month FROM s GROUP BY 1),
si_raw AS (SELECT s.project_id, (s.t::INTEGER % 12) AS position, avg(x - (a + b * t)) AS raw
           FROM s JOIN fit USING (project_id) WHERE fit.n >= 24 GROUP BY 1, 2),
si AS (SELECT project_id, position, raw - avg(raw) OVER (PARTITION BY project_id) AS seasonal_index FROM si_raw)
"""

SEASONAL_INDEX_SQL = REVENUE_SERIES_CTE + "SELECT project_id, position::INTEGER AS position, seasonal_index FROM si"

_FORECAST_STEPS = """
, resid AS (
  SELECT s.project_id, x - (a + b * t + {season}) AS r
  FROM s JOIN fit USING (project_id)
  LEFT JOIN si ON si.project_id = s.project_id AND si.position = s.t::INTEGER % 12 WHERE fit.n >= 8),
sig AS (SELECT project_id, stddev_pop(r) AS sigma FROM resid GROUP BY 1),
steps AS (SELECT fit.*, sig.sigma, st.step, (fit.n - 1 + st.step) AS tf
          FROM fit JOIN sig USING (project_id), range(1, 7) st(step) WHERE fit.n >= 8),
f AS (SELECT steps.*, a + b * tf + {season} AS forecast FROM steps
      LEFT JOIN si ON si.project_id = steps.project_id AND si.position = steps.tf % 12)
"""

FORECAST_SEASONAL_SQL = REVENUE_SERIES_CTE + _FORECAST_STEPS.format(season="coalesce(si.seasonal_index, 0)") + """
SELECT project_id, step::INTEGER AS step, (last_month + step * INTERVAL 1 MONTH)::DATE AS month, forecast,
       forecast - 1.96 * sigma AS lower, forecast + 1.96 * sigma AS upper
FROM f
"""

FORECAST_LINEAR_SQL = REVENUE_SERIES_CTE + _FORECAST_STEPS.format(season="0") + """
SELECT project_id, step::INTEGER AS step, (last_month + step * INTERVAL 1 MONTH)::DATE AS month, forecast,
       forecast - 1.96 * sigma AS lower, forecast + 1.96 * sigma AS upper,
       CASE WHEN sst > 0 THEN 1 - sigma * sigma * n / sst END AS r2,
       CASE WHEN b > 0 THEN 'up' WHEN b < 0 THEN 'down' ELSE 'flat' END AS trend
FROM f
"""

FORECAST_QUALITY_SQL = """
WITH k AS (SELECT DISTINCT ON (project_id, month) project_id, month, total_revenue AS x FROM kpi_months),
s AS (SELECT project_id, x, (row_number() OVER (PARTITION BY project_id ORDER BY month) - 1)::DOUBLE AS t,
             count(*) OVER (PARTITION BY project_id) AS n FROM k),
tr AS (SELECT * FROM s WHERE n >= 12 AND t < n - 6),
te AS (SELECT * FROM s WHERE n >= 12 AND t >= n - 6),
fit AS (SELECT project_id, regr_slope(x, t) AS b, regr_intercept(x, t) AS a FROM tr GROUP BY 1),
sc AS (SELECT project_id, avg(abs(x - px)) AS scale FROM (
         SELECT project_id, x, lag(x) OVER (PARTITION BY project_id ORDER BY t) AS px FROM tr) z GROUP BY 1),
e AS (SELECT te.project_id, te.x, te.x - (a + b * te.t) AS e FROM te JOIN fit USING (project_id)),
m AS (SELECT project_id, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
             avg(CASE WHEN x <> 0 THEN 100 * abs(e) / abs(x) END) AS mape FROM e GROUP BY 1)
SELECT project_id, rmse, mae, mape, CASE WHEN scale > 0 THEN mae / scale END AS mase,
       CASE WHEN scale > 0 AND mae / scale > 1 THEN 'FAIL' WHEN scale > 0 THEN 'PASS' ELSE 'UNKNOWN' END AS status
FROM m LEFT JOIN sc USING (project_id)
"""

ACF_SQL = """
WITH k AS (SELECT DISTINCT ON (project_id, month) project_id, month, total_revenue AS x FROM kpi_months),
s AS (SELECT project_id, x, row_number() OVER (PARTITION BY project_id ORDER BY month) - 1 AS t,
             count(*) OVER (PARTITION BY project_id) AS n, avg(x) OVER (PARTITION BY project_id) AS m FROM k),
d AS (SELECT project_id, t, n, x - m AS d FROM s WHERE n >= 4),
den AS (SELECT project_id, max(n) AS n, sum(d * d) AS den FROM d GROUP BY 1),
lags AS (SELECT project_id, n, den, unnest(range(1, least(20, n // 2) + 1)) AS lag FROM den),
num AS (SELECT a.project_id, b.t - a.t AS lag, sum(a.d * b.d) AS num FROM d a JOIN d b
          ON a.project_id = b.project_id AND b.t - a.t BETWEEN 1 AND 20 GROUP BY 1, 2),
r AS (SELECT lags.project_id, lags.lag::INTEGER AS lag, lags.n,
             CASE WHEN den <> 0 THEN coalesce(num.num, 0) / den END AS acf
      FROM lags LEFT JOIN num ON num.project_id = lags.project_id AND num.lag = lags.lag)
SELECT project_id, lag, acf, coalesce(abs(acf) > 1.96 / sqrt(n), false) AS significant,
       row_number() OVER (PARTITION BY project_id ORDER BY abs(acf) DESC NULLS LAST, lag) = 1 AS strongest
FROM r
"""

PACF_SQL = """
WITH RECURSIVE a AS (""" + ACF_SQL.strip().replace("SELECT project_id, lag, acf, coalesce(", "SELECT project_id, lag, n, acf, coalesce(") + """),
ok AS (SELECT project_id FROM a GROUP BY 1 HAVING count(*) FILTER (WHERE acf IS NULL) = 0),
rs AS (SELECT a.project_id, max(a.n) AS n, list(a.acf ORDER BY a.lag) AS r FROM a JOIN ok USING (project_id) GROUP BY 1),
dl(project_id, k, phi, pkk, n, r) AS (
  SELECT project_id, 1, [r[1]], r[1], n, r FROM rs
  UNION ALL
  SELECT project_id, k + 1, list_append(
           list_transform(range(1, k + 1), lambda j: phi[j] - nk * phi[k + 1 - j]), nk), nk, n, r
  FROM (SELECT *, (r[k + 1] - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * r[k + 1 - j])))
                  / (1 - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * r[j]))) AS nk
        FROM dl WHERE k < len(r)) t)
SELECT project_id, k::INTEGER AS lag, pkk AS pacf, abs(pkk) > 1.96 / sqrt(n) AS significant FROM dl
"""
