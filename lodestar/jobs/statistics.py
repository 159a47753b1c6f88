"""Statistical tests and least-squares diagnostics on the campaign export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.distributions import chi2_test_p, f_test_p, t_test_p
from lodestar.functions.parse import add_parsed
from lodestar.jobs.inputs import table
from lodestar.operators.aggregate import crosstab_counts
from lodestar.operators.quantiles import exact_percentiles

DRIVER_CANDIDATES = ["budget", "spend", "impressions", "clicks", "leads", "ctr", "cpl", "conversion_rate"]


def t_test(spark: SparkSession, data_dir: str, group_a: str = "Email", group_b: str = "Search") -> DataFrame:
    """Welch two-sample t-test of spend between two channels."""
    camp = table(spark, data_dir, "campaigns").where(F.col("spend").isNotNull())
    a, b = F.col("channel") == group_a, F.col("channel") == group_b
    x = F.col("spend")
    s = camp.agg(F.count_if(a).alias("n_a"), F.count_if(b).alias("n_b"),
                 F.avg(F.when(a, x)).alias("mean_a"), F.avg(F.when(b, x)).alias("mean_b"),
                 F.var_samp(F.when(a, x)).alias("v_a"), F.var_samp(F.when(b, x)).alias("v_b"))
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    sa, sb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    t = F.when(ok, F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(sa + sb)))
    df = F.when(ok, F.try_divide((sa + sb) * (sa + sb),
                                 sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    out = s.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull() & F.col("df").isNotNull(),
                                            t_test_p(F.col("t"), F.col("df"))))


def anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of conversion rate across channels."""
    camp = table(spark, data_dir, "campaigns").where(
        F.col("channel").isNotNull() & F.col("conversion_rate").isNotNull())
    groups = camp.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), F.avg("conversion_rate").alias("m"),
                                         F.var_pop("conversion_rate").alias("vp"))
    tot = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
                     (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
                     F.sum(F.col("n") * F.col("vp")).alias("ssw"),
                     F.sum(F.col("n") * F.col("m") * F.col("m")).alias("snm2"))
    k, n = F.col("groups"), F.col("n")
    ssb = F.col("snm2") - n * F.col("grand") * F.col("grand")
    valid = (k >= 2) & (n > k)
    f = F.when(valid, F.try_divide(ssb / (k - 1), F.col("ssw") / (n - k)))
    out = tot.select(k.cast("bigint").alias("groups"), n.cast("bigint").alias("n"),
                     (k - 1).cast("bigint").alias("df_between"), (n - k).cast("bigint").alias("df_within"),
                     f.alias("f"))
    return out.withColumn("p_value", F.when(F.col("f").isNotNull(),
                                            f_test_p(F.col("f"), F.col("df_between"), F.col("df_within"))))


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence between channel and status (Yates' correction for 2 x 2)."""
    obs = crosstab_counts(table(spark, data_dir, "campaigns"), "channel", "status")
    # The contingency table has (channels x statuses) rows: windows over it are tiny.
    everything = Window.partitionBy()
    cells = obs.select(
        "channel", "status", "rows",
        F.sum("rows").over(Window.partitionBy("channel")).alias("rt"),
        F.sum("rows").over(Window.partitionBy("status")).alias("ct"),
        F.sum("rows").over(everything).alias("n"),
        F.size(F.collect_set("channel").over(everything)).alias("r"),
        F.size(F.collect_set("status").over(everything)).alias("c"))
    e = F.col("rt") * F.col("ct") / F.col("n")
    yates = (F.col("r") == 2) & (F.col("c") == 2)
    diff = F.when(yates, F.greatest(F.abs(F.col("rows") - e) - 0.5, F.lit(0.0))).otherwise(F.abs(F.col("rows") - e))
    chi = cells.groupBy("r", "c", "n").agg(F.sum(diff * diff / e).alias("chi2"))
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    out = chi.select(F.col("r").cast("bigint").alias("rows_r"), F.col("c").cast("bigint").alias("cols_c"),
                     F.col("n").cast("bigint").alias("n"), F.when(dof > 0, F.col("chi2")).alias("chi2"),
                     dof.cast("bigint").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("chi2").isNotNull(), chi2_test_p(F.col("chi2"), F.col("dof"))))


def _line_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    """One-row least-squares fit of y on x over rows where both are present."""
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    return df.where(yy.isNotNull() & xx.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(yy, xx).alias("slope"),
        F.regr_intercept(yy, xx).alias("intercept"), F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_syy(yy, xx).alias("syy"), F.regr_sxy(yy, xx).alias("sxy"),
        F.avg(xx).alias("x_mean"), F.min(xx).alias("x_min"), F.max(xx).alias("x_max"), F.avg(yy).alias("y_mean"))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of leads on clicks with residual summary statistics.

    The fit is a one-row aggregate; its two coefficients are read back and
    the residual pass is a second aggregate over the same rows.
    """
    camp = table(spark, data_dir, "campaigns").where(F.col("clicks").isNotNull() & F.col("leads").isNotNull())
    fit = _line_fit(camp, "leads", "clicks").first()
    if fit["n"] == 0 or fit["slope"] is None:
        return spark.createDataFrame(
            [(fit["n"], None, None, None, None, None, None)],
            "n bigint, slope double, intercept double, residual_mean double, residual_std double, "
            "max_abs_residual double, r2 double")
    res = F.col("leads") - (F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col("clicks"))
    agg = camp.agg(F.count(F.lit(1)).alias("n"), F.avg(res).alias("residual_mean"),
                   F.stddev_samp(res).alias("residual_std"), F.max(F.abs(res)).alias("max_abs_residual"),
                   F.sum(res * res).alias("ssr"), F.var_pop("leads").alias("vy"))
    sst = F.col("vy") * F.col("n")
    return agg.select("n", F.lit(fit["slope"]).alias("slope"), F.lit(fit["intercept"]).alias("intercept"),
                      "residual_mean", "residual_std", "max_abs_residual",
                      F.when(sst > 0, 1 - F.col("ssr") / sst).alias("r2"))


def rank_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Candidate drivers of conversions ranked by absolute Pearson correlation."""
    camp = add_parsed(table(spark, data_dir, "campaigns"), "budget", "budget_value")
    target = F.col("conversions").cast("double")
    aggs = []
    for i, c in enumerate(DRIVER_CANDIDATES):
        x = F.col("budget_value" if c == "budget" else c).cast("double")
        aggs += [F.corr(target, x).alias(f"r{i}"), F.count_if(target.isNotNull() & x.isNotNull()).alias(f"n{i}")]
    one = camp.agg(*aggs)
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("driver"), F.col(f"r{i}").alias("r"), F.col(f"n{i}").alias("n"))
        for i, c in enumerate(DRIVER_CANDIDATES)])))
    long = long.where(F.col("r").isNotNull() & ~F.isnan("r") & (F.col("n") >= 2))
    w = Window.orderBy(F.abs("r").desc(), F.col("driver"))
    ranked = long.select("driver", "r", F.abs("r").alias("abs_r"), F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-feature fit of conversions on leads; no row when n < 10 or leads is constant."""
    f = _line_fit(table(spark, data_dir, "campaigns"), "conversions", "leads")
    ok = (F.col("n") >= 10) & (F.col("sxx") > 0)
    r2 = F.when(F.col("syy") > 0, 1 - (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / F.col("syy"))
    return f.where(ok).select("n", "slope", "intercept", r2.alias("r2"), F.col("x_mean").alias("feature_mean"),
                              F.col("x_min").alias("feature_min"), F.col("x_max").alias("feature_max"),
                              F.col("y_mean").alias("baseline"))


def linear_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear prediction of conversions from leads with coefficients, fit quality and feature range."""
    return linear_fit(spark, data_dir)


def regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-campaign prediction with a 95 % band from empirical residual percentiles."""
    camp = table(spark, data_dir, "campaigns").where(F.col("conversions").isNotNull() & F.col("leads").isNotNull())
    fit = linear_fit(spark, data_dir).first()
    if fit is None:
        return spark.createDataFrame([], "campaign_id string, predicted double, lower double, upper double")
    pred = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col("leads").cast("double")
    resid = F.col("conversions").cast("double") - pred
    band = {r.p: r.value for r in exact_percentiles(camp.select(F.lit(1).alias("g"), resid.alias("e")), "g", "e",
                                                     [0.025, 0.975]).collect()}
    q = [band[0.025], band[0.975]]
    return camp.select("campaign_id", pred.alias("predicted"), (pred + F.lit(q[0])).alias("lower"),
                       (pred + F.lit(q[1])).alias("upper"))


def what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted conversions when leads move 25 % and 10 % below and above their mean."""
    fit = linear_fit(spark, data_dir)
    shifted = fit.select("*", F.explode(F.array(*[F.lit(s) for s in (-25, -10, 10, 25)])).alias("shift_pct"))
    fv = F.col("feature_mean") * (1 + F.col("shift_pct") / 100.0)
    base = F.col("intercept") + F.col("slope") * F.col("feature_mean")
    pred = F.col("intercept") + F.col("slope") * fv
    return shifted.select(F.col("shift_pct").cast("int"), fv.alias("feature_value"), pred.alias("predicted"),
                          (pred - base).alias("change"),
                          F.when(base != 0, 100.0 * (pred - base) / F.abs(base)).alias("change_pct"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of a rule-based status prediction, plus macro row."""
    camp = table(spark, data_dir, "campaigns").where(F.col("status").isNotNull())
    pred = (F.when(F.col("start_date") >= F.lit("2025-01-01").cast("date"), F.lit("Planned"))
            .when(F.col("start_date") >= F.lit("2024-09-03").cast("date"), F.lit("Active"))
            .otherwise(F.lit("Completed")))
    return score_predictions(camp.select(F.col("status").alias("actual"), pred.alias("predicted")))


def score_predictions(pairs: DataFrame) -> DataFrame:
    """Macro and per-class metrics from (actual, predicted) label pairs.

    The confusion table is aggregated first (labels x labels rows), so the
    per-class arithmetic runs on a tiny frame.
    """
    conf = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    actual = conf.groupBy(F.col("actual").alias("class")).agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(F.col("predicted").alias("class")).agg(F.sum("n").alias("predicted_n"))
    tp = conf.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("class"), F.col("n").alias("tp"))
    per = (actual.join(predicted, "class", "full").join(tp, "class", "left")
           .select("class", F.coalesce("support", F.lit(0)).alias("support"),
                   F.coalesce("predicted_n", F.lit(0)).alias("predicted_n"), F.coalesce("tp", F.lit(0)).alias("tp")))
    p = F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.select("class", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(F.lit(0.0)))
    totals = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                     F.sum("support").alias("support"), (F.sum("tp") / F.sum("support")).alias("accuracy"))
    macro = totals.select(F.lit("__macro__").alias("class"), "precision", "recall", "f1",
                          F.col("support").cast("bigint"), "accuracy")
    # One row per class: a window over the whole per-class frame is tiny.
    everything = Window.partitionBy()
    rows = per.select("class", "precision", "recall", "f1", F.col("support").cast("bigint"),
                      (F.sum("tp").over(everything) / F.sum("support").over(everything)).alias("accuracy"))
    return rows.unionByName(macro)


# SQL statement (DuckDB) for the closed-form results above.

LINEAR_ONE_FEATURE_SQL = """
WITH r AS (SELECT leads::DOUBLE AS x, conversions::DOUBLE AS y FROM campaigns
           WHERE leads IS NOT NULL AND conversions IS NOT NULL),
f AS (SELECT count(*)::BIGINT AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(x) AS feature_mean,
             min(x) AS feature_min, max(x) AS feature_max, avg(y) AS baseline FROM r)
SELECT n, slope, intercept,
       CASE WHEN syy > 0 THEN 1 - (syy - sxy * sxy / sxx) / syy END AS r2,
       feature_mean, feature_min, feature_max, baseline
FROM f WHERE n >= 10 AND sxx > 0
"""

CLASSIFICATION_METRICS_SQL = """
WITH p AS (
  SELECT status AS actual,
         CASE WHEN start_date >= DATE '2025-01-01' THEN 'Planned'
              WHEN start_date >= DATE '2024-09-03' THEN 'Active' ELSE 'Completed' END AS predicted
  FROM campaigns WHERE status IS NOT NULL),
classes AS (SELECT actual AS class FROM p UNION SELECT predicted FROM p),
per AS (
  SELECT class,
         (SELECT count(*) FROM p WHERE actual = class) AS support,
         (SELECT count(*) FROM p WHERE predicted = class) AS predicted_n,
         (SELECT count(*) FROM p WHERE actual = class AND predicted = class) AS tp
  FROM classes),
m AS (
  SELECT class, CASE WHEN predicted_n > 0 THEN tp::DOUBLE / predicted_n ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0.0 END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
                 AS f1 FROM m),
acc AS (SELECT sum(tp)::DOUBLE / sum(support) AS accuracy FROM f)
SELECT class, precision, recall, f1, support::BIGINT AS support, accuracy FROM f, acc
UNION ALL
SELECT '__macro__', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy) FROM f, acc
"""

RESIDUAL_SUMMARY_SQL = """
WITH r AS (SELECT clicks::DOUBLE AS x, leads::DOUBLE AS y FROM campaigns WHERE clicks IS NOT NULL AND leads IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM r),
e AS (SELECT y, y - (a + b * x) AS res FROM r, f)
SELECT (SELECT count(*) FROM r)::BIGINT AS n, b AS slope, a AS intercept, avg(res) AS residual_mean,
       stddev_samp(res) AS residual_std, max(abs(res)) AS max_abs_residual,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(res * res) / (var_pop(y) * count(*)) END AS r2
FROM e, f GROUP BY a, b
"""

WHAT_IF_SQL = """
WITH r AS (SELECT leads::DOUBLE AS x, conversions::DOUBLE AS y FROM campaigns
           WHERE leads IS NOT NULL AND conversions IS NOT NULL),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_sxx(y, x) AS sxx,
             avg(x) AS m FROM r),
s AS (SELECT f.*, sh.s, m * (1 + sh.s / 100.0) AS fv FROM f, (VALUES (-25), (-10), (10), (25)) sh(s)
      WHERE n >= 10 AND sxx > 0)
SELECT s::INTEGER AS shift_pct, fv AS feature_value, a + b * fv AS predicted, (a + b * fv) - (a + b * m) AS change,
       CASE WHEN a + b * m <> 0 THEN 100 * ((a + b * fv) - (a + b * m)) / abs(a + b * m) END AS change_pct
FROM s
"""
