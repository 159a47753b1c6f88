"""Per-series time-series operators: many short series (one per key) processed at once.

Series are indexed t = 0..n-1 in time order with a window partitioned by
the series key; every statistic is then a grouped aggregate or a join on
(key, t), so thousands of series run in one job and no series is pulled to
the driver. Only the partial autocorrelation recursion and the unit-root
regression run per series in pandas (`applyInPandas`): they are sequential
algorithms over at most a few dozen numbers per series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def indexed(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """(key, order, x, t, n): t = 0-based position in time order, n = series length."""
    w = Window.partitionBy(key).orderBy(order)
    return df.select(key, order, F.col(value).cast("double").alias("x"),
                     (F.row_number().over(w) - 1).alias("t"),
                     F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"))


def line_fit(series: DataFrame, key: str) -> DataFrame:
    """Least-squares a + b t per series with n, mean, population sd and total sum of squares."""
    t, x = F.col("t").cast("double"), F.col("x")
    return series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(x, t).alias("b"), F.regr_intercept(x, t).alias("a"),
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"), F.regr_syy(x, t).alias("sst"),
        F.max("t").alias("t_last"))


def seasonal_index(series: DataFrame, key: str, m: int = 12, min_n: int = 24) -> DataFrame:
    """Centred mean detrended value per cycle position p = t mod m, for series with n >= min_n."""
    fit = line_fit(series, key).where(F.col("n") >= min_n)
    d = series.join(fit.select(key, "a", "b"), key).select(
        key, (F.col("t") % m).alias("position"), (F.col("x") - (F.col("a") + F.col("b") * F.col("t"))).alias("d"))
    raw = d.groupBy(key, "position").agg(F.avg("d").alias("raw"))
    centred = raw.select(key, "position", (F.col("raw") - F.avg("raw").over(Window.partitionBy(key))).alias("seasonal_index"))
    return centred


def autocorrelation(series: DataFrame, key: str, max_lag: int = 20, min_n: int = 4) -> DataFrame:
    """r_k for k = 1..min(max_lag, n // 2) per series (present points only), with n.

    Each point is paired with the point k steps later by an equi-join on
    (key, t + k), at most max_lag pairs per point.
    """
    s = series.where(F.col("n") >= min_n)
    stats = s.groupBy(key).agg(F.avg("x").alias("m"))
    dev = s.join(stats, key).select(key, "t", "n", (F.col("x") - F.col("m")).alias("d"))
    denom = dev.groupBy(key).agg(F.sum(F.col("d") * F.col("d")).alias("den"), F.first("n").alias("n"))
    lags = dev.select(key, "t", "d", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_lag), F.floor(F.col("n") / 2).cast("int"))))
                      .alias("lag"))
    later = dev.select(key, F.col("t").alias("t2"), F.col("d").alias("d2"))
    pairs = lags.join(later, (lags[key] == later[key]) & (later["t2"] == lags["t"] + lags["lag"])) \
        .select(lags[key].alias(key), "lag", (F.col("d") * F.col("d2")).alias("p"))
    num = pairs.groupBy(key, "lag").agg(F.sum("p").alias("num"))
    all_lags = denom.select(key, "n", "den", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_lag),
                                                                                        F.floor(F.col("n") / 2).cast("int"))))
                            .alias("lag"))
    out = all_lags.join(num, [key, "lag"], "left")
    acf = F.when(F.col("den") != 0, F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den"))
    return out.select(key, F.col("lag").cast("int"), "n", acf.alias("acf"))


def levinson_pacf(acf: DataFrame, key: str) -> DataFrame:
    """Partial autocorrelations phi_kk from r_1..r_L by the Durbin-Levinson recursion, per series."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        n = int(pdf["n"].iloc[0])
        out, phi = [], np.zeros(0)
        for k in range(1, len(r) + 1):
            if k == 1:
                pkk = r[0]
                phi = np.array([pkk])
            else:
                num = r[k - 1] - np.dot(phi, r[k - 2::-1][: k - 1])
                den = 1 - np.dot(phi, r[: k - 1])
                pkk = num / den if den != 0 else np.nan
                phi = np.append(phi - pkk * phi[::-1], pkk)
            out.append((pdf[key].iloc[0], k, float(pkk) if np.isfinite(pkk) else None,
                        bool(np.isfinite(pkk) and abs(pkk) > 1.96 / np.sqrt(n))))
        return pd.DataFrame(out, columns=[key, "lag", "pacf", "significant"])

    complete = acf.groupBy(key).agg(F.count_if(F.col("acf").isNull()).alias("nulls")).where("nulls = 0")
    usable = acf.join(complete.select(key), key)
    return usable.groupBy(key).applyInPandas(run, f"{key} bigint, lag int, pacf double, significant boolean")


# Asymptotic MacKinnon (2010) response-surface coefficients for the
# constant-only Dickey-Fuller test: (b_inf, b1, b2, b3) at 1 %, 5 %, 10 %.
ADF_CRITICAL = {"1%": (-3.43035, -6.5393, -16.786, -79.433),
                "5%": (-2.86154, -2.8903, -4.234, -40.040),
                "10%": (-2.56677, -1.5384, -2.809, 0.0)}


def adf_test(series: DataFrame, key: str, max_lag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller (constant, no trend) with the lag chosen by AIC, per series."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("t")["x"].to_numpy(dtype=float)
        nobs = len(x)
        kmax = max_lag if max_lag is not None else int(np.floor(12 * (nobs / 100.0) ** 0.25))
        kmax = max(0, min(kmax, nobs // 2 - 2))
        dx = np.diff(x)
        best = None
        for k in range(kmax + 1):
            y = dx[kmax:]
            cols = [np.ones_like(y), x[kmax:-1]]
            for j in range(1, k + 1):
                cols.append(dx[kmax - j:-j])
            X = np.column_stack(cols)
            if len(y) <= X.shape[1]:
                continue
            beta, *_ = np.linalg.lstsq(X, y, rcond=None)
            resid = y - X @ beta
            ssr = float(resid @ resid)
            aic = len(y) * np.log(ssr / len(y)) + 2 * X.shape[1]
            if best is None or aic < best[0]:
                best = (aic, k)
        if best is None:
            return pd.DataFrame([(pdf[key].iloc[0], None, None, nobs, None, None, None, None)],
                                columns=[key, "statistic", "lags", "n", "crit_1pct", "crit_5pct", "crit_10pct",
                                         "verdict"])
        k = best[1]
        y = dx[k:]
        cols = [np.ones_like(y), x[k:-1]] + [dx[k - j:-j] for j in range(1, k + 1)]
        X = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        dof = len(y) - X.shape[1]
        s2 = float(resid @ resid) / dof if dof > 0 else np.nan
        cov = s2 * np.linalg.pinv(X.T @ X)
        stat = float(beta[1] / np.sqrt(cov[1, 1])) if cov[1, 1] > 0 else np.nan
        T = len(y)
        crit = {lvl: c[0] + c[1] / T + c[2] / T ** 2 + c[3] / T ** 3 for lvl, c in ADF_CRITICAL.items()}
        verdict = "stationary" if np.isfinite(stat) and stat < crit["5%"] else "non_stationary"
        return pd.DataFrame([(pdf[key].iloc[0], stat if np.isfinite(stat) else None, k, T, crit["1%"], crit["5%"],
                              crit["10%"], verdict)],
                            columns=[key, "statistic", "lags", "n", "crit_1pct", "crit_5pct", "crit_10pct", "verdict"])

    schema = (f"{key} bigint, statistic double, lags int, n int, crit_1pct double, crit_5pct double, "
              "crit_10pct double, verdict string")
    return series.select(key, "t", "x").groupBy(key).applyInPandas(run, schema)
