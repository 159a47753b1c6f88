"""Inventory signals per product and the six recommendation rules.

A product's daily series runs from its first to its last movement day with
0 on days without movements. Its least-squares trend is computed in closed
form from per-day sums: days without movements add nothing to the sums of q
and x*q, and the sums of x and x^2 over 0..n-1 are known, so the gaps are
never materialised. Movements are first summed per (product, day) with a
map-side partial aggregate, which also spreads a product that holds a large
share of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 14


def product_signals(moves: DataFrame, key: str = "product_key", day: str = "move_date",
                    qty: str = "quantity") -> DataFrame:
    """history_days, avg_daily, slope, intercept, days_since_last_activity, last_day_qty, 7/14/30-day sums."""
    kept = moves.where(F.col(qty).isNotNull())
    daily = kept.groupBy(key, day).agg(F.sum(qty).alias("q"))
    # The as-of day is one scalar: read it back in a small job and use it as a literal.
    as_of = kept.agg(F.max(day)).first()[0]
    # Day numbers since the epoch: sum(x q) with x = day - first_day is
    # sum(dn q) - first_dn sum(q), so no join back to the first day is needed.
    dn = F.datediff(F.col(day), F.lit("1970-01-01").cast("date")).cast("double")
    agg = daily.groupBy(key).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.sum("q").alias("sq"),
        F.sum(dn * F.col("q")).alias("sdq"), F.min(dn).alias("first_dn"),
        F.max_by("q", day).alias("last_day_qty"))
    agg = agg.withColumn("sxq", F.col("sdq") - F.col("first_dn") * F.col("sq"))
    n = (F.datediff("last_day", "first_day") + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    den = n * sxx - sx * sx
    slope = F.when(n == 1, F.lit(0.0)).otherwise((n * F.col("sxq") - sx * F.col("sq")) / den)
    out = agg.select(key, "first_day", "last_day", "sq", "sxq", "last_day_qty", n.alias("n"), slope.alias("slope"))
    out = out.withColumn("intercept", (F.col("sq") - F.col("slope") * F.col("n") * (F.col("n") - 1) / 2) / F.col("n"))

    def ahead(h: int):
        return h * F.col("intercept") + F.col("slope") * (h * F.col("n") + h * (h - 1) / 2.0)

    return out.select(
        F.col(key).alias("product_code"), F.col("n").cast("int").alias("history_days"),
        (F.col("sq") / F.col("n")).alias("avg_daily"), "slope", "intercept",
        F.datediff(F.lit(as_of), F.col("last_day")).cast("int").alias("days_since_last_activity"),
        F.col("last_day_qty").cast("double"), ahead(7).alias("next_7_days"), ahead(14).alias("next_14_days"),
        ahead(30).alias("next_30_days"))


def declining(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("slope") < 0).select("product_code", "slope")


def stockout(signals: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    at_risk = (F.col("avg_daily") > 0) & (F.col("last_day_qty") / F.col("avg_daily") <= horizon)
    return signals.where(at_risk).select(
        "product_code", F.col("last_day_qty").alias("stock_remaining"), F.col("avg_daily").alias("avg_daily_outflow"),
        (F.col("last_day_qty") / F.col("avg_daily")).alias("days_to_zero"))


def discount_tiers(signals: DataFrame) -> DataFrame:
    d = F.col("days_since_last_activity")
    tier = F.when(d > 120, "bundle_clearance").when(d > 90, "deep_discount").when(d > 60, "light_discount")
    pct = F.when(d > 120, F.lit(None).cast("int")).when(d > 90, F.lit(30)).when(d > 60, F.lit(20))
    return signals.where(d > 60).select("product_code", "days_since_last_activity", tier.alias("tier"),
                                        pct.cast("int").alias("discount_pct"))


def _rule(df: DataFrame, rec_type, priority, confidence, deadline) -> DataFrame:
    def lit(v):
        return v if not isinstance(v, (str, int, float)) else F.lit(v)
    return df.select(lit(rec_type).alias("rec_type"), "product_code", lit(priority).alias("priority"),
                     lit(confidence).cast("double").alias("confidence"), lit(deadline).cast("int").alias("deadline_days"))


def recommendation_candidates(signals: DataFrame) -> DataFrame:
    """investigate, reorder, discount, bundle, clearance and promote candidates; one per (type, product)."""
    dec = declining(signals)
    risk = stockout(signals)
    tiers = discount_tiers(signals).join(signals.select("product_code", "avg_daily"), "product_code")
    urgent = F.col("days_to_zero") <= 3
    rules = [
        _rule(dec, "investigate", "high", 0.7, 14),
        _rule(risk, "reorder", F.when(urgent, "high").otherwise("medium"), F.when(urgent, 0.85).otherwise(0.7),
              F.greatest(F.lit(1), F.col("days_to_zero").cast("long"))),
        _rule(tiers.where(F.col("tier") == "light_discount"), "discount", "medium", 0.55, 14),
        _rule(tiers.where(F.col("tier") == "deep_discount"), "discount", "high", 0.65, 14),
        _rule(tiers.where((F.col("tier") == "bundle_clearance") & (F.col("avg_daily") > 0)), "bundle", "medium", 0.55, 21),
        _rule(tiers.where((F.col("tier") == "bundle_clearance") & ~(F.col("avg_daily") > 0)), "clearance", "high", 0.7, 30),
    ]
    promo = signals.where((F.col("slope") > 0) & (F.col("days_since_last_activity") <= 7)
                          & (F.col("history_days") >= 7)).join(risk.select("product_code"), "product_code", "left_anti")
    rules.append(_rule(promo, "promote", "medium", 0.6, 14))
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out
