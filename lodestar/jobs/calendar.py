"""Calendar jobs: period roll-ups with empty periods, date grains, fiscal years, period comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.dates import grain_label, week_ending_sunday
from lodestar.functions.parse import STATUS_OK, strip_ws
from lodestar.jobs.inputs import ledger_with_amounts, ledger_with_days, table


def _ledger_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_with_days(ledger_with_amounts(spark, data_dir, ["amount_local"]))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amounts per calendar month from the first to the last posting month, empty months at 0.

    The calendar is a `sequence` of months between the bounds (one small
    aggregate), left-joined to the monthly sums.
    """
    rows = _ledger_days(spark, data_dir).where(F.col("posting_day").isNotNull()) \
        .withColumn("m", F.trunc("posting_day", "month"))
    sums = rows.groupBy("m").agg(
        F.coalesce(F.sum("amount_local_value"), F.lit(0.0)).alias("amount_sum"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("amount_local_status") == STATUS_OK).alias("ok_lines"))
    bounds = sums.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return cal.join(sums, "m", "left").select(
        F.date_format("m", "yyyy-MM").alias("period"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("ok_lines", F.lit(0)).cast("bigint").alias("ok_lines"))


def aggregate_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ledger amounts for trend charts, empty months filled."""
    return monthly_rollup(spark, data_dir)


def aggregate_time_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock movements per week ending Sunday, empty weeks kept at zero."""
    moves = table(spark, data_dir, "stock_moves").withColumn("week_end", week_ending_sunday(F.col("move_date")))
    sums = moves.groupBy("week_end").agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity_sum"),
                                         F.count(F.lit(1)).alias("moves"))
    bounds = sums.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return cal.join(sums, "week_end", "left").select(
        "week_end", F.coalesce("quantity_sum", F.lit(0.0)).alias("quantity_sum"),
        F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"))


def date_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, week (ending Monday), month, quarter and year labels per ledger line."""
    led = ledger_with_days(table(spark, data_dir, "ledger_lines"))
    d = F.col("posting_day")
    return led.select("line_id", *[grain_label(d, g).alias(g) for g in ("day", "week", "month", "quarter", "year")])


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, average, first and last month, direction and change of the monthly ledger roll-up."""
    m = monthly_rollup(spark, data_dir)
    agg = m.agg(F.count(F.lit(1)).alias("periods"), F.sum("amount_sum").alias("total"),
                F.min_by("amount_sum", "period").alias("first_value"),
                F.max_by("amount_sum", "period").alias("last_value"))
    first, last = F.col("first_value"), F.col("last_value")
    return agg.select(
        "periods", "total", (F.col("total") / F.col("periods")).alias("average"), "first_value", "last_value",
        F.when(last > first, "up").when(last < first, "down").otherwise("flat").alias("direction"),
        F.when(first != 0, 100 * (last - first) / F.abs(first)).alias("change_pct"))


def fiscal_year_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent month in which each company's postings start a calendar year, with agreement."""
    led = ledger_with_days(table(spark, data_dir, "ledger_lines")).where(F.col("posting_day").isNotNull())
    firsts = led.groupBy(strip_ws(F.col("company_code")).alias("company"), F.year("posting_day").alias("y")) \
        .agg(F.month(F.min("posting_day")).alias("start_month"))
    per = firsts.groupBy("company").agg(F.mode("start_month", True).alias("fiscal_start_month"),
                                        F.count(F.lit(1)).alias("years"))
    agree = firsts.join(per, "company").groupBy("company", "fiscal_start_month", "years").agg(
        F.avg((F.col("start_month") == F.col("fiscal_start_month")).cast("double")).alias("agreement"))
    return agree.select("company", F.col("fiscal_start_month").cast("int"), F.col("years").cast("bigint"), "agreement")


def date_dimension(spark: SparkSession, data_dir: str, fiscal_start: int = 4) -> DataFrame:
    """One row per distinct posting day with calendar parts and fiscal year/quarter."""
    days = ledger_with_days(table(spark, data_dir, "ledger_lines")).select("posting_day") \
        .where(F.col("posting_day").isNotNull()).distinct()
    d = F.col("posting_day")
    dow = F.weekday(d) + 1
    fy = F.when(F.lit(fiscal_start > 1) & (F.month(d) >= fiscal_start), F.year(d) + 1).otherwise(F.year(d))
    fq = F.floor(((F.month(d) - fiscal_start + 12) % 12) / 3) + 1
    return days.select(d.alias("day"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                       F.month(d).alias("month"), dow.cast("int").alias("day_of_week"), (dow >= 6).alias("is_weekend"),
                       fy.cast("int").alias("fiscal_year"), fq.cast("int").alias("fiscal_quarter"))


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-, quarter- and year-over-year change of ledger amounts; prior = previous existing period."""
    rows = _ledger_days(spark, data_dir).where(F.col("posting_day").isNotNull())
    d = F.col("posting_day")
    modes = F.array(
        F.struct(F.lit("MoM").alias("mode"), grain_label(d, "month").alias("period")),
        F.struct(F.lit("QoQ").alias("mode"), grain_label(d, "quarter").alias("period")),
        F.struct(F.lit("YoY").alias("mode"), grain_label(d, "year").alias("period")))
    long = rows.select(F.explode(modes).alias("p"), "amount_local_value").select("p.mode", "p.period", "amount_local_value")
    per = long.groupBy("mode", "period").agg(F.coalesce(F.sum("amount_local_value"), F.lit(0.0)).alias("value"))
    w = Window.partitionBy("mode").orderBy("period")
    prior = F.lag("value").over(w)
    out = per.select("mode", "period", "value", prior.alias("prior_value"))
    change = F.col("value") - F.col("prior_value")
    return out.select("mode", "period", "value", "prior_value", change.alias("change"),
                      F.when(F.col("prior_value") != 0, 100 * change / F.abs(F.col("prior_value"))).alias("pct_change"))


# SQL statement (DuckDB) for the weekly roll-up above.
AGGREGATE_TIME_WEEKLY_SQL = """
WITH w AS (SELECT (move_date + (6 - (isodow(move_date) - 1)) * INTERVAL 1 DAY)::DATE AS week_end, quantity
           FROM stock_moves),
s AS (SELECT week_end, coalesce(sum(quantity), 0)::DOUBLE AS quantity_sum, count(*)::BIGINT AS moves
      FROM w GROUP BY week_end),
cal AS (SELECT unnest(generate_series((SELECT min(week_end) FROM s), (SELECT max(week_end) FROM s),
                                      INTERVAL 7 DAY))::DATE AS week_end)
SELECT cal.week_end, coalesce(s.quantity_sum, 0)::DOUBLE AS quantity_sum, coalesce(s.moves, 0)::BIGINT AS moves
FROM cal LEFT JOIN s USING (week_end)
"""

# Posting-date text cast to dates in DuckDB terms (accepted shapes only, real days only).
POSTING_DAYS_CTE = """
WITH p0 AS (SELECT *, regexp_replace(posting_date, '^\\s+|\\s+$', '', 'g') AS t FROM ledger_lines),
p1 AS (
  SELECT *, CASE
      WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN t
      WHEN regexp_matches(t, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN replace(t, '/', '-')
      WHEN regexp_matches(t, '^[0-9]{8}$') THEN substr(t, 1, 4) || '-' || substr(t, 5, 2) || '-' || substr(t, 7, 2)
      WHEN regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') OR regexp_matches(t, '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$')
           OR regexp_matches(t, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
        THEN substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) END AS iso FROM p0),
days AS (SELECT *, try_strptime(iso, '%Y-%m-%d')::DATE AS posting_day FROM p1)
"""

CAST_POSTING_DATES_SQL = POSTING_DAYS_CTE + """
SELECT line_id, posting_date, posting_day,
       CASE WHEN t IS NULL OR t = '' THEN 'empty' WHEN posting_day IS NULL THEN 'bad' ELSE 'ok' END AS date_status
FROM days
"""

DATE_GRAINS_SQL = POSTING_DAYS_CTE + """
, w AS (SELECT line_id, posting_day AS d, (posting_day + ((8 - isodow(posting_day)) % 7) * INTERVAL 1 DAY)::DATE AS e
        FROM days)
SELECT line_id, strftime(d, '%Y-%m-%d') AS day,
       CASE WHEN d IS NOT NULL THEN strftime((e - INTERVAL 6 DAY)::DATE, '%Y-%m-%d') || '/' || strftime(e, '%Y-%m-%d')
       END AS week,
       strftime(d, '%Y-%m') AS month, CASE WHEN d IS NOT NULL THEN year(d) || 'Q' || quarter(d) END AS quarter,
       CAST(year(d) AS VARCHAR) AS year
FROM w
"""

DATE_DIMENSION_SQL = POSTING_DAYS_CTE + """
SELECT DISTINCT posting_day AS day, year(posting_day)::INTEGER AS year, quarter(posting_day)::INTEGER AS quarter,
       month(posting_day)::INTEGER AS month, isodow(posting_day)::INTEGER AS day_of_week,
       isodow(posting_day) >= 6 AS is_weekend,
       (CASE WHEN month(posting_day) >= 4 THEN year(posting_day) + 1 ELSE year(posting_day) END)::INTEGER
         AS fiscal_year,
       (floor(((month(posting_day) - 4 + 12) % 12) / 3) + 1)::INTEGER AS fiscal_quarter
FROM days WHERE posting_day IS NOT NULL
"""

FISCAL_YEAR_DETECT_SQL = POSTING_DAYS_CTE + """
, f AS (SELECT regexp_replace(company_code, '^\\s+|\\s+$', '', 'g') AS company, year(posting_day) AS y,
               month(min(posting_day)) AS m FROM days WHERE posting_day IS NOT NULL GROUP BY 1, 2),
c AS (SELECT company, m, count(*) AS k FROM f GROUP BY 1, 2),
best AS (SELECT company, m AS fiscal_start_month FROM (
           SELECT *, row_number() OVER (PARTITION BY company ORDER BY k DESC, m) AS rn FROM c) t WHERE rn = 1)
SELECT b.company, b.fiscal_start_month::INTEGER AS fiscal_start_month, count(*)::BIGINT AS years,
       avg(CASE WHEN f.m = b.fiscal_start_month THEN 1.0 ELSE 0.0 END) AS agreement
FROM best b JOIN f USING (company) GROUP BY b.company, b.fiscal_start_month
"""
