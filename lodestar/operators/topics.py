"""Group search queries that ask for the same thing, and weigh them by what a site already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words that don't tell one topic from another.
COMMON_WORDS = ["the", "and", "for", "with", "are", "was", "were", "been", "being", "this", "that", "you", "your", "our", "its", "they",
                "how", "what", "why", "when", "where", "does", "did", "can", "best", "good", "new", "use", "using", "from"]
SIGNATURE_TOKENS = 6
BONUS_PER_ITEM = 25
SAMPLE_PAGES = 5

COVERED, MOSTLY_DEAD, OFTEN_WINNING = 0.85, 0.5, 0.4
DOWN, UP = 0.4, 1.6


def topic_tokens(text: Column) -> Column:
    """Distinct tokens of a query: runs of three or more of a-z, 0-9 and '-', without common words."""
    found = F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9-]{3,}"), 0)
    return F.array_except(F.array_distinct(found), F.array(*[F.lit(w) for w in COMMON_WORDS]))


def merge_topics(items: DataFrame) -> DataFrame:
    """One topic for all queries with the same first tokens in sorted order.

    `items`: row_id, query, score, source, page. The query with the highest score names the topic. Sample
    pages are picked from different pages by a limit within each task, so a topic of many pages stays small.
    """
    signature = F.array_join(F.slice(F.array_sort(topic_tokens(F.col("query"))), 1, SIGNATURE_TOKENS), " ")
    items = items.withColumn("signature", signature).where("signature != ''")
    topics = items.groupBy("signature").agg(
        F.max_by("query", F.struct("score", -F.col("row_id"))).alias("topic"), F.count(F.lit(1)).alias("items"),
        (F.sum("score") + BONUS_PER_ITEM * (F.count(F.lit(1)) - 1)).alias("score"), F.array_sort(F.collect_set("source")).alias("sources"))
    place = F.row_number().over(Window.partitionBy("signature").orderBy("page"))
    pages = items.where("page is not null").select("signature", "page").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_PAGES)
    pages = pages.groupBy("signature").agg(F.sort_array(F.collect_list("page")).alias("pages"))
    return topics.join(pages, "signature", "left").withColumn("pages", F.coalesce("pages", F.array().cast("array<string>")))


def weigh_topics(topics: DataFrame, slugs: DataFrame, traffic: DataFrame) -> DataFrame:
    """Drop topics whose tokens the slugs of a site cover, and weigh the others by the traffic of similar pages.

    `slugs`: slug; `traffic`: slug, bucket. Tokens are matched by joins, one row per topic and token.
    """
    tokens = F.explode(topic_tokens(F.translate("slug", "-", " "))).alias("token")
    known = slugs.select("slug").distinct().select(tokens).distinct().withColumn("known", F.lit(True))
    rated = traffic.select(tokens, "bucket").groupBy("token").agg(
        F.bool_or(F.col("bucket") == "dead").alias("dead"), F.bool_or(F.col("bucket") == "winner").alias("winner"))
    asked = topics.select("signature", F.explode(topic_tokens(F.col("topic"))).alias("token"))
    shares = asked.join(known, "token", "left").join(rated, "token", "left").groupBy("signature").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("known").alias("covered"),
        F.count_if(F.col("dead") & ~F.col("winner")).alias("dead"), F.count_if(F.col("winner") & ~F.col("dead")).alias("winning"))
    n = F.col("n")
    trend = F.when(F.col("dead") >= MOSTLY_DEAD * n, "down").when(F.col("winning") >= OFTEN_WINNING * n, "up")
    factor = F.when(F.col("traffic") == "down", DOWN).when(F.col("traffic") == "up", UP).otherwise(1.0)
    open_topics = topics.join(shares.where(F.col("covered") < COVERED * n).select("signature", trend.alias("traffic")), "signature")
    return open_topics.withColumn("raw_score", F.col("score")).withColumn("score", F.round(F.col("score") * factor).cast("bigint"))
