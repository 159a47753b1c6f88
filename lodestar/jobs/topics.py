"""What a site should write about: topics of search queries, the next ones to take up, and a check of page drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.jobs.inputs import table
from lodestar.jobs.questions import page_traffic_review
from lodestar.jobs.shaping import page_metrics_import
from lodestar.operators.topics import COMMON_WORDS, merge_topics, weigh_topics
from lodestar.sources.page_metrics import read_count

ANSWER_WORDS = (35, 70)
FEWEST_SECTIONS = 2
PAGE_WORDS = (1100, 2200)

_WORD = r"[\p{L}\p{N}_]+"
_REST_OF_BLOCK = r"(?U)[^\s\x1c-\x1f][^\n]*"
_REST_OF_CITATION = r"(?i)(?:\p{Nd}|href=)[^\n]*"


def search_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search queries of all sites merged into topics, with a summed demand score, sources and sample pages."""
    items = table(spark, data_dir, "page_metrics").where("top_query is not null").select(
        "row_id", F.col("top_query").alias("query"), read_count("impressions").alias("score"), F.col("source_file").alias("source"), "page")
    return merge_topics(items).select("signature", "topic", "items", "score", "sources", "pages")


def next_topics(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """The topics to write about next: search demand, less what the site covers, weighted by similar pages."""
    weighed = weigh_topics(search_topics(spark, data_dir), page_metrics_import(spark, data_dir), page_traffic_review(spark, data_dir))
    order = [F.desc("score"), F.asc("signature")]
    best = weighed.orderBy(*order).limit(most)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "signature", "topic", "raw_score", "score", "traffic")


def validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and sections of every page draft, and the publishing rules that it breaks.

    Each pattern runs once over a text and takes the rest of a line with every match, so the time grows
    with the length of the text, however long its lines are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    answer = F.regexp_substr(text, F.lit(_REST_OF_BLOCK))
    counted = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.regexp_count(answer, F.lit(_WORD)), F.lit(0)).cast("bigint").alias("answer_words"),
        F.greatest(F.regexp_count(text, F.lit(_REST_OF_BLOCK)) - 1, F.lit(0)).cast("bigint").alias("sections"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"),
        (F.regexp_count(text, F.lit(_REST_OF_CITATION)) - F.coalesce(answer.rlike(_REST_OF_CITATION), F.lit(False)).cast("int")).alias("cited"))
    broken = {"answer_length": ~F.col("answer_words").between(*ANSWER_WORDS), "section_count": F.col("sections") < FEWEST_SECTIONS,
              "uncited_section": F.col("cited") < F.col("sections"), "page_length": ~F.col("words").between(*PAGE_WORDS)}
    errors = F.array_compact(F.array(*[F.when(is_broken, F.lit(name)) for name, is_broken in broken.items()]))
    return counted.select("doc_id", "answer_words", "sections", "words", errors.alias("errors"))


# The same results as SQL statements (DuckDB); sample pages are left to choice, so the smallest are listed.

SEARCH_TOPICS_SQL = f"""
WITH i AS (SELECT *, trim(impressions) AS t FROM page_metrics WHERE top_query IS NOT NULL),
s AS (SELECT row_id, top_query, source_file, page,
             coalesce(trunc(CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN t::DOUBLE END), 0)::BIGINT AS score,
             list_sort(list_distinct(list_filter(string_split(regexp_replace(lower(top_query), '[^a-z0-9-]', ' ', 'g'), ' '),
                       lambda x: len(x) > 2 AND NOT list_contains({COMMON_WORDS}, x)))) AS tokens FROM i)
SELECT array_to_string(tokens[1:6], ' ') AS signature, first(top_query ORDER BY score DESC, row_id) AS topic, count(*) AS items,
                  (sum(score) + 25 * (count(*) - 1))::BIGINT AS score, list_sort(list(DISTINCT source_file)) AS sources,
                  list_sort(list(DISTINCT page))[1:5] AS pages FROM s WHERE len(tokens) > 0 GROUP BY 1
"""


VALIDATE_PAGES_SQL = r"""
WITH b AS (SELECT doc_id, list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: regexp_matches(x, '[^\s\x{1c}-\x{1f}\x{0b}\x{85}\p{Z}]')) AS b FROM documents),
c AS (SELECT doc_id, len(regexp_extract_all(coalesce(b[1], ''), '[\p{L}\p{N}_]+'))::BIGINT AS answer_words, greatest(len(b) - 1, 0)::BIGINT AS sections,
             len(regexp_extract_all(array_to_string(b, ' '), '[\p{L}\p{N}_]+'))::BIGINT AS words,
             len(list_filter(b[2:], lambda x: NOT regexp_matches(x, '\p{Nd}|(?i:href=)'))) AS uncited FROM b)
SELECT doc_id, answer_words, sections, words,
       list_filter([CASE WHEN answer_words NOT BETWEEN 35 AND 70 THEN 'answer_length' END, CASE WHEN sections < 2 THEN 'section_count' END,
                    CASE WHEN uncited > 0 THEN 'uncited_section' END, CASE WHEN words NOT BETWEEN 1100 AND 2200 THEN 'page_length' END],
                   lambda x: x IS NOT NULL) AS errors
FROM c
"""
