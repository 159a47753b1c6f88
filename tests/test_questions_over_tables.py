"""Questions over several tables, topics and samples: laws and brute force on small rows and whole tables."""

import re

import pytest
from pyspark.sql import functions as F

from lodestar.jobs import questions, relations, sales, shaping, topics
from lodestar.operators.sample import sample_rows
from lodestar.operators.topics import COMMON_WORDS
from lodestar.plans.detail_query import Detail, Total, answer_by_detail
from lodestar.plans.model_query import Edge, QueryRefused
from tests.compare import assert_same_rows


def test_adding_a_table_changes_no_other_column(spark, sf001):
    alone = sales.category_answer(spark, sf001, [d for d in sales.CATEGORY_DETAILS if d.table == "shop_orders"])
    assert_same_rows(alone.df.collect(), sales.category_question(spark, sf001).select("category", "revenue").collect())
    echo = sales.category_answer(spark, sf001).echo
    assert echo["tables"] == ["products", "stock_moves", "shop_orders", "recommendations"]
    assert "shop_orders.product_code = products.product_code" in echo["joins"] and {"table": "shop_orders", "column": "status", "op": "==", "value": "paid"} in echo["filters"]


def test_details_behind_another_table(spark):
    frames = {"regions": spark.createDataFrame([(1, "N"), (2, "S"), (3, None)], "region_id int, name string"),
              "shops": spark.createDataFrame([(10, 1), (11, 1), (12, 2), (None, 3)], "shop_id int, region_id int"),
              "sales": spark.createDataFrame([(10, 5.0), (10, 6.0), (11, 7.0), (12, None), (99, 1.0), (None, 2.0)], "shop_id int, amount double"),
              "visits": spark.createDataFrame([(10,), (12,), (12,)], "shop_id int")}
    edges = [Edge("shops", "region_id", "regions", "region_id"), Edge("sales", "shop_id", "shops", "shop_id"), Edge("visits", "shop_id", "shops", "shop_id")]
    details = [Detail("sales", [Total("amount", "sum", "amount"), Total("top", "max", "amount")]), Detail("visits", [Total("visits", "count")])]
    got = answer_by_detail(frames, "regions", ["name"], details, edges).df.collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("N", 18.0, 7.0, 1), ("S", 0.0, None, 2), (None, 0.0, None, 0)], key=repr)
    repeated = frames | {"shops": frames["shops"].unionByName(frames["shops"])}
    with pytest.raises(QueryRefused):
        answer_by_detail(repeated, "regions", ["name"], details, edges)
    with pytest.raises(QueryRefused):
        answer_by_detail(frames, "regions", ["name"], details, edges[:1])


def test_echo_of_a_question_lists_each_table_once(spark, sf001):
    echo = relations.account_type_answer(spark, sf001).echo
    assert echo["tables"] == ["ledger_lines", "gl_accounts"] and echo["filters"] == ["trim(ledger_lines.company_code) = '1000'"]


def test_report_levels_add_up_and_follow_their_details(spark, sf001):
    rows = sales.sales_report(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].level == 0
    for level in (1, 2, 3):
        assert sum(r.orders for r in rows if r.level == level) == rows[-1].orders
    for before, row in zip(rows, rows[1:]):
        if row.level == 2:
            assert (before.level, before.country, before.segment) == (3, row.country, row.segment)


def test_next_topics_by_brute_force(spark, sf001):
    def tokens(text):
        return {t for t in re.findall("[a-z0-9-]{3,}", text.lower()) if t not in COMMON_WORDS}

    known = set().union(*(tokens(r.slug.replace("-", " ")) for r in shaping.page_metrics_import(spark, sf001).collect()))
    rated = {"dead": set(), "winner": set(), "other": set()}
    for r in questions.page_traffic_review(spark, sf001).collect():
        rated[r.bucket] |= tokens(r.slug.replace("-", " "))
    dead, winning = rated["dead"] - rated["winner"], rated["winner"] - rated["dead"]
    found = []
    for t in topics.search_topics(spark, sf001).collect():
        words = tokens(t.topic)
        if len(words & known) < 0.85 * len(words):
            trend = "down" if 2 * len(words & dead) >= len(words) else "up" if 5 * len(words & winning) >= 2 * len(words) else None
            found.append((-round(t.score * {"down": 0.4, "up": 1.6, None: 1}[trend]), t.signature, t.topic, t.score, trend))
    want = [(i, signature, topic, raw, -score, trend) for i, (score, signature, topic, raw, trend) in enumerate(sorted(found)[:10], 1)]
    assert [tuple(r) for r in topics.next_topics(spark, sf001).orderBy("position").collect()] == want


def test_blank_lines_change_no_page_verdict(spark, data_root):
    """Page drafts made up for the test."""
    section = "\n" + "word " * 400 + "7"
    texts = ["answer " * 40 + section * 3, "answer " * 40 + (section * 3).replace("\n", "\n \n\n"), "", None, "one", "answer " * 35 + "\nx HREF=\ny"]
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/lodestar-tests/{id(texts)}"
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in topics.validate_pages(spark, folder).collect()}
    assert got[0] == got[1] == (40, 3, 1243, [])
    assert got[2] == got[3] == (0, 0, 0, ["answer_length", "section_count", "page_length"])
    assert got[5] == (35, 2, 38, ["uncited_section", "page_length"])


def test_sample_depends_on_nothing_but_the_rows(spark):
    rows = spark.range(2000).select("id", (F.col("id") * 0.5).alias("x"))
    first = {r.id for r in sample_rows(rows, 200).collect()}
    assert len(first) == 200 and first == {r.id for r in sample_rows(rows.unionAll(rows).orderBy(F.rand(3)).repartition(7), 200).collect()}
    assert 60 < sum(i < 1000 for i in first) < 140 and first != {r.id for r in sample_rows(rows, 200, seed=1).collect()}
    assert sample_rows(rows.limit(5), 200).count() == 5
