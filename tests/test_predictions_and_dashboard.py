"""Features from linked tables, model metrics, confidence and the automatic dashboard."""

import json
import math

import pytest
from pyspark.sql import functions as F

from lodestar.jobs import campaigns, relations
from lodestar.operators.features import Link, join_features, links_from
from lodestar.plans.dashboard import build_dashboard, choose_columns
from tests.compare import assert_same_rows

LINKS = "left_table string, left_column string, right_table string, right_column string, status string, confidence double"


def test_links_keep_to_what_users_decided(spark):
    known = spark.createDataFrame([("a", "x", "b", "id", "proposed", 0.9), ("c", "id", "a", "y", "confirmed", 0.5), ("a", "z", "c", "id", "proposed", 0.99),
                                   ("a", "d", "d", "id", "proposed", 0.95), ("d", "id", "a", "d", "rejected", 0.2), ("b", "q", "c", "q", "confirmed", 1.0)], LINKS)
    scored = spark.createDataFrame([("a", "d", "d", "id", 1.0, "high"), ("a", "e", "e", "id", 0.87, "high"), ("a", "f", "f", "id", 0.7, "medium")],
                                   "left_table string, left_column string, right_table string, right_column string, score double, band string")
    assert links_from("a", known, scored) == [Link("y", "c", "id", 0.5, "confirmed"), Link("x", "b", "id", 0.9, "proposed"), Link("e", "e", "id", 0.87, "scored")]


def test_features_never_repeat_a_row(spark):
    sales = spark.createDataFrame([(1, " a"), (2, "B"), (3, None), (4, "zz")], "sale_id int, shop string")
    frames = {"shops": spark.createDataFrame([("A", "N", 5.0), ("b", "S", None)], "shop string, side string, size double"),
              "visits": spark.createDataFrame([("a", 1.0), ("A ", 3.0), ("b", 4.0), (None, 9.0)], "shop string, minutes double")}
    got, names, plan = join_features(sales, frames, [Link("shop", "shops", "shop", 1.0, "confirmed"), Link("shop", "visits", "shop", 0.9, "scored")])
    assert names == ["shops.side", "shops.size", "visits.rows", "visits.mean_minutes"] and "summed up" in plan[1]
    assert_same_rows(got.select("sale_id", *[F.col(f"`{c}`") for c in names]).collect(),
                     [(1, "N", 5.0, 2.0, 2.0), (2, "S", None, 1.0, 4.0), (3, None, None, None, None), (4, None, None, None, None)])


def test_feature_table_keeps_every_movement(spark, sf001):
    moves = spark.read.parquet(f"{sf001}/stock_moves.parquet")
    got = relations.feature_matrix(spark, sf001)
    assert_same_rows(got.select(moves.columns).collect(), moves.collect())
    prices = {r.product_code: r.unit_price for r in spark.read.parquet(f"{sf001}/products.parquet").collect()}
    assert all(r.products_unit_price == prices.get(r.product_code.strip().upper()) for r in got.collect())


def test_slicers_apply_to_every_tile(spark, sf001):
    choice = [{"column": "region", "op": "in", "values": ["EMEA", "APAC"]}, {"column": "spend", "op": ">", "value": 1000}]
    rows = campaigns.dashboard_tiles(spark, sf001, choice).collect()
    kept = spark.read.parquet(f"{sf001}/campaigns.parquet").where("region in ('EMEA', 'APAC') and spend > 1000")
    kpis = {r.measure: r.value for r in rows if r.tile.startswith("kpi_")}
    assert len(kpis) == 4 and math.isclose(kpis["spend"], kept.agg(F.sum("spend")).first()[0])
    for tile in ("trend", "breakdown"):
        found = [r for r in rows if r.tile == tile]
        assert math.isclose(sum(r.value for r in found), kpis[found[0].measure]) and [r.rank for r in sorted(found, key=lambda r: r.rank)] == list(range(1, len(found) + 1))
    assert "NA" in {r.label for r in rows if r.tile == "slicer_region"}  # a slicer still offers what it hides
    camp = spark.read.parquet(f"{sf001}/campaigns.parquet")
    assert "clicks" not in choose_columns(camp, "campaigns", {"clicks": "hidden", "region": "measure"})["measures"]
    with pytest.raises(ValueError):
        build_dashboard(camp, {"measures": ["spend"], "dates": [], "dimensions": [], "names": []}, [{"column": "nowhere", "op": "==", "value": 1}])
