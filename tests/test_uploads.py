"""Uploaded tables: encodings and types of CSV files, joins with a summary, new links, profiles, broken JSON."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from lodestar.functions.json_text import add_json_object, whole_number
from lodestar.operators.merge import join_tables, suffixed_names


def test_join_names_and_null_keys(spark):
    assert suffixed_names(["id", "status", "status_left"], ["status", "x"]) == (
        {"id": "id", "status": "status_left_2", "status_left": "status_left"}, {"status": "status_right", "x": "x"})
    a = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, v string")
    assert sorted(map(tuple, join_tables(a, b, "k", "k").collect()), key=repr) == sorted(
        [(1, "a", 1, "x"), (1, "a", 1, "y"), (None, "b", None, None), (3, "c", None, None)], key=repr)


@pytest.mark.parametrize("text, status, k", [
    ('{"k": 26}', "ok", 26), ('{"k": 26.0}', "ok", 26), ('{"k": "26"}', "ok", None), ('{"k": 2.5}', "ok", None), (' {"a": {"k": 1}}\n', "ok", None),
    ('{"k": 9223372036854775807}', "ok", 9223372036854775807), ('{"k": 99999999999999999999}', "ok", None), ('{"K": 1}', "ok", None), ("{}", "ok", None),
    ('{"k": 1} x', "broken", None), ('{"k": 1}{}', "broken", None), ('{"k": 1}]}', "broken", None), ("5", "broken", None), ("[]", "broken", None),
    ('"{}"', "broken", None), ("{'k': 1}", "broken", None), ('{"k": NaN}', "broken", None), ('{"k": 1', "broken", None), ("", "missing", None), (" \t", "missing", None),
    (None, "missing", None)])
def test_json_texts(spark, text, status, k):
    df = add_json_object(spark.createDataFrame([(text,)], "p string"), "p", "object", "status")
    assert df.select("status", whole_number(F.col("object"), "k")).first() == (status, k)
