"""Inferred things: languages against labels, column types of known texts, rules from typed examples."""

import pytest

from lodestar.functions.language import add_language
from lodestar.operators.examples import apply_examples


def test_languages_of_short_texts(spark):
    rows = [("The cat sat with the dog", "English"), ("El perro y los gatos", "Spanish"), ("Der Hund und die Katze", "German"),
            ("Le chat est dans la maison", "French"), ("كم عدد العملاء", "Arabic"), ("12345", None), ("", None), (None, None)]
    found = add_language(spark.createDataFrame(rows, "text string, expected string"), "text").collect()
    assert [r.language for r in found] == [r.expected for r in found]


@pytest.mark.parametrize("typed, operation, last", [
    (["Ann - Oslo", "Bob - Rome"], "concat", "Eve - Bern"), (["ANN", "BOB"], "case", "EVE"), (["12", "7"], "split_take", "345"),
    (["Os", "Ro"], "slice", "Be"), (["6", "8"], "arithmetic", "10")])
def test_rule_from_examples(spark, typed, operation, last):
    rows = [(1, "Ann", "Oslo", "no-12", 2, 3), (2, "Bob", "Rome", "no-7", 2, 4), (3, "Eve", "Bern", "no-345", 2, 5)]
    df = spark.createDataFrame(rows, "id int, name string, city string, code string, x int, y int")
    examples = spark.createDataFrame([(7, *row[1:], text) for row, text in zip(rows, typed)], "request int, name string, city string, code string, x int, y int, typed string")
    found = apply_examples(df, "id", df.columns[1:], examples).where("id = 3").first()
    assert (found.request, found.operation, found.value, found.coverage) == (7, operation, last, 1.0)


def test_request_without_rule_keeps_one_row(spark):
    df = spark.createDataFrame([(1, "Ann"), (2, "Bob")], "id int, name string")
    seen = spark.createDataFrame([(1, "Ann", "zzz"), (2, "Ann", "ANN")], "request int, name string, typed string")
    assert sorted(map(tuple, apply_examples(df, "id", ["name"], seen).select("request", "operation", "id", "value").collect()), key=repr) == [
        (1, None, None, None), (2, "case", 1, "ANN"), (2, "case", 2, "BOB")]
    assert apply_examples(df, "id", ["name"], seen.where("request = 1")).select("request", "value").collect() == [(1, None)]
