"""Recipe steps on small made-up rows: names, widths, dates, replacements and their counts."""

import datetime

from lodestar.operators import shape


def test_names_widths_and_dates(spark):
    assert shape.standard_names([" a  b ", "a_b", "c", "a\tb"]) == ["a_b", "a_b_2", "c", "a_b_3"]
    df = spark.createDataFrame([("abcdefg", "31.12.2024", "2024-01-02", "1"), ("xy", " ", "soon", "2"), (None, None, None, None)], "code string, due string, note string, `n o` string")
    got = shape.replay(df, [{"type": "split_width", "column": "code", "width": 3}, {"type": "convert_dates"}, {"type": "standard_names"}])
    assert got.columns == ["code", "due", "note", "n_o", "code_1", "code_2", "code_3"]
    assert [tuple(r)[1:3] + tuple(r)[4:] for r in got.collect()] == [
        (datetime.date(2024, 12, 31), "2024-01-02", "abc", "def", "g"), (None, "soon", "xy", None, None), (None, None, None, None, None)]


def test_counts_follow_the_rows_that_are_left(spark):
    df = spark.createDataFrame([("Red car", "x"), ("red RED", None), ("blue", "x"), (None, "y")], "text string, kind string")
    steps = [{"type": "filter_equals", "column": "kind", "value": "x"}, {"type": "replace_substring", "column": "text", "find": "red", "replace": "$1", "ignore_case": True},
             {"type": "upper", "column": "text"}, {"type": "lower", "column": "text", "enabled": False}, {"type": "upper", "column": "missing"}]
    got, seen = shape.replay_counting(df, steps)
    assert [tuple(r) for r in got.collect()] == [("$1 CAR", "x"), ("BLUE", "x")] == [tuple(r) for r in shape.replay(df, steps).collect()]
    assert seen.get == {"rows_0": 2, "changed_1": 1, "rows_1": 2, "changed_2": 2, "rows_2": 2, "rows_3": 2, "rows_4": 2}
