"""Values that columns share, as counted for relationship proposals."""

import contextlib
import io
import re

from lodestar.operators.relate import column_values, propose_relationships, score_columns, shared_values


def test_shared_values_are_counted_once_without_joining_values(spark):
    orders = spark.createDataFrame([("1", 1.0), (" 2.0", 2.0), ("2", None), (None, 2.5), ("x", 2.5)], "customer string, amount double")
    customers = spark.createDataFrame([(1,), (2,), (2,), (None,), (7,)], "customer int")
    empty = spark.createDataFrame([], "customer int")
    found = propose_relationships([("orders", orders), ("customers", customers), ("empty", empty)])
    overlaps = {(r.left_table, r.left_column, r.right_table): round(r.overlap, 6) for r in found.collect()}
    # 1 and 2 are shared, out of 1, 2, x and 1, 2, 7.
    assert overlaps[("orders", "customer", "customers")] == 0.5
    assert overlaps[("customers", "customer", "empty")] == 0
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert not re.search(r"Join \[v#", plan.getvalue())


def test_shared_values_of_more_columns_than_a_number_has_bits(spark):
    wide = spark.createDataFrame([tuple(range(70)), tuple(range(1, 71))], ", ".join(f"c{i} int" for i in range(70)))
    columns = [("wide", c) for c in wide.columns]
    shared = {(r.l, r.r): (r.shared, r.ln, r.rn) for r in shared_values(column_values("wide", wide), columns).collect()}
    assert shared == {(i, j): (2 - abs(i - j), 2, 2) for i in range(70) for j in range(70) if abs(i - j) < 2}


def test_pairs_of_one_table_alone_take_repeated_values_once(spark):
    values = spark.createDataFrame([("a", "k", "1"), ("a", "k", "1"), ("b", "k", "1"), ("c", "k", "1"), ("c", "k", "2")], "tbl string, col string, v string")
    found = score_columns([(t, [("k", "string")]) for t in "abc"], values, left="a").collect()
    assert {(r.left_table, r.right_table, round(r.overlap, 6)) for r in found} == {("a", "b", 1.0), ("a", "c", 0.7)}
