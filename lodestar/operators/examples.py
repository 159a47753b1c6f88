"""Column from examples: find the rule that turns source cells into the values a user typed, apply it to all rows.

Each typed value is looked up in the cells of its own row. Where it is found tells which rules
could have made it: the text between two cells is a separator, the character beside a part a
delimiter, its place a slice. The rules found are then scored by Spark on all examples,
and the best one, as an ordinary column expression, gives the new column of the whole table.
"""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lodestar.functions.text import title_case

MOST_EXAMPLES = 1000
"""Examples are typed by hand; more than this is a mistake in the call."""

RUNS = {"digits": "[0-9]+", "letters": r"\p{L}+"}
CASES = {"upper": F.upper, "lower": F.lower, "title": title_case}
ARITHMETIC = {"+": lambda x, y: x + y, "-": lambda x, y: x - y, "*": lambda x, y: x * y, "/": F.try_divide}



class NoRule(ValueError):
    """The typed examples follow none of the known rules."""


Rule = tuple  # its kind, then its parameters


def rules_for(cells: dict[str, str], typed: str) -> list[Rule]:
    """Rules that could make the typed value of these cells, the more general kinds first."""
    joins = [("concat", a, b, typed[len(cells[a]) : len(typed) - len(cells[b])]) for a, b in permutations(cells, 2)
             if len(cells[a]) + len(cells[b]) <= len(typed) and typed.startswith(cells[a]) and typed.endswith(cells[b])]
    cases = [("case", c, case) for c, text in cells.items() if text.lower() == typed.lower() for case in CASES]
    parts, runs, slices = [], [], []
    for c, text in cells.items():
        at = text.find(typed) if typed else -1
        if at < 0:
            continue
        end = at + len(typed)
        for delimiter in sorted({x for x in text[max(at - 1, 0) : at] + text[end : end + 1] if not x.isalnum()}):
            parts.append(("split_take", c, delimiter, text[:at].count(delimiter)))
        for kind, pattern in RUNS.items():
            runs += [("run_take", c, kind, n) for n, found in enumerate(re.findall(pattern.replace(r"\p{L}", r"[^\W\d_]"), text)) if found == typed]
        slices += [("slice", c, at + 1, len(typed)), ("slice", c, at - len(text), len(typed))]
    return joins + cases + parts + runs + slices


def expression(rule: Rule) -> Column:
    """The rule as a text column; a null cell is an empty part of a concatenation and makes any other result null."""
    kind, column, *more = rule
    text = F.col(column).cast("string")
    if kind == "concat":
        return F.concat(F.coalesce(text, F.lit("")), F.lit(more[1]), F.coalesce(F.col(more[0]).cast("string"), F.lit("")))
    if kind == "case":
        return CASES[more[0]](text)
    if kind == "split_take":
        return F.get(F.split(text, rf"\Q{more[0]}\E", -1), more[1])
    if kind == "run_take":
        return F.get(F.regexp_extract_all(text, F.lit(RUNS[more[0]]), 0), more[1])
    if kind == "slice":
        return F.substring(text, *more)
    value = ARITHMETIC[more[0]](F.col(column).cast("double"), F.col(more[1]).cast("double"))
    return F.when(value == F.floor(value), value.cast("bigint").cast("string")).otherwise(value.cast("string"))


def best_rule(rows: DataFrame, source_columns: list[str]) -> tuple[Rule, float]:
    """The rule that gives the most values of `typed`, and their share; of equally good ones the most general."""
    examples: list[Row] = rows.limit(MOST_EXAMPLES + 1).collect()
    if len(examples) > MOST_EXAMPLES:
        raise ValueError(f"more than {MOST_EXAMPLES} examples")
    numeric = [c for c, kind in rows.dtypes if c in source_columns and kind in ("smallint", "int", "bigint", "float", "double")]
    found = [("arithmetic", a, sign, b) for a, b in permutations(numeric, 2) for sign in ARITHMETIC]
    for row in examples:
        if row["typed"] is not None:
            found += rules_for({c: str(row[c]) for c in source_columns if row[c] is not None}, row["typed"])
    kinds = ["concat", "arithmetic", "case", "split_take", "run_take", "slice"]
    rules = sorted(dict.fromkeys(found), key=lambda r: kinds.index(r[0]))
    if rules:
        scores = rows.agg(*[F.avg(F.coalesce(expression(r) == F.col("typed"), F.lit(False)).cast("double")) for r in rules]).first()
        best = max(range(len(rules)), key=lambda i: scores[i] or 0.0)
        if scores[best]:
            return rules[best], scores[best]
    raise NoRule("no rule gives any of the typed examples")


def apply_examples(df: DataFrame, key: str, source_columns: list[str], examples: DataFrame) -> DataFrame:
    """A new column for every request of a user, on all rows of a table: request, key, operation, parameters, coverage, value.

    `examples`: request, the source columns as the user had them in view, typed. `coverage` is the share of a
    request's examples that its rule gives. A request that no rule fits keeps one row without key and value.
    """
    rules = []
    for request, in examples.select("request").distinct().orderBy("request").collect():
        try:
            rules.append((request, *best_rule(examples.where(F.col("request").eqNullSafe(request)), source_columns)))
        except NoRule:
            rules.append((request, None, 0.0))
    names = ["request", "operation", "parameters", "coverage", key, "value"]
    kinds = f"request {examples.schema['request'].dataType.simpleString()}, operation string, parameters string, coverage double"
    unsolved = df.sparkSession.createDataFrame([(request, None, None, 0.0) for request, rule, _ in rules if rule is None], kinds)
    solved = [F.struct(F.lit(request).alias("request"), F.lit(rule[0]).alias("operation"), F.lit(str(list(rule[1:]))).alias("parameters"),
                       F.lit(share).alias("coverage"), expression(rule).alias("value")) for request, rule, share in rules if rule is not None]
    if not solved:
        return unsolved.join(df.select(key).limit(0), F.lit(False), "left").withColumn("value", F.lit(None).cast("string")).select(names)
    found = df.select(key, F.explode(F.array(*solved)).alias("x")).select("x.*", key).select(names)
    return found.unionByName(unsolved, allowMissingColumns=True)
