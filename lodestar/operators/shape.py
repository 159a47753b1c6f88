"""Column-shaping recipe steps as pure DataFrame -> DataFrame functions, and recipe replay.

A recipe is an ordered list of steps {"type": ..., "enabled": bool, ...};
replaying it folds the steps into one lazy plan that Catalyst fuses into a
single projection/filter pipeline, so a long recipe costs one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lodestar.functions.dates import cast_date_text
from lodestar.functions.parse import add_parsed, strip_ws
from lodestar.functions.text import title_case


def _quote(text: str) -> str:
    """Regex-quote a literal (split and replace treat their pattern as a regex)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def trim_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or [c for c, t in df.dtypes if t == "string"]
    return df.withColumns({c: strip_ws(F.col(c)) for c in cols})


def trim_changes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cells per text column that trimming would change (one aggregate, long output)."""
    cols = columns or [c for c, t in df.dtypes if t == "string"]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("x")).select("x.*")
    return long.groupBy("column_name").agg(
        F.count_if(F.col("v").isNotNull() & (strip_ws(F.col("v")) != F.col("v"))).alias("changed_cells"))


def merge_columns(columns: list[str], separator: str) -> Column:
    """Join parts with a separator; a null part becomes empty text and its separator stays."""
    return F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def split_parts(column: str, delimiter: str, max_parts: int, prefix: str) -> dict[str, Column]:
    """prefix_1..prefix_k from a literal delimiter; missing pieces are null, empty pieces kept."""
    parts = F.split(F.col(column), _quote(delimiter), -1)
    return {f"{prefix}_{i + 1}": F.get(parts, i) for i in range(max_parts)}


def split_width(column: str, width: int, parts: int, prefix: str) -> dict[str, Column]:
    """prefix_1..prefix_k of `width` characters each, the last one shorter; null where the text has ended."""
    return {f"{prefix}_{i + 1}": F.when(F.length(column) > i * width, F.substring(column, i * width + 1, width))
            for i in range(parts)}


def replace_cells(column: str, find: str, replacement: str, ignore_case: bool = True) -> Column:
    c = F.col(column)
    hit = (F.lower(c) == find.lower()) if ignore_case else (c == find)
    return F.when(hit, F.lit(replacement)).otherwise(c)


def replace_substring(column: str, find: str, replacement: str, ignore_case: bool = False) -> Column:
    pattern = ("(?i)" if ignore_case else "") + _quote(find)
    repl = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(F.col(column), pattern, repl)


def conditional(number: Column, text: Column, rules: list[tuple[str, object, str]], else_value: str) -> Column:
    """First matching rule wins. Ops: is_null (on text), == != contains starts_with ends_with (text),
    < <= > >= (numbers; a missing number compares false)."""
    expr = None
    for op, value, result in rules:
        if op == "is_null":
            cond = text.isNull()
        elif op in ("==", "!="):
            cond = (text == F.lit(str(value))) if op == "==" else ~(text.eqNullSafe(F.lit(str(value))))
        elif op == "contains":
            cond = text.contains(str(value))
        elif op == "starts_with":
            cond = text.startswith(str(value))
        elif op == "ends_with":
            cond = text.endswith(str(value))
        else:
            cmp = {">": number > value, ">=": number >= value, "<": number < value, "<=": number <= value}[op]
            cond = F.coalesce(cmp, F.lit(False))
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(else_value)) if expr is not None else F.lit(else_value)


def first_regex_group(column: str, pattern: str) -> Column:
    """First group of the leftmost match; null (never empty text) when there is no match."""
    c = F.col(column)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def safe_ratio(a: str, b: str) -> Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def standard_names(names: list[str]) -> list[str]:
    """Column names trimmed, white space inside as '_'; names that become equal are numbered."""
    found: list[str] = []
    for name in ("_".join(n.split()) for n in names):
        number, free = 1, name
        while free in found:
            number += 1
            free = f"{name}_{number}"
        found.append(free)
    return found


def longest(df: DataFrame, column: str) -> int:
    return df.agg(F.max(F.length(column))).first()[0] or 0


def date_columns(df: DataFrame) -> list[str]:
    """Text columns in which every value is a date, and at least one is; empty texts don't count."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    given = {c: strip_ws(F.col(c)) != "" for c in texts}
    day = {c: cast_date_text(F.col(c)).getField("day").isNotNull() for c in texts}
    if not texts:
        return []
    seen = df.agg(*[F.count_if(given[c]).alias(f"n_{c}") for c in texts], *[F.count_if(given[c] & day[c]).alias(f"d_{c}") for c in texts]).first()
    return [c for c in texts if seen[f"n_{c}"] and seen[f"n_{c}"] == seen[f"d_{c}"]]


def apply_step(df: DataFrame, step: dict) -> DataFrame:
    """One recipe step. Unknown columns are skipped (the step becomes a no-op)."""
    if not step.get("enabled", True):
        return df
    t = step["type"]
    col = step.get("column")
    if col is not None and col not in df.columns:
        return df
    if t == "trim":
        return trim_text_columns(df, step.get("columns"))
    if t == "rename":
        return df.withColumnRenamed(col, step["new_name"])
    if t == "replace_cell":
        return df.withColumn(col, replace_cells(col, step["find"], step["replace"], step.get("ignore_case", True)))
    if t == "replace_substring":
        return df.withColumn(col, replace_substring(col, step["find"], step["replace"], step.get("ignore_case", False)))
    if t == "upper":
        return df.withColumn(col, F.upper(col))
    if t == "lower":
        return df.withColumn(col, F.lower(col))
    if t == "title":
        return df.withColumn(col, title_case(col))
    if t == "parse_amount":
        return add_parsed(df, col, step["new_column"], mode=step.get("mode", "auto"))
    if t == "drop":
        return df.drop(col)
    if t == "filter_equals":
        return df.where(F.col(col) == F.lit(step["value"]))
    if t == "fillna":
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(step["value"]).cast(dict(df.dtypes)[col])))
    if t == "merge":
        out = df.withColumn(step["new_column"], merge_columns(step["columns"], step.get("separator", " ")))
        return out if step.get("keep_originals", True) else out.drop(*step["columns"])
    if t == "split":
        return df.withColumns(split_parts(col, step["delimiter"], step["max_parts"], step.get("prefix", col)))
    if t == "split_width":
        parts = step.get("max_parts") or -(-longest(df, col) // step["width"])
        return df.withColumns(split_width(col, step["width"], parts, step.get("prefix", col)))
    if t == "standard_names":
        return df.toDF(*standard_names(df.columns))
    if t == "convert_dates":
        return df.withColumns({c: cast_date_text(F.col(c)).getField("day") for c in date_columns(df)})
    raise ValueError(f"unknown recipe step {t!r}")


def replay(df: DataFrame, steps: list[dict]) -> DataFrame:
    """Fold the steps over the source; replaying the same recipe gives the same rows."""
    return reduce(apply_step, steps, df)


CHANGE_CELLS = ("replace_cell", "replace_substring", "upper", "lower", "title", "fillna")


def replay_counting(df: DataFrame, steps: list[dict]) -> tuple[DataFrame, Observation]:
    """`replay`, with what each step does counted while the result is used, without a pass of its own.

    The observation holds `changed_<i>`, the cells that step i changes, and `rows_<i>`, the rows left after it.
    Rows that a filter drops are only marked until all steps have seen them.
    """
    kept, counts = F.col("__kept"), {}
    df = df.withColumn("__kept", F.lit(True))
    for i, step in enumerate(steps):
        column = step.get("column")
        if step.get("enabled", True) and step["type"] == "filter_equals":
            df = df.withColumn("__kept", kept & F.coalesce(F.col(column) == F.lit(step["value"]), F.lit(False)))
        elif step.get("enabled", True) and step["type"] in CHANGE_CELLS and column in df.columns:
            df = apply_step(df.withColumn("__old", F.col(column)), step)
            df = df.withColumn(f"__changed_{i}", kept & ~F.col("__old").eqNullSafe(F.col(column))).drop("__old")
            counts[f"changed_{i}"] = F.count_if(f"__changed_{i}")
        else:
            df = apply_step(df, step)
        df = df.withColumn(f"__left_{i}", kept)
        counts[f"rows_{i}"] = F.count_if(f"__left_{i}")
    seen = Observation()
    df = df.observe(seen, *[c.alias(name) for name, c in counts.items()]).where(kept)
    return df.drop(*[c for c in df.columns if c.startswith("__")]), seen
