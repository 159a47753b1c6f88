"""Filter specs -> Column predicates.

A spec is a dict {column, op, value | values | min | max}. Null handling
follows what a spreadsheet user expects: `!=` and `not_in` keep rows whose
value is null (SQL would drop them), `contains` is a literal, case-insensitive
substring test. Specs naming unknown columns are skipped and reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predicate(spec: dict) -> Column:
    c = F.col(spec["column"])
    op = spec.get("op", "==")
    if op == "in":
        values = spec.get("values") or []
        return c.isin(values) if values else F.lit(True)
    if op == "not_in":
        values = spec.get("values") or []
        return (~c.isin(values)) | c.isNull() if values else F.lit(True)
    if op == "between":
        lo, hi = spec.get("min"), spec.get("max")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        return cond
    if op in ("=", "=="):
        return c == F.lit(spec["value"])
    if op == "!=":
        return ~c.eqNullSafe(F.lit(spec["value"]))
    if op == ">":
        return c > F.lit(spec["value"])
    if op == ">=":
        return c >= F.lit(spec["value"])
    if op == "<":
        return c < F.lit(spec["value"])
    if op == "<=":
        return c <= F.lit(spec["value"])
    if op == "contains":
        return F.lower(c.cast("string")).contains(str(spec["value"]).lower())
    if op == "is_null":
        return c.isNull()
    if op == "not_null":
        return c.isNotNull()
    raise ValueError(f"unknown filter op {op!r}")


def apply_filters(df: DataFrame, specs: list[dict] | None) -> tuple[DataFrame, list[str]]:
    """Apply every valid spec; return the filtered frame and warnings for skipped specs."""
    warnings: list[str] = []
    preds = []
    for spec in specs or []:
        if spec.get("column") not in df.columns:
            warnings.append(f"filter skipped: unknown column {spec.get('column')!r}")
            continue
        try:
            preds.append(predicate(spec))
        except (KeyError, ValueError) as exc:
            warnings.append(f"filter skipped: {exc}")
    if preds:
        df = df.where(reduce(lambda a, b: a & b, preds))
    return df, warnings
