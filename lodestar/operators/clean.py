"""Cleaning steps with statistics computed once and stored as literals in the recipe.

Each statistics-driven step (median fill, mode fill, IQR clipping) runs one
aggregate over all its columns, reads the few resulting numbers back and
writes them into the recipe, so a replay of the recipe is a pure,
job-free transformation. The row data itself never leaves the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.quantiles import most_frequent, percentile_columns

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMERIC_TYPES = INTEGER_TYPES + ("float", "double")


@dataclass
class CleaningResult:
    df: DataFrame
    report: list[dict] = field(default_factory=list)
    recipe: list[dict] = field(default_factory=list)


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES or t.startswith("decimal")]


def text_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string"]


def remove_duplicates(df: DataFrame) -> tuple[DataFrame, dict]:
    """Exact repeated rows removed (nulls equal); the step needs no statistics."""
    return df.dropDuplicates(), {"type": "remove_duplicates"}


def median_fill_step(df: DataFrame, columns: list[str], cap: float = 0.5) -> dict:
    """Medians of columns whose missing share is at most `cap`, as a recipe step."""
    if not columns:
        return {"type": "fill_values", "values": {}, "skipped": []}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    r = df.agg(*aggs).first()
    medians = _quantiles(df, columns, {"v": 0.5})
    r = {**r.asDict(), **{f"v{i}": medians.get(c, {}).get("v") for i, c in enumerate(columns)}}
    values, skipped = {}, []
    types = dict(df.dtypes)
    for i, c in enumerate(columns):
        missing = r[f"m{i}"]
        if missing == 0 or r[f"v{i}"] is None:
            continue
        if r["rows"] and missing / r["rows"] > cap:
            skipped.append(c)
            continue
        v = float(r[f"v{i}"])
        values[c] = int(round_half_up(v)) if types[c] in INTEGER_TYPES else v
    return {"type": "fill_values", "stat": "median", "values": values, "skipped": skipped}


def _quantiles(df: DataFrame, columns: list[str], probs: dict[str, float]) -> dict[str, dict]:
    """Exact quantiles of several columns, bounded memory per task: {column: {name: value}}."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("v")).select("v.*")
    rows = percentile_columns(long, "column_name", "x", probs).collect()
    return {r["column_name"]: {k: r[k] for k in probs} for r in rows}


def round_half_up(v: float) -> float:
    """Round half away from zero (a fractional median filled into an integer column)."""
    return math.floor(v + 0.5) if v >= 0 else -math.floor(-v + 0.5)


def mode_fill_step(df: DataFrame, columns: list[str], cap: float = 0.5) -> dict:
    """Most frequent value (smallest on ties) of columns whose missing share is at most `cap`."""
    if not columns:
        return {"type": "fill_values", "values": {}, "skipped": []}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    r = df.agg(*aggs).first()
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("x")) for c in columns
    ])).alias("v")).select("v.*")
    modes = {m["column_name"]: m["mode"] for m in most_frequent(long, "column_name", "x").collect()}
    r = {**r.asDict(), **{f"v{i}": modes.get(c) for i, c in enumerate(columns)}}
    values, skipped = {}, []
    for i, c in enumerate(columns):
        missing = r[f"m{i}"]
        if missing == 0 or r[f"v{i}"] is None:
            continue
        if r["rows"] and missing / r["rows"] > cap:
            skipped.append(c)
            continue
        values[c] = r[f"v{i}"]
    return {"type": "fill_values", "stat": "mode", "values": values, "skipped": skipped}


def iqr_clip_step(df: DataFrame, columns: list[str], k: float = 1.5, max_share: float = 0.05) -> dict:
    """Fences per column and whether clipping applies (outliers rare, IQR non-zero)."""
    if not columns:
        return {"type": "clip", "bounds": {}, "report": {}}
    r = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    quartiles = _quantiles(df, columns, {"q1": 0.25, "q3": 0.75})
    fences = {}
    for i, c in enumerate(columns):
        qq = quartiles.get(c)
        q = None if qq is None else (qq["q1"], qq["q3"])
        if q is None or q[0] is None or q[1] == q[0]:
            continue
        iqr = q[1] - q[0]
        fences[c] = (q[0] - k * iqr, q[1] + k * iqr)
    if not fences:
        return {"type": "clip", "bounds": {}, "report": {}}
    cnt = df.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"o{i}")
                   for i, (c, (lo, hi)) in enumerate(fences.items())]).first()
    types = dict(df.dtypes)
    bounds, report = {}, {}
    for i, (c, (lo, hi)) in enumerate(fences.items()):
        n = r[f"n{columns.index(c)}"]
        out = cnt[f"o{i}"]
        share = out / n if n else 0.0
        applied = out > 0 and share < max_share
        report[c] = {"lower": lo, "upper": hi, "outliers": out, "share": share, "clipped": applied}
        if applied:
            if types[c] in INTEGER_TYPES:
                bounds[c] = {"test": (lo, hi), "assign": (math.ceil(lo), math.floor(hi))}
            else:
                bounds[c] = {"test": (lo, hi), "assign": (lo, hi)}
    return {"type": "clip", "bounds": bounds, "report": report}


def apply_step(df: DataFrame, step: dict) -> DataFrame:
    """Apply one recipe step with its stored literals (no statistics, no job)."""
    if not step.get("enabled", True):
        return df
    kind = step["type"]
    if kind == "remove_duplicates":
        return df.dropDuplicates()
    if kind == "fill_values":
        types = dict(df.dtypes)
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in step["values"].items()})
    if kind == "clip":
        types = dict(df.dtypes)
        cols = {}
        for c, b in step["bounds"].items():
            (lo, hi), (alo, ahi) = b["test"], b["assign"]
            cols[c] = (F.when(F.col(c) < lo, F.lit(alo)).when(F.col(c) > hi, F.lit(ahi))
                       .otherwise(F.col(c))).cast(types[c])
        return df.withColumns(cols)
    raise ValueError(f"unknown cleaning step {kind!r}")


def clean(df: DataFrame, enabled: dict | None = None, missing_cap: float = 0.5, iqr_k: float = 1.5,
          clip_max_share: float = 0.05) -> CleaningResult:
    """Four-step cleaning recipe: repeats, median fill, mode fill, IQR clip; each on the previous result.

    The intermediate frame is persisted between steps because every
    statistics step reads it again.
    """
    enabled = {"remove_duplicates": True, "fill_numeric": True, "fill_text": True, "clip": True,
               **(enabled or {})}
    rows_in = df.count()
    res = CleaningResult(df)
    cur = df
    if enabled["remove_duplicates"]:
        cur, step = remove_duplicates(cur)
        cur = cur.persist()
        removed = rows_in - cur.count()
        res.recipe.append(step)
        res.report.append({"step": "remove_duplicates", "rows_removed": removed})
    num, txt = numeric_columns(cur), text_columns(cur)
    if enabled["fill_numeric"]:
        step = median_fill_step(cur, num, missing_cap)
        filled = cur.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in step["values"]]).first() \
            if step["values"] else {}
        cur = apply_step(cur, step).persist()
        res.recipe.append(step)
        res.report.append({"step": "fill_numeric", "cells_filled": {c: filled[c] for c in step["values"]},
                           "columns_skipped": step["skipped"]})
    if enabled["fill_text"]:
        step = mode_fill_step(cur, txt, missing_cap)
        filled = cur.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in step["values"]]).first() \
            if step["values"] else {}
        cur = apply_step(cur, step).persist()
        res.recipe.append(step)
        res.report.append({"step": "fill_text", "cells_filled": {c: filled[c] for c in step["values"]},
                           "columns_skipped": step["skipped"]})
    if enabled["clip"]:
        step = iqr_clip_step(cur, num, iqr_k, clip_max_share)
        cur = apply_step(cur, step)
        res.recipe.append(step)
        res.report.append({"step": "clip", "columns": step["report"]})
    res.df = cur
    return res


def replay(df: DataFrame, recipe: list[dict]) -> DataFrame:
    """Replay a stored cleaning recipe: one fused plan, no statistics jobs."""
    for step in recipe:
        df = apply_step(df, step)
    return df
