"""Pivot spec -> one grouped DataFrame with detail rows, subtotals and a grand total.

Every aggregated surface (KPI, pivot, chart, export, dashboard tile) is a
`PivotSpec`, so the same measure gives the same number everywhere. Detail
cells, subtotals and the grand total come from one `GROUPING SETS`
aggregate: one scan, one shuffle, each level computed from rows (so distinct
counts and ratios are exact at every level, never sums of child cells).

Plan-time decisions happen before any job runs: unknown columns are
skipped with a warning, summed or averaged per-row rates and summed ids
are flagged, and text amount measures are parsed once with the canonical
parser.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.dates import cast_date_text, grain_label
from lodestar.functions.filters import apply_filters
from lodestar.functions.parse import add_parsed
from lodestar.operators.materialise import materialise
from lodestar.operators.ordering import rank_and_running_sum

AGGREGATIONS = ("sum", "avg", "mean", "count", "count_distinct", "min", "max", "median", "none")

# Name tokens of per-row rate columns that must not be summed or averaged.
_RATE_TOKENS = {"rate", "ratio", "pct", "percent", "percentage", "ctr", "cpl", "cpc", "cpa",
                "margin", "share", "avg", "average", "mean"}
_ID_TOKENS = {"id", "key", "code", "number", "no", "uuid"}


def name_tokens(name: str) -> set[str]:
    return {t for t in re.split(r"[^0-9a-z]+", name.lower()) if t}


def is_rate_column(name: str) -> bool:
    return bool(name_tokens(name) & _RATE_TOKENS)


def is_id_column(name: str) -> bool:
    return bool(name_tokens(name) & _ID_TOKENS)


@dataclass
class Measure:
    """column + aggregation, or the ratio of two aggregated measures."""
    column: str | None = None
    agg: str = "sum"
    alias: str | None = None
    parse: bool = False
    numerator: "Measure | None" = None
    denominator: "Measure | None" = None

    @property
    def name(self) -> str:
        if self.alias:
            return self.alias
        if self.numerator is not None:
            return f"{self.numerator.name}_per_{self.denominator.name}"
        return f"{self.agg}_{self.column or 'rows'}"


@dataclass
class PivotSpec:
    rows: list[str]
    measures: list[Measure]
    cols: list[str] = field(default_factory=list)
    filters: list[dict] = field(default_factory=list)
    date_grains: dict[str, str] = field(default_factory=dict)
    subtotals: bool = False
    grand_total: bool = True
    drop_null_dims: bool = False
    top_n: int | None = None
    sort: list[dict] | None = None


@dataclass
class PivotResult:
    df: DataFrame
    warnings: list[str]


def _agg_expr(m: Measure, value: Column) -> Column:
    agg = "avg" if m.agg == "mean" else m.agg
    if agg == "count":
        return F.count(F.lit(1)) if m.column is None else F.count(value)
    if agg == "sum":
        return F.coalesce(F.sum(value), F.lit(0))
    if agg == "avg":
        return F.avg(value)
    if agg == "count_distinct":
        return F.count_distinct(value)
    if agg == "min":
        return F.min(value)
    if agg == "max":
        return F.max(value)
    if agg == "median":
        return F.median(value)
    if agg == "none":
        return F.when(F.count(F.lit(1)) == 1, F.first(value))
    raise ValueError(f"unknown aggregation {m.agg!r}")


def _measure_warnings(m: Measure) -> list[str]:
    out = []
    if m.numerator is not None:
        for part in (m.numerator, m.denominator):
            if part.column and is_rate_column(part.column):
                out.append(f"ratio of a per-row rate column {part.column!r}: a ratio of ratios")
        return out
    if m.column and m.agg in ("sum", "avg", "mean") and is_rate_column(m.column):
        out.append(f"per-row rate column {m.column!r} is {'summed' if m.agg == 'sum' else 'averaged'}; "
                   "use a ratio of sums instead")
    if m.column and m.agg == "sum" and is_id_column(m.column):
        out.append(f"id-like column {m.column!r} is summed")
    return out


def build_pivot(df: DataFrame, spec: PivotSpec) -> PivotResult:
    warnings: list[str] = []
    df, fw = apply_filters(df, spec.filters)
    warnings += fw

    dims = []
    for d in spec.rows + spec.cols:
        if d in df.columns:
            dims.append(d)
        else:
            warnings.append(f"dimension skipped: unknown column {d!r}")
    rows = [d for d in spec.rows if d in dims]

    for d, grain in spec.date_grains.items():
        if d in dims:
            as_date = F.coalesce(F.col(d).try_cast("date"), cast_date_text(F.col(d)).getField("day")) \
                if dict(df.dtypes)[d] == "string" else F.col(d).cast("date")
            df = df.withColumn(d, grain_label(as_date, grain))

    if spec.drop_null_dims and dims:
        df = df.dropna(subset=dims)

    measures = spec.measures or [Measure(None, "count", "rows")]
    exprs = []
    parsed_cols: dict[str, str] = {}

    def value_of(m: Measure) -> Column:
        if m.column is None:
            return F.lit(1)
        if m.column not in df.columns:
            raise KeyError(m.column)
        if m.parse:
            return F.col(parsed_cols[m.column])
        return F.col(m.column)

    for m in measures:
        for part in ([m.numerator, m.denominator] if m.numerator is not None else [m]):
            if part.parse and part.column and part.column not in parsed_cols:
                hidden = f"__parsed_{len(parsed_cols)}"
                df = add_parsed(df, part.column, hidden)
                parsed_cols[part.column] = hidden

    for m in measures:
        try:
            if m.numerator is not None:
                e = F.try_divide(_agg_expr(m.numerator, value_of(m.numerator)),
                                 _agg_expr(m.denominator, value_of(m.denominator)))
            else:
                e = _agg_expr(m, value_of(m))
        except KeyError as exc:
            warnings.append(f"measure skipped: unknown column {exc.args[0]!r}")
            continue
        warnings += _measure_warnings(m)
        exprs.append(e.alias(m.name))

    if not dims:
        out = df.agg(*exprs).withColumn("level", F.lit(0))
        return PivotResult(out, warnings)

    sets = [dims]
    if spec.subtotals:
        for i in range(len(rows) - 1, 0, -1):
            sets.append(rows[:i] + [c for c in dims if c not in rows])
    if spec.grand_total:
        sets.append([])
    level = reduce(lambda a, b: a + b, [F.grouping(r) for r in rows]) if rows else F.lit(0)
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *dims) \
        .agg(*exprs, level.cast("int").alias("level"))

    if spec.top_n:
        order = _sort_columns(spec, [m.name for m in measures])
        details = grouped.where("level = 0").orderBy(*order).limit(spec.top_n)
        grouped = details.unionByName(grouped.where("level > 0"))
    return PivotResult(grouped, warnings)


def _sort_columns(spec: PivotSpec, measure_names: list[str]) -> list[Column]:
    if spec.sort:
        out = []
        for s in spec.sort:
            c = F.coalesce(F.col(s["by"]), F.lit(0)) if s["by"] in measure_names else F.col(s["by"])
            out.append(c.asc_nulls_last() if s.get("dir", "desc") == "asc" else c.desc_nulls_last())
        return out + [F.col(d).asc_nulls_first() for d in spec.rows + spec.cols]
    first = measure_names[0]
    return [F.coalesce(F.col(first), F.lit(0)).desc()] + \
        [F.col(d).asc_nulls_first() for d in spec.rows + spec.cols]


def in_display_order(cells: DataFrame, rows: list[str], by: str, name: str = "position") -> DataFrame:
    """Number the cells of a pivot with subtotals as a reader wants to see them printed.

    Groups with the same parent stand by the measure `by`, biggest first, rounded to cents so that the
    order of summing doesn't matter; then by name, null last. Each subtotal follows its details, the grand
    total comes last. Every row takes the sums of its parent groups along as sort keys, so the rows are
    sorted and numbered in ranges and no task holds a whole group.
    """
    cells = materialise(cells)
    order = []
    for depth in range(1, len(rows) + 1):
        above = len(rows) - depth
        below, group = F.col("level") > above, F.struct(*rows[:depth])
        parents = cells.where(F.col("level") == above).select(group.alias("__of"), F.round(by, 2).alias(f"__by{depth}"))
        cells = cells.join(parents, (F.col("level") <= above) & group.eqNullSafe(F.col("__of")), "left").drop("__of")
        order += [below.asc(), F.col(f"__by{depth}").desc_nulls_last(), F.col(rows[depth - 1]).asc_nulls_last()]
    return rank_and_running_sum(cells, order, by).withColumnRenamed("rank", name).drop("running", *[f"__by{d}" for d in range(1, len(rows) + 1)])
