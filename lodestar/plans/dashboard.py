"""An automatic dashboard: tiles chosen from what the columns of a table are, all under the same slicers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.filters import apply_filters
from lodestar.operators.semantics import field_roles
from lodestar.plans.pivot import Measure, PivotSpec, build_pivot

MOST_KPIS = 4
MOST_OPTIONS = 12
TILE_ROWS = 10


def choose_columns(df: DataFrame, name: str, overrides: dict[str, str] | None = None) -> dict[str, list[str]]:
    """Columns for the tiles by role: measures that can be summed, the date, and dimensions, those with fewer values first.

    `overrides` gives the role of single columns as a user set it: date, key, measure, dimension or hidden.
    """
    found = {r["column_name"]: r for r in field_roles(df, name).collect()}
    role = {c: (overrides or {}).get(c, r["role"]) for c, r in found.items()}
    sums = [c for c in found if role[c] == "measure" and (found[c]["default_aggregation"] == "sum" or c in (overrides or {}))]
    dimensions = sorted((c for c in found if role[c] == "dimension"), key=lambda c: found[c]["distinct_ratio"])
    names = [c for c in found if role[c] in ("dimension", "key") and c not in dimensions[:3]]
    return {"measures": sums[:MOST_KPIS], "dates": [c for c in found if role[c] == "date"][:1], "dimensions": dimensions[:3],
            "names": sorted(names, key=lambda c: ("name" not in c, found[c]["distinct_ratio"]))[:1]}


def build_dashboard(df: DataFrame, columns: dict[str, list[str]], slicers: list[dict] | None = None) -> DataFrame:
    """Tiles as rows: tile, dimension, label, measure, value, rank.

    Every tile is a pivot over the rows that pass all slicers, so a KPI equals the total of each other tile of
    its measure. Slicer tiles list the options of each dimension with their rows, counted before slicing, so
    that a choice can be changed.
    """
    sliced, skipped = apply_filters(df, slicers)
    if skipped:
        raise ValueError("; ".join(skipped))
    kinds = dict(df.dtypes)

    def tile(name: str, measure: str | None, dimension: str | None = None, rows: DataFrame = sliced, grain: str | None = None, most: int | None = None) -> DataFrame:
        asked = Measure(measure, "sum" if measure else "count", "value", parse=bool(measure) and kinds[measure] == "string")
        cells = build_pivot(rows, PivotSpec([dimension] if dimension else [], [asked], grand_total=False, top_n=most,
                                            date_grains={dimension: grain} if grain else {})).df
        label = F.col(dimension).cast("string") if dimension else F.lit(measure)
        order = [label.asc_nulls_last()] if grain else [F.desc("value"), label.asc_nulls_last()]
        return cells.select(F.lit(name).alias("tile"), F.lit(dimension).alias("dimension"), label.alias("label"), F.lit(measure or "rows").alias("measure"),
                            F.col("value").cast("double").alias("value"), F.row_number().over(Window.orderBy(*order)).alias("rank"))

    measures = columns["measures"]
    tiles = [tile(f"kpi_{m}", m) for m in measures]
    for m in measures[:1] or [None]:
        tiles += [tile("trend", m, d, grain="month") for d in columns["dates"]]
        tiles += [tile("breakdown", m, d, most=TILE_ROWS) for d in columns["dimensions"][:1]]
        tiles += [tile("top10", m, d, most=TILE_ROWS) for d in columns["names"]]
    tiles += [tile(f"slicer_{d}", None, d, rows=df, most=MOST_OPTIONS) for d in columns["dimensions"]]
    return reduce(DataFrame.unionByName, tiles)
