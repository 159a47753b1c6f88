"""Questions over several detail tables at once, none repeating the rows of another.

Joining two detail tables to the same parent multiplies their rows: a product with three movements
and two orders would count each movement twice. Here every table is filtered and summed up by its
own key first, then carried to the groups of the parent table by itself; only the finished groups
meet. A measure therefore equals what its own table and the parent alone would give, and adding a
table to the question changes no other column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.filters import apply_filters
from lodestar.operators.joins import broadcast_if_small
from lodestar.plans.model_query import Answer, Edge, QueryRefused, find_path, is_unique

FIRST = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
AGAIN = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
EMPTY = {"sum": 0.0, "count": 0}


@dataclass
class Total:
    """A measure that can be summed up in steps: sum, count, min or max of a column (count of rows without one)."""
    name: str
    how: str
    column: str | None = None


@dataclass
class Detail:
    """One table's part of a question: its measures over the rows that pass its filters."""
    table: str
    totals: list[Total]
    filters: list[dict] = field(default_factory=list)


def _again(totals: list[Total]) -> list[Column]:
    return [AGAIN[t.how](t.name).alias(t.name) for t in totals]


def _ends(edge: Edge, near: str) -> tuple[str, str, str]:
    """Key of the near table, the table on the other side, and its key."""
    if edge.left_table == near:
        return edge.left_column, edge.right_table, edge.right_column
    return edge.right_column, edge.left_table, edge.left_column


def answer_by_detail(frames: dict[str, DataFrame], parent: str, group_by: list[str], details: list[Detail], edges: list[Edge]) -> Answer:
    """One row for each group of the parent table, with the measures of all details.

    Refused when a table isn't connected to the parent, or when a table on the way repeats the key
    that details refer to. Details without a parent row are left out. Sums and counts of nothing are 0.
    """
    groups = frames[parent].select(*group_by).distinct()
    parts, joins, filters = [groups], [], []
    for detail in details:
        if unknown := {t.how for t in detail.totals} - set(FIRST):
            raise ValueError(f"measures that can't be summed up in steps: {sorted(unknown)}")
        rows, skipped = apply_filters(frames[detail.table], detail.filters)
        if skipped:
            raise ValueError("; ".join(skipped))
        filters += [{"table": detail.table, **f} for f in detail.filters]
        first = [FIRST[t.how](F.lit(1) if t.column is None else F.col(t.column)).alias(t.name) for t in detail.totals]
        if detail.table == parent:
            parts.append(rows.groupBy(*group_by).agg(*first))
            continue
        steps, near = [], parent
        for edge in find_path(parent, [detail.table], edges):
            near_key, far, far_key = _ends(edge, near)
            steps.append((near, near_key, far, far_key))
            near = far
        rows = rows.groupBy(F.col(steps[-1][3]).alias("__key")).agg(*first)
        for place in reversed(range(len(steps))):
            near, near_key, far, far_key = steps[place]
            if not is_unique(frames[near], F.col(near_key)):
                raise QueryRefused(f"{near}.{near_key} is not unique: rows of {detail.table} would count more than once")
            onward = group_by if near == parent else [steps[place - 1][3]]
            side = frames[near].select(F.col(near_key).alias("__key"), *[F.col(c).alias(f"__{c}") for c in onward])
            rows = rows.join(broadcast_if_small(side), "__key")
            names = onward if near == parent else ["__key"]
            rows = rows.groupBy(*[F.col(f"__{c}").alias(n) for c, n in zip(onward, names)]).agg(*_again(detail.totals))
            joins.append(f"{far}.{far_key} = {near}.{near_key}")
        parts.append(rows)
    totals = [t for d in details for t in d.totals]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*group_by).agg(*_again(totals))
    measures = [F.coalesce(t.name, F.lit(EMPTY[t.how])).alias(t.name) if t.how in EMPTY else F.col(t.name) for t in totals]
    echo = {"tables": list(dict.fromkeys([parent] + [d.table for d in details])), "joins": joins, "filters": filters,
            "measures": [f"{t.how}({d.table}.{t.column or '*'}) AS {t.name}" for d in details for t in d.totals]}
    return Answer(found.select(*group_by, *measures), echo)
