"""Cross-table questions over a small semantic model: join path, fan-trap guard, refusal, echo.

A question names a base table, measures, group-by columns and filters on
several tables. Before any job runs the planner
  * chooses a join path from the base table to every other table named,
    over confirmed relationships first and inferred ones second (a
    breadth-first search over table metadata on the driver: a handful of
    tables, never data),
  * refuses when a table cannot be reached,
  * and guards against fan traps: a side that is not unique on its join key
    is refused, whatever it is used for, because it would repeat rows
    (`detail_query` answers questions with measures from such tables).
The data work is one plan of left joins, filters and one aggregate;
Catalyst pushes the filters below the joins.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parse import add_parsed
from lodestar.operators.joins import broadcast_if_small


class QueryRefused(Exception):
    """The question cannot be answered safely (unconnected tables, many-to-many attributes)."""


@dataclass
class Edge:
    left_table: str
    left_column: str
    right_table: str
    right_column: str
    status: str = "confirmed"
    key: Callable[[Column], Column] | None = None


@dataclass
class Metric:
    table: str
    column: str | None
    agg: str
    alias: str
    parse: bool = False


@dataclass
class Condition:
    """A filter on the joined columns `table.column`, and its text for the echo."""
    table: str
    text: str
    holds: Column


@dataclass
class Question:
    base: str
    metrics: list[Metric]
    group_by: list[tuple[str, str]] = field(default_factory=list)
    filters: list[Condition] = field(default_factory=list)


@dataclass
class Answer:
    df: DataFrame
    echo: dict


def infer_edges_by_name(frames: dict[str, DataFrame]) -> list[Edge]:
    """Inferred relationships: columns with the same name in two tables."""
    names = list(frames)
    out = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            for c in frames[a].columns:
                if c in frames[b].columns:
                    out.append(Edge(a, c, b, c, status="inferred"))
    return out


def find_path(base: str, targets: list[str], edges: list[Edge]) -> list[Edge]:
    """Edges joining base to every target; confirmed edges first, inferred ones when needed."""
    def bfs(usable: list[Edge]) -> dict[str, tuple[str, Edge]]:
        adj: dict[str, list[tuple[str, Edge]]] = {}
        for e in usable:
            adj.setdefault(e.left_table, []).append((e.right_table, e))
            adj.setdefault(e.right_table, []).append((e.left_table, e))
        parent: dict[str, tuple[str, Edge]] = {}
        seen, queue = {base}, deque([base])
        while queue:
            t = queue.popleft()
            for nxt, e in sorted(adj.get(t, []), key=lambda x: x[0]):
                if nxt not in seen:
                    seen.add(nxt)
                    parent[nxt] = (t, e)
                    queue.append(nxt)
        return parent

    confirmed = [e for e in edges if e.status == "confirmed"]
    usable = [e for e in edges if e.status != "rejected"]
    parent = bfs(confirmed)
    if any(t not in parent for t in targets if t != base):
        parent = bfs(usable)
    missing = [t for t in targets if t != base and t not in parent]
    if missing:
        raise QueryRefused(f"tables not connected to {base}: {', '.join(missing)}")
    order: list[Edge] = []
    for t in targets:
        chain = []
        while t != base:
            p, e = parent[t]
            chain.append(e)
            t = p
        for e in reversed(chain):
            if e not in order:
                order.append(e)
    return order


def _qualified(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{table}.{c}") for c in df.columns])


def _agg(m: Metric, col: Column) -> Column:
    if m.agg == "sum":
        return F.coalesce(F.sum(col), F.lit(0.0))
    if m.agg == "count":
        return F.count(F.lit(1)) if m.column is None else F.count(col)
    if m.agg == "nunique":
        return F.count_distinct(col)
    if m.agg == "mean":
        return F.avg(col)
    if m.agg == "min":
        return F.min(col)
    if m.agg == "max":
        return F.max(col)
    if m.agg == "median":
        return F.median(col)
    raise ValueError(f"unknown metric aggregation {m.agg!r}")


def is_unique(df: DataFrame, key: Column) -> bool:
    """True when no key value but null stands in two rows."""
    return df.select(key.alias("k")).where("k is not null").groupBy("k").count().where("count > 1").isEmpty()


def answer(frames: dict[str, DataFrame], q: Question, edges: list[Edge]) -> Answer:
    others = {t for t, _ in q.group_by} | {m.table for m in q.metrics} | {c.table for c in q.filters}
    tables = [q.base] + sorted(others - {q.base})
    path = find_path(q.base, tables, edges)
    joined_tables = {q.base}
    work = _qualified(frames[q.base], q.base)
    echo_joins = []
    for e in path:
        new_t = e.right_table if e.left_table in joined_tables else e.left_table
        old_t = e.left_table if new_t == e.right_table else e.right_table
        new_c = e.right_column if new_t == e.right_table else e.left_column
        old_c = e.left_column if new_t == e.right_table else e.right_column
        key = e.key or (lambda c: c)
        side = frames[new_t]
        if not is_unique(side, key(F.col(new_c))):
            raise QueryRefused(f"{new_t}.{new_c} is not unique: joining it would repeat {old_t} rows")
        right = _qualified(side, new_t).withColumn("__k", key(F.col(f"`{new_t}.{new_c}`")))
        work = work.withColumn("__lk", key(F.col(f"`{old_t}.{old_c}`")))
        work = work.join(broadcast_if_small(right), work["__lk"] == right["__k"], "left").drop("__lk", "__k")
        joined_tables.add(new_t)
        echo_joins.append(f"LEFT JOIN {new_t} ON {old_t}.{old_c} = {new_t}.{new_c}")

    for condition in q.filters:
        work = work.where(condition.holds)
    values = {}
    for i, m in enumerate(q.metrics):
        if m.column is None:
            values[m.alias] = F.lit(1)
        elif m.parse:
            work = add_parsed(work, f"`{m.table}.{m.column}`", f"__m{i}")
            values[m.alias] = F.col(f"__m{i}")
        else:
            values[m.alias] = F.col(f"`{m.table}.{m.column}`")
    keys = [F.col(f"`{t}.{c}`").alias(c) for t, c in q.group_by]
    out = work.groupBy(*keys).agg(*[_agg(m, values[m.alias]).alias(m.alias) for m in q.metrics])
    echo = {
        "tables": tables,
        "joins": echo_joins,
        "filters": [c.text for c in q.filters],
        "measures": [f"{m.agg}({m.table}.{m.column or '*'}) AS {m.alias}" for m in q.metrics],
        "sql": "SELECT " + ", ".join([f"{t}.{c}" for t, c in q.group_by]
                                     + [f"{m.agg}({m.table}.{m.column or '*'})" for m in q.metrics])
               + " ".join([f" FROM {q.base}", *echo_joins])
               + (" WHERE " + " AND ".join(c.text for c in q.filters) if q.filters else "")
               + (" GROUP BY " + ", ".join(f"{t}.{c}" for t, c in q.group_by) if q.group_by else ""),
    }
    return Answer(out, echo)
