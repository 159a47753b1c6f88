"""Features for a prediction from other tables, joined in along known and scored relationships.

Links that a user confirmed come first, then by confidence; a pair that a user rejected is never used.
A table that is unique on its key adds its attributes; a table with many rows for a key is summed up to
the key first. So no row of the target table is ever repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws
from lodestar.operators.joins import broadcast_if_small
from lodestar.operators.semantics import ID_TOKENS, tokens
from lodestar.plans.model_query import is_unique

NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double")
MOST_CATEGORIES = 20


@dataclass
class Link:
    """A column of the target table and the column of another table that it refers to."""
    column: str
    table: str
    other_column: str
    confidence: float
    status: str


def links_from(target: str, known: DataFrame | None, scored: DataFrame | None = None, bands: tuple[str, ...] = ("high",)) -> list[Link]:
    """Usable links of a table, the best first, one for each other table.

    `known` holds what users were shown: left_table, left_column, right_table, right_column, status, confidence.
    `scored` holds fresh proposals with score and band; those of the given bands count, unless users rejected them.
    """
    found, rejected = [], set()

    def add(rows: list, status: str | None, confidence: str) -> None:
        for r in rows:
            sides = [(r["left_table"], r["left_column"]), (r["right_table"], r["right_column"])]
            for own, other in (sides, sides[::-1]):
                if own[0] == target and other[0] != target:
                    if (status or r["status"]) == "rejected":
                        rejected.add((own[1], *other))
                    found.append(Link(own[1], *other, r[confidence], status or r["status"]))

    touches = (F.col("left_table") == target) | (F.col("right_table") == target)
    if known is not None:
        add(known.where(touches).collect(), None, "confidence")
    if scored is not None:
        add(scored.where(touches & F.col("band").isin(*bands)).collect(), "scored", "score")
    best: dict[str, Link] = {}
    for link in sorted(found, key=lambda x: (x.status != "confirmed", -x.confidence, x.column, x.table, x.other_column)):
        if (link.column, link.table, link.other_column) not in rejected:
            best.setdefault(link.table, link)
    return list(best.values())


def _key(column: Column, kind: str) -> Column:
    return F.upper(strip_ws(column)) if kind == "string" else column.cast("string")


def _attributes(df: DataFrame, key: str) -> dict[str, Column]:
    """Numbers, flags and dates (as days) of a table, and its texts with few values; no identifiers."""
    texts = [c for c, kind in df.dtypes if kind == "string" and c != key and not tokens(c) & ID_TOKENS]
    few = df.agg(*[F.approx_count_distinct(c).alias(c) for c in texts]).first().asDict() if texts else {}
    kept = {}
    for c, kind in df.dtypes:
        if c == key or tokens(c) & ID_TOKENS:
            continue
        if kind in NUMBERS or kind == "boolean":
            kept[c] = F.col(c).cast("double")
        elif kind in ("date", "timestamp"):
            kept[c] = F.unix_date(F.col(c).cast("date")).cast("double")
        elif few.get(c, MOST_CATEGORIES + 1) <= MOST_CATEGORIES:
            kept[c] = F.col(c)
    return kept


def join_features(target: DataFrame, frames: dict[str, DataFrame], links: list[Link]) -> tuple[DataFrame, list[str], list[str]]:
    """The target table with features named `table.column`, their names, and the join plan."""
    names, plan = [], []
    for link in links:
        side = frames[link.table]
        key = _key(F.col(link.other_column), dict(side.dtypes)[link.other_column]).alias("__key")
        if is_unique(side, key):
            features = side.select(key, *[c.alias(f"{link.table}.{name}") for name, c in _attributes(side, link.other_column).items()])
            plan.append(f"{link.column} -> {link.table}.{link.other_column} ({link.status}, {link.confidence:.2f})")
        else:
            means = [F.avg(c).alias(f"{link.table}.mean_{c}") for c, kind in side.dtypes if kind in NUMBERS and not tokens(c) & ID_TOKENS]
            features = side.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(f"{link.table}.rows"), *means)
            plan.append(f"{link.column} -> {link.table}.{link.other_column}, summed up ({link.status}, {link.confidence:.2f})")
        new = features.columns[1:]
        own = _key(F.col(link.column), dict(target.dtypes)[link.column])
        target = target.withColumn("__own", own).join(broadcast_if_small(features.where("__key is not null")), F.col("__own") == F.col("__key"), "left").drop("__own", "__key")
        names += new
    return target, names, plan


def as_numbers(df: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Numeric columns for a model: texts become one 0/1 column for each value, missing numbers the column's mean."""
    kinds = dict(df.dtypes)
    numbers = [c for c in features if kinds[c] != "string"]
    means = df.agg(*[F.avg(f"`{c}`").alias(c) for c in numbers]).first().asDict() if numbers else {}
    columns = {f"f{i}": F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(means[c] or 0.0)) for i, c in enumerate(numbers)}
    for c in (c for c in features if kinds[c] == "string"):
        values = [r[0] for r in df.where(F.col(f"`{c}`").isNotNull()).groupBy(f"`{c}`").count().orderBy(F.desc("count"), f"`{c}`").limit(MOST_CATEGORIES).collect()]
        columns |= {f"f{len(columns) + i}": F.coalesce((F.col(f"`{c}`") == v).cast("double"), F.lit(0.0)) for i, v in enumerate(values)}
    return df.withColumns(columns), list(columns)
