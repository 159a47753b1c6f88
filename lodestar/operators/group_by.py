"""Group By recipe step: several aggregations in one pass, with clashing result names numbered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _aggregate(column: str, how: str, order: list[str]) -> Column:
    c = F.col(column)
    if how == "sum":
        return F.coalesce(F.sum(c), F.lit(0).cast("double"))
    if how == "first":
        return F.min_by(c, F.when(c.isNotNull(), F.struct(*order, column)))
    return {"count": F.count, "mean": F.avg, "min": F.min, "max": F.max, "nunique": F.count_distinct}[how](c)


def group_by_step(df: DataFrame, keys: list[str], aggregations: list[dict], order: list[str] | None = None) -> DataFrame:
    """One row per combination of `keys`, nulls included, with a column per aggregation in the given order.

    An aggregation is {column, how, name}; without a name it is called column_how. A name that
    is taken gets the suffix _2, _3 and so on. `first` takes the non-null value that comes first
    by the columns `order`, then the smallest.
    """
    taken, results = set(keys), []
    for a in aggregations:
        wished = name = a.get("name") or f"{a['column']}_{a['how']}"
        number = 2
        while name in taken:
            name, number = f"{wished}_{number}", number + 1
        taken.add(name)
        results.append(_aggregate(a["column"], a["how"], order or []).alias(name))
    return df.groupBy(*keys).agg(*results)
