"""Running aggregates within groups of any size: a group may span many tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored


def running(rows: DataFrame, group: str, order: list[str], name: str, of: Column, start: Callable[[Column], Column],
            merge: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add `name`: the aggregate of `of` over the rows of a group up to and including each row.

    Rows are sorted by range over (group, order), so a large group fills several tasks. Each task runs its
    own part; only the totals of parts that go on in a later task are carried over, at most one
    for each task, which is the bound of what is broadcast. `start` aggregates values, `merge` aggregates
    such results, and `join` puts two of them together.
    """
    columns = rows.columns
    parts = rows.withColumn("__of", of).orderBy(group, *order).withColumn("__part", F.spark_partition_id())
    so_far = Window.partitionBy("__part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored(parts.withColumn(name, start(F.col("__of")).over(so_far)).drop("__of"))
    ends = local.groupBy(group, "__part").agg(F.max_by(name, F.struct(*order)).alias("__total"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("__carried", merge(F.col("__total")).over(before)).where("__carried is not null").select(group, "__part", "__carried")
    found = local.join(F.broadcast(carried), [group, "__part"], "left")
    return found.select(*columns, F.when(F.col("__carried").isNull(), F.col(name)).otherwise(join(F.col("__carried"), F.col(name))).alias(name))


def places(rows: DataFrame, group: str, order: list[str], name: str = "place") -> DataFrame:
    """Number the rows of each group from 1 in the given order, which must tell them apart."""
    return running(rows, group, order, name, F.lit(1), F.count, F.sum, lambda a, b: a + b)


MOST_HEAVY_KEYS = 1000
LIGHT_ROWS = 1000


def join_unique(many: DataFrame, one: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with a table that holds every key once, though a few keys may stand on most rows of `many`.

    Keys on more than a thousandth of the rows, of which there are fewer than a thousand, are
    joined where their rows lie; only the others are shuffled. Pass tables that are stored, as both are read more than once.
    """
    heavy = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > max(LIGHT_ROWS, many.count() / MOST_HEAVY_KEYS))
    heavy = stored(heavy.select(*keys, F.lit(True).alias("__heavy")))
    if heavy.isEmpty():
        return many.join(one, keys)
    told = many.join(F.broadcast(heavy), keys, "left")
    found = one.join(F.broadcast(heavy), keys).drop("__heavy")
    return told.where("__heavy").drop("__heavy").join(F.broadcast(found), keys).unionByName(
        told.where("__heavy is null").drop("__heavy").join(one, keys))
