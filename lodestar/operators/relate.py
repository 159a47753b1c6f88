"""Relationship proposals between tables from column names, types and value overlap.

Scores per column pair: name similarity (equal, equal without punctuation,
suffix, else 1 - edit distance / longer length), type compatibility by type
family, and value overlap max(Jaccard, 0.7 x containment) over the full
distinct value sets. The value overlap of all column pairs comes from one
grouping of a (table, column, value) table by value: each value is marked with
the columns that hold it, and values with the same marks are counted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws

NAME_WEIGHT, TYPE_WEIGHT, OVERLAP_WEIGHT = 0.3, 0.2, 0.5
MIN_SCORE = 0.45
PER_TABLE_PAIR = 3


def type_family(dtype: str) -> str:
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal"):
        return "number"
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return "date"
    if dtype == "boolean":
        return "boolean"
    if dtype == "string":
        return "text"
    return "other"


def value_text(c: str, dtype: str):
    """Comparable text of a value: trimmed; whole numbers without a trailing '.0'."""
    fam = type_family(dtype)
    if fam == "number":
        x = F.col(c).cast("double")
        if dtype in ("float", "double") or dtype.startswith("decimal"):
            whole = F.when(x == F.floor(x), x.try_cast("decimal(38,0)").cast("string"))
            return F.coalesce(whole, x.cast("string"))
        return F.col(c).cast("string")
    if fam == "other":
        return F.lit(None).cast("string")
    return F.regexp_replace(strip_ws(F.col(c).cast("string")), r"^(-?[0-9]+)\.0$", "$1")


def name_score(a, b):
    la, lb = F.lower(a), F.lower(b)
    sa, sb = F.regexp_replace(la, "[^a-z0-9]", ""), F.regexp_replace(lb, "[^a-z0-9]", "")
    shorter = F.least(F.length(la), F.length(lb))
    longer = F.greatest(F.length(la), F.length(lb))
    suffix = la.endswith(lb) | lb.endswith(la)
    return (F.when((la == lb) | (sa == sb), F.lit(1.0))
            .when(suffix, 0.5 + 0.4 * shorter / longer)
            .otherwise(1 - F.levenshtein(la, lb) / longer))


def type_score(fa, fb):
    pair = F.array_sort(F.array(fa, fb))
    return (F.when(fa == fb, F.lit(1.0))
            .when(pair == F.array(F.lit("number"), F.lit("text")), F.lit(0.45))
            .when(pair == F.array(F.lit("date"), F.lit("text")), F.lit(0.35))
            .otherwise(F.lit(0.0)))


def column_values(name: str, df: DataFrame) -> DataFrame:
    """The comparable values of every column of a stored table, as often as they occur: tbl, col, v.

    Each column is read by tasks of its own, so a task that tells values apart holds those of one column.
    """
    columns = [df.select(F.lit(name).alias("tbl"), F.lit(c).alias("col"), value_text(c, d).alias("v")) for c, d in df.dtypes]
    return reduce(DataFrame.unionByName, columns).where("v is not null")


def shared_values(values: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """How many different values each two columns share, and how many each has itself: l, r, shared, ln, rn.

    `columns` lists (table, column); l and r are places in that list. Pairs that share nothing are left out.
    Each value is marked with the columns that hold it, one bit for each column. The many values with equal
    marks are then counted together, so values are never joined with each other.
    """
    places: dict[str, list[Column]] = {}
    for i, (t, c) in enumerate(columns):
        places.setdefault(t, []).extend([F.lit(c), F.lit(i)])
    of_tables = F.create_map(*[x for t, of_columns in places.items() for x in (F.lit(t), F.create_map(*of_columns))])
    place = F.element_at(F.element_at(of_tables, F.col("tbl")), F.col("col"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
    marks = [f"marks_{k}" for k in range((len(columns) + 63) // 64)]
    marked = values.select("v", *[F.when(F.floor(place / 64) == k, bit).alias(m) for k, m in enumerate(marks)])
    by_value = marked.groupBy("v").agg(*[F.coalesce(F.bit_or(m), F.lit(0)).alias(m) for m in marks])
    alike = by_value.groupBy(*marks).agg(F.count(F.lit(1)).alias("n"))

    holders = F.array_compact(F.array(*[F.when(F.getbit(marks[i // 64], F.lit(i % 64)) == 1, F.lit(i)) for i in range(len(columns))]))
    held = alike.select("n", holders.alias("holders")).select("n", "holders", F.explode("holders").alias("l"))
    shared = held.select("n", "l", F.explode("holders").alias("r")).groupBy("l", "r").agg(F.sum("n").alias("shared"))
    own = F.max(F.when(F.col("l") == F.col("r"), F.col("shared")))  # a column shares all its values with itself
    return shared.select("*", own.over(Window.partitionBy("l")).alias("ln"), own.over(Window.partitionBy("r")).alias("rn"))


def propose_relationships(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """Scored join proposals between columns of different tables (listed order decides left/right)."""
    values = reduce(DataFrame.unionByName, [column_values(t, df) for t, df in frames])
    return score_columns([(t, df.dtypes) for t, df in frames], values)


def score_columns(tables: list[tuple[str, list[tuple[str, str]]]], values: DataFrame, left: str | None = None) -> DataFrame:
    """Join proposals from the names, types and values (tbl, col, v) of the columns of several tables.

    `tables` lists names with their columns and types. With `left` only the pairs of that table, the
    first one listed, are scored; the values of the others may come from an index.
    """
    spark = values.sparkSession
    meta = [(t, i, c, type_family(d)) for i, (t, columns) in enumerate(tables) for c, d in columns]
    cols = spark.createDataFrame([(place, *m) for place, m in enumerate(meta)], "place int, tbl string, tpos int, col string, fam string")
    l = cols.select(*[F.col(c).alias(f"l_{c}") for c in cols.columns])
    r = cols.select(*[F.col(c).alias(f"r_{c}") for c in cols.columns])
    if left is not None:
        l = l.where(F.col("l_tbl") == left)
    # Column metadata is tiny (columns x columns of a few tables).
    pairs = l.join(r, F.col("l_tpos") < F.col("r_tpos")).select(
        F.col("l_place").alias("l"), F.col("r_place").alias("r"),
        F.col("l_tbl").alias("left_table"), F.col("l_col").alias("left_column"),
        F.col("r_tbl").alias("right_table"), F.col("r_col").alias("right_column"),
        name_score(F.col("l_col"), F.col("r_col")).alias("name_score"),
        type_score(F.col("l_fam"), F.col("r_fam")).alias("type_score"))
    pairs = pairs.where((F.col("name_score") >= 0.25) | (F.col("type_score") >= 0.45))

    scored = pairs.join(shared_values(values, [(t, c) for t, _, c, _ in meta]), ["l", "r"], "left")
    shared, ln, rn = (F.coalesce(F.col(c), F.lit(0)) for c in ("shared", "ln", "rn"))
    union = ln + rn - shared
    jacc = F.when(union > 0, shared / union).otherwise(F.lit(0.0))
    contain = F.when(F.least(ln, rn) > 0, shared / F.least(ln, rn)).otherwise(F.lit(0.0))
    scored = scored.withColumn("overlap", F.greatest(jacc, 0.7 * contain))
    scored = scored.withColumn("score", NAME_WEIGHT * F.col("name_score") + TYPE_WEIGHT * F.col("type_score")
                               + OVERLAP_WEIGHT * F.col("overlap"))
    kept = scored.where(F.col("score") >= MIN_SCORE)
    w = Window.partitionBy("left_table", "right_table").orderBy(
        F.col("score").desc(), F.col("left_column"), F.col("right_column"))
    top = kept.select("*", F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= PER_TABLE_PAIR)
    band = (F.when((F.col("score") >= 0.85) & (F.col("overlap") >= 0.6) & (F.col("type_score") >= 0.9), "high")
            .when(F.col("score") >= 0.65, "medium").otherwise("low"))
    return top.select("left_table", "left_column", "right_table", "right_column", "name_score", "type_score",
                      "overlap", "score", band.alias("band"))
