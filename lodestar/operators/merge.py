"""Join two datasets into a new one, with clear names for columns found in both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import broadcast_if_small, validate_join


def suffixed_names(left: list[str], right: list[str], suffixes: tuple[str, str] = ("_left", "_right")) -> tuple[dict[str, str], dict[str, str]]:
    """New column names of both tables: a name found in both gets a suffix, and a number if that name is taken too."""
    taken = {c for c in left + right if (c in left) != (c in right)}

    def rename(columns: list[str], suffix: str) -> dict[str, str]:
        names = {}
        for c in columns:
            name, number = c, 1
            if c in left and c in right:
                name = c + suffix
                while name in taken:
                    number += 1
                    name = f"{c}{suffix}_{number}"
                taken.add(name)
            names[c] = name
        return names

    return rename(left, suffixes[0]), rename(right, suffixes[1])


def join_tables(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left",
                suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """All columns of both tables, joined where the keys are equal; null keys never match."""
    left_names, right_names = suffixed_names(left.columns, right.columns, suffixes)
    a = left.select(*[F.col(c).alias(n) for c, n in left_names.items()])
    b = right.select(*[F.col(c).alias(n) for c, n in right_names.items()])
    if how in ("inner", "left"):
        b = broadcast_if_small(b)
    return a.join(b, F.col(left_names[left_key]) == F.col(right_names[right_key]), how)


def null_counts(df: DataFrame) -> dict[str, Column]:
    """An aggregate for each column: how many rows have no value in it."""
    return {f"nulls in {c}": F.count_if(F.col(c).isNull()) for c in df.columns}


def join_summary(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> dict:
    """Row counts, cardinality and clashing column names of a join, from the two key columns alone."""
    checks = validate_join(left, right, F.col(left_key), F.col(right_key)).first()
    return {"left_rows": left.count(), "right_rows": right.count(), "cardinality": checks["cardinality"],
            "matched_keys": checks["matched_keys"], "clashing_columns": [c for c in left.columns if c in right.columns]}
