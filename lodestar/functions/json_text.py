"""Typed values out of JSON texts that may be broken: a broken text gives a status, never an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's reader accepts more than JSON unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_BLANKS = " \t\n\r"

MISSING, OK, BROKEN = "missing", "ok", "broken"


def add_json_object(df: DataFrame, column: str, name: str, status_name: str) -> DataFrame:
    """Add the text of the one JSON object that a text consists of, null for anything else, and a status.

    The status is missing for null or white space, ok for one object and nothing else, broken for the rest.
    A reader stops after the first value, so the text is read as the first item of a list whose second item
    is the text's own hash: whatever follows the object moves or breaks that second item. The list is a
    column of its own for a while, so that every text is read once.
    """
    text, seal = F.col(column), F.sha2(F.col(column), 256)
    empty = ~F.coalesce(text.rlike(r"(?U)[^\s\x1c-\x1f]"), F.lit(False))
    items = F.from_json(F.concat(F.lit('{"items": ['), text, F.lit(', "'), seal, F.lit('"]}')), "items array<string>", STRICT)["items"]
    whole = (F.size("__items") == 2) & (F.get("__items", 1) == seal) & F.btrim(text, F.lit(JSON_BLANKS)).startswith("{")
    df = df.withColumn("__items", items).withColumn(name, F.when(whole, F.get("__items", 0))).drop("__items")
    return df.withColumn(status_name, F.when(empty, MISSING).when(F.col(name).isNotNull(), OK).otherwise(BROKEN))


def whole_number(text: Column, key: str) -> Column:
    """The number under a top-level key as a long: 26 and 26.0 give 26; fractions, texts and other kinds give null."""
    # As a decimal, texts such as "26" are read too; as a double, they aren't.
    read = F.from_json(text, f"`{key}` decimal(38,18)", STRICT)[key]
    return F.when(F.from_json(text, f"`{key}` double", STRICT)[key].isNotNull() & (read % 1 == 0), read.try_cast("bigint"))
