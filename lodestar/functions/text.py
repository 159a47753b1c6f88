"""Text Column helpers: white space, title case, join keys, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Drop leading and trailing Unicode white space (tab, newline, no-break space...)."""
    return strip_ws(col_(c))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Other characters are kept as they are: "O'NEIL abc-def x2y" -> "O'Neil Abc-Def X2Y".
    Spark's initcap only splits on white space, so the text is cut into
    letter runs and non-letter runs first.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"), 1)
    return F.array_join(F.transform(runs, lambda x: F.concat(F.upper(F.substring(x, 1, 1)),
                                                             F.lower(F.substring(x, 2, 1 << 30)))), "")


def normalised_key(c: Column | str) -> Column:
    """Join key as text: trimmed, '400000.0' -> '400000'; empty, 'nan' and 'None' mean no key."""
    t = strip_ws(col_(c).cast("string"))
    t = F.regexp_replace(t, r"^([0-9]+)\.0$", "$1")
    return F.when(~(t.isin("", "nan", "None")), t)


def account_code(c: Column | str) -> Column:
    """Ledger account as stored in the typed table: trimmed, trailing '.0' removed, empty -> null."""
    t = F.regexp_replace(strip_ws(col_(c).cast("string")), r"^([0-9]+)\.0$", "$1")
    return F.when(t != "", t)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def product_key(c: Column | str) -> Column:
    """Product code compared across tables: trimmed and upper-cased."""
    return F.upper(strip_ws(col_(c)))


def word_tokens(c: Column | str, min_len: int = 3) -> Column:
    """Distinct lower-cased runs of Unicode letters or digits with at least `min_len` characters."""
    toks = F.regexp_extract_all(F.lower(col_(c)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.array_distinct(F.filter(toks, lambda x: F.length(x) >= min_len))
