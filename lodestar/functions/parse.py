"""Canonical mixed-locale amount parser as a Spark Column expression.

Every aggregate over text amounts goes through `add_parsed`, so a KPI, a
pivot cell and a chart agree on the same number. The parser is a short chain of
JVM-side projections (regexes, `translate`, `try_cast`), never a Python UDF, so
it stays inside whole-stage code generation and scales with the scan.

Rules (auto mode):
  * null input -> (null, null_token)
  * upper-case ISO currency codes standing alone are removed, then outer white
    space and all blanks and no-break spaces
  * empty text or a null marker -> null_token; an error marker -> unparseable
  * outer parentheses or a leading '-' negate, a leading '+' is dropped,
    a trailing '%' divides by 100
  * currency symbols are removed, then the marker lists are checked again
  * any character other than digits , . - + e E -> unparseable
  * both separators: the rightmost is the decimal mark
  * only commas: one comma before 1-2 digits is decimal, else thousands
  * only dots: one dot before exactly three digits with a digit head other
    than '0' is thousands; several dots all followed by 3-character groups
    are thousands; otherwise the last dot is decimal
  * no number -> unparseable; an infinite number -> null_token

Explicit modes replace only the separator rule:
  decimal_point / thousands_comma: drop commas, dot is decimal
  decimal_comma / thousands_dot:   drop dots, comma is decimal
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_NULL = "null_token"
STATUS_BAD = "unparseable"

# Text that stands for a missing value (compared lower-cased, after cleaning).
NULL_TOKENS = ["", "nan", "na", "n/a", "null", "none", "-", "--", "?", "missing", "unknown"]

# Spreadsheet and system error markers (compared lower-cased): a broken cell.
ERROR_TOKENS = ["error", "err", "#n/a", "#error", "#null!", "#div/0!", "#value!",
                "#ref!", "#name?", "#num!"]

# Currency symbols, then upper-case ISO currency codes, in the order that
# breaks ties when picking a column's dominant marker.
CURRENCY_SYMBOLS = ["$", "€", "£", "¥", "₪", "₺", "₩", "₽", "﷼"]
CURRENCY_CODES = ["USD", "EUR", "GBP", "SAR", "AED", "JPY", "CNY", "KWD", "QAR",
                  "BHD", "OMR", "JOD", "EGP", "ILS", "TRY"]

PARSE_MODES = ["auto", "decimal_point", "decimal_comma", "thousands_comma", "thousands_dot"]

# Every character Python's str.strip treats as white space (Unicode white
# space plus the ASCII separator controls 0x1c-0x1f).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
WS_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_CODE_WORD = r"(?<![A-Za-z0-9])(" + "|".join(CURRENCY_CODES) + r")(?![A-Za-z0-9])"
MARKER_PATTERN = "([" + "".join("\\" + s if s == "$" else s for s in CURRENCY_SYMBOLS) + "]|" \
    + r"(?<![A-Za-z0-9])(?:" + "|".join(CURRENCY_CODES) + r")(?![A-Za-z0-9]))"
_BAD_CHAR = r"[^0-9,.\-+eE]"
# A cleaned text holding any character outside this set can be neither a
# number nor a marker: no step of the parser removes such a character.
_NEVER_NUMERIC = ("[^0-9A-Za-z,.+\\-%()#/!?" + "".join(CURRENCY_SYMBOLS).replace("$", "\\$")
                  + WHITESPACE.replace("\n", "\\n").replace("\t", "\\t") + "]")
# Eight or more ASCII letters and nothing else: no marker, no currency code can be removed.
_LONG_WORD = r"^[A-Za-z]{8,}$"
# A lowercase letter other than e survives every step and is no digit; with
# more than 11 characters left besides currency symbols and upper-case letters
# (the most any step can remove: symbols, two parentheses, a sign and a
# percent sign), the rest is longer than any marker (7 characters).
_BAD_LOWER = "[a-df-z]"
# Plain integers and numbers with one dot before one or two digits read as
# themselves under every rule; up to 15 digits they are finite doubles.
_SIMPLE_NUMBER = r"^[+-]?[0-9]{1,15}(\.[0-9]{1,2})?$"
# Under explicit separator modes only plain integers read as themselves.
_SIMPLE_INTEGER = r"^[+-]?[0-9]{1,15}$"
_REMOVABLE = "".join(CURRENCY_SYMBOLS) + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_MARKER_AND_SIGNS = 11
# What a decimal float literal may look like once separators are settled.
_FLOAT_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain decimal literal used by the naive cast in reconciliations.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space; null stays null (scans from both ends only)."""
    return F.btrim(c, F.lit(WHITESPACE))


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.translate(s, ch, ""))


def _normalise_auto(s: Column) -> Column:
    has_comma = F.instr(s, ",") > 0
    has_dot = F.instr(s, ".") > 0
    # Position counted from the end: the smaller one is the rightmost separator.
    dot_from_end = F.instr(F.reverse(s), ".")
    comma_from_end = F.instr(F.reverse(s), ",")
    drop_commas = F.translate(s, ",", "")
    comma_decimal = F.translate(F.translate(s, ".", ""), ",", ".")

    comma_tail = F.substring_index(s, ",", -1)
    single_decimal_comma = (_count(s, ",") == 1) & comma_tail.rlike(r"^[0-9]{1,2}$")

    n_dots = _count(s, ".")
    dot_tail = F.substring_index(s, ".", -1)
    dot_head = F.substring_index(s, ".", 1)
    single_thousands_dot = (dot_tail.rlike(r"^[0-9]{3}$") & dot_head.rlike(r"^[0-9]+$")
                            & (dot_head != "0"))
    grouped_dots = s.rlike(r"^[0-9]+(\.[^.]{3})+$")
    last_dot_decimal = F.regexp_replace(s, r"\.(?=.*\.)", "")

    return (
        F.when(has_comma & has_dot,
               F.when(dot_from_end < comma_from_end, drop_commas).otherwise(comma_decimal))
        .when(has_comma,
              F.when(single_decimal_comma, F.translate(s, ",", ".")).otherwise(drop_commas))
        .when(has_dot & (n_dots == 1),
              F.when(single_thousands_dot, F.translate(s, ".", "")).otherwise(s))
        .when(has_dot,
              F.when(grouped_dots, F.translate(s, ".", "")).otherwise(last_dot_decimal))
        .otherwise(s)
    )


def _normalise(s: Column, mode: "str | Column") -> Column:
    if isinstance(mode, Column):
        # Mode chosen per row (e.g. one row per candidate locale).
        return (F.when(mode.isin("decimal_point", "thousands_comma"), F.translate(s, ",", ""))
                .when(mode.isin("decimal_comma", "thousands_dot"),
                      F.translate(F.translate(s, ".", ""), ",", "."))
                .otherwise(_normalise_auto(s)))
    if mode == "auto":
        return _normalise_auto(s)
    if mode in ("decimal_point", "thousands_comma"):
        return F.translate(s, ",", "")
    if mode in ("decimal_comma", "thousands_dot"):
        return F.translate(F.translate(s, ".", ""), ",", ".")
    raise ValueError(f"unknown parse mode {mode!r}; expected one of {PARSE_MODES}")


def add_parsed(df: DataFrame, source: str, value_name: str, status_name: str | None = None,
               mode: "str | Column" = "auto") -> DataFrame:
    """Add the parsed number (and optionally its status) of text column `source`.

    The parser is written as a few staged projections; each stage refers to
    the previous stage's column, so no sub-expression is evaluated twice.
    Catalyst keeps the stages apart because collapsing them would duplicate
    regexes. Two exact shortcuts skip the later stages: plain numbers
    (digits with at most a two-digit decimal part) read as themselves, and
    texts that no rule could turn into a number or a marker (a character no
    step removes, or too many letters) are unparseable at once.

    Do not filter on the outputs right after parsing: Catalyst pushes the
    predicate below the stages and inlines the whole parser into it.
    Aggregate with conditional expressions instead.
    """
    t = f"__{value_name}"
    raw = F.col(source).cast("string")
    slow = ~F.col(f"{t}_fast") & ~F.col(f"{t}_simple")

    def later(expr: Column) -> Column:
        # Stages after the first run only for texts that may still be numbers or markers.
        return F.when(slow, expr)

    # Codes are told by what they touch, so they go before the blanks; most texts have no three capitals.
    without_codes = F.when(raw.rlike("[A-Z]{3}"), F.regexp_replace(raw, _CODE_WORD, "")).otherwise(raw)
    staged = (
        df.withColumn(f"{t}_s1", F.translate(strip_ws(without_codes), " \u00a0", ""))
        .withColumn(f"{t}_fast", F.coalesce(
            F.col(f"{t}_s1").rlike(_NEVER_NUMERIC) | F.col(f"{t}_s1").rlike(_LONG_WORD)
            | (F.col(f"{t}_s1").rlike(_BAD_LOWER)
               & (F.length(F.translate(F.col(f"{t}_s1"), _REMOVABLE, "")) > _MAX_MARKER_AND_SIGNS)),
            F.lit(False)))
        .withColumn(f"{t}_simple", F.coalesce(F.col(f"{t}_s1").rlike(
            _SIMPLE_NUMBER if isinstance(mode, str) and mode == "auto" else _SIMPLE_INTEGER), F.lit(False)))
        .withColumn(f"{t}_paren", later(F.col(f"{t}_s1").rlike(r"^\(.+\)$")))
        .withColumn(f"{t}_s2", later(F.when(F.col(f"{t}_paren"),
                                            F.regexp_replace(F.col(f"{t}_s1"), r"^\((.+)\)$", "$1"))
                                     .otherwise(F.col(f"{t}_s1"))))
        .withColumn(f"{t}_neg", later(F.col(f"{t}_paren") | F.col(f"{t}_s2").startswith("-")))
        .withColumn(f"{t}_s3", later(F.regexp_replace(F.col(f"{t}_s2"), r"^[-+]", "")))
        .withColumn(f"{t}_pct", later(F.col(f"{t}_s3").endswith("%")))
        .withColumn(f"{t}_s5", later(strip_ws(
            F.translate(F.regexp_replace(F.col(f"{t}_s3"), "%$", ""), "".join(CURRENCY_SYMBOLS), ""))))
        .withColumn(f"{t}_norm", later(_normalise(F.col(f"{t}_s5"), mode)))
        .withColumn(f"{t}_num", later(F.when(F.col(f"{t}_norm").rlike(_FLOAT_LITERAL),
                                             F.col(f"{t}_norm").try_cast("double"))))
    )
    low1 = F.lower(F.col(f"{t}_s1"))
    low5 = F.lower(F.col(f"{t}_s5"))
    number = F.col(f"{t}_num")
    status = (
        F.when(raw.isNull() | low1.isin(NULL_TOKENS), F.lit(STATUS_NULL))
        .when(low1.isin(ERROR_TOKENS), F.lit(STATUS_BAD))
        .when(F.col(f"{t}_fast"), F.lit(STATUS_BAD))
        .when(F.col(f"{t}_simple"), F.lit(STATUS_OK))
        .when(low5.isin(NULL_TOKENS), F.lit(STATUS_NULL))
        .when(low5.isin(ERROR_TOKENS), F.lit(STATUS_BAD))
        .when(F.col(f"{t}_s5").rlike(_BAD_CHAR), F.lit(STATUS_BAD))
        .when(number.isNull(), F.lit(STATUS_BAD))
        .when(F.abs(number) == F.lit(float("inf")), F.lit(STATUS_NULL))
        .otherwise(F.lit(STATUS_OK))
    )
    signed = F.when(F.col(f"{t}_neg"), -number).otherwise(number)
    scaled = F.when(F.col(f"{t}_simple"), F.col(f"{t}_s1").try_cast("double")) \
        .when(F.col(f"{t}_pct"), signed / F.lit(100.0)).otherwise(signed)
    st_name = status_name or f"{t}_status"
    out = staged.withColumn(st_name, status)
    out = out.withColumn(value_name, F.when(F.col(st_name) == STATUS_OK, scaled).cast("double"))
    temps = [c for c in out.columns if c.startswith(f"{t}_")]
    return out.drop(*temps)


def naive_number(c: Column | str) -> Column:
    """What a plain numeric cast keeps: trimmed text that is a plain decimal literal."""
    if isinstance(c, str):
        c = F.col(c)
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def currency_markers(c: Column | str) -> Column:
    """All currency symbols and whole-word ISO codes in a text, in order of appearance."""
    if isinstance(c, str):
        c = F.col(c)
    return F.regexp_extract_all(c.cast("string"), F.lit(MARKER_PATTERN), 1)


def marker_order(marker: Column) -> Column:
    """Tie-break rank of a marker: symbols before codes, then list order."""
    ordered = CURRENCY_SYMBOLS + CURRENCY_CODES
    return F.array_position(F.array(*[F.lit(m) for m in ordered]), marker)
