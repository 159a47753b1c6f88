"""The amount parser against an independent plain-Python statement of its rules."""

import math
import re

import pytest
from pyspark.sql import functions as F

from lodestar.functions.parse import add_parsed, naive_number

NULLS = {"", "nan", "na", "n/a", "null", "none", "-", "--", "?", "missing", "unknown"}
ERRORS = {"error", "err", "#n/a", "#error", "#null!", "#div/0!", "#value!", "#ref!", "#name?", "#num!"}
SYMBOLS = "$€£¥₪₺₩₽﷼"
CODES = "USD EUR GBP SAR AED JPY CNY KWD QAR BHD OMR JOD EGP ILS TRY".split()
CODE_RE = re.compile(r"(?<![A-Za-z0-9])(" + "|".join(CODES) + r")(?![A-Za-z0-9])")
FLOAT_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def by_the_rules(text, mode="auto"):
    """The parsing rules written out step by step in plain Python."""
    if text is None:
        return None, "null_token"
    s = CODE_RE.sub("", text).strip().replace(" ", "").replace("\u00a0", "")
    if s.lower() in NULLS:
        return None, "null_token"
    if s.lower() in ERRORS:
        return None, "unparseable"
    neg = False
    m = re.match(r"^\((.+)\)$", s)
    if m:
        neg, s = True, m.group(1)
    if s.startswith("-"):
        neg, s = True, s[1:]
    elif s.startswith("+"):
        s = s[1:]
    pct = s.endswith("%")
    if pct:
        s = s[:-1]
    s = s.translate({ord(c): None for c in SYMBOLS}).strip()
    if s.lower() in NULLS:
        return None, "null_token"
    if s.lower() in ERRORS or re.search(r"[^0-9,.\-+eE]", s):
        return None, "unparseable"
    if mode in ("decimal_point", "thousands_comma"):
        norm = s.replace(",", "")
    elif mode in ("decimal_comma", "thousands_dot"):
        norm = s.replace(".", "").replace(",", ".")
    elif "," in s and "." in s:
        norm = s.replace(",", "") if s.rfind(".") > s.rfind(",") else s.replace(".", "").replace(",", ".")
    elif "," in s:
        tail = s.rsplit(",", 1)[1]
        norm = s.replace(",", ".") if s.count(",") == 1 and re.fullmatch(r"[0-9]{1,2}", tail) else s.replace(",", "")
    elif "." in s:
        head, tail = s.rsplit(".", 1)
        if s.count(".") == 1:
            thousands = re.fullmatch(r"[0-9]{3}", tail) and re.fullmatch(r"[0-9]+", head) and head != "0"
            norm = head + tail if thousands else s
        else:
            parts = s.split(".")
            grouped = re.fullmatch(r"[0-9]+", parts[0]) and all(len(p) == 3 for p in parts[1:])
            norm = "".join(parts) if grouped else head.replace(".", "") + "." + tail
    else:
        norm = s
    if not FLOAT_RE.match(norm):
        return None, "unparseable"
    v = float(norm)
    if math.isinf(v):
        return None, "null_token"
    v = -v if neg else v
    return (v / 100.0 if pct else v), "ok"


# Made-up amount texts for the test, covering every rule and the odd cases.
CASES = ["1234.5", "1,234.50", "1.234,50", "(1,234.50)", "$1,234.50", "EUR 1.234,50", "EUR -15,86",
         "1 234,50", "-213", "", None, "n/a", "-", "NULL", "none", "?", "ERROR", "#N/A", "#VALUE!",
         "err", "#DIV/0!", " 6449.34  ", "-$3,090.71", "1,5", "1,583", "865,518", "1.583", "0.583",
         "1.234.567", "1.2.3", "12%", "-5%", "(5%)", "1e5", "1e500", "abc", "1.5e", "€12", "USD12", "12USD", "12 USD", "(EUR 5)", "-USD 7", "EUR n/a",
         "USD", "(USD)", "$USD$5", "EUR USD 1.234,50", "1 EUR 234,50", "AUSD 5",
         " EUR ", "1,234,567.89", "1.234.567,89", "+5", "+-5", "--5", "1,23,456", "00.123", "EUR", "\t7\t",
         "$ n/a", "(-)", "12.5 %", "£-", "١٢٣", "1 234", "3.40%", "0.0340", ".5", "5.", "--", "missing",
         "accrual façade rebate Q3", "customs batch", "e" * 9, "Q1 insurance Q2 2024"]


@pytest.mark.parametrize("mode", ["auto", "decimal_point", "decimal_comma", "thousands_comma", "thousands_dot"])
def test_truth_table(spark, mode):
    df = spark.createDataFrame([(c,) for c in CASES], "s string")
    got = {r.s: (r.v, r.st) for r in add_parsed(df, "s", "v", "st", mode=mode).collect()}
    for c in CASES:
        want = by_the_rules(c, mode)
        assert got[c][1] == want[1], (c, got[c], want)
        if want[0] is None:
            assert got[c][0] is None, (c, got[c])
        else:
            assert math.isclose(got[c][0], want[0], rel_tol=1e-12), (c, got[c], want)


def test_amounts_with_currency_codes(spark):
    """Values worked out by hand: a code beside a blank goes before the blank does."""
    known = {"EUR 1.234,50": 1234.5, "12 USD": 12.0, "(EUR 5)": -5.0, "-USD 7": -7.0, "SAR 3.40%": 0.034, "12USD": None}
    df = spark.createDataFrame([(t,) for t in known], "s string")
    assert {r.s: r.v for r in add_parsed(df, "s", "v", "st").collect()} == known


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_amount_text(spark, data_root, odd_dir, folder):
    path = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    texts = set()
    for table, cols in (("ledger_lines", ["amount_local", "amount_doc"]), ("campaigns", ["budget"])):
        df = spark.read.parquet(f"{path}/{table}.parquet")
        for c in cols:
            texts |= {r[0] for r in df.select(c).distinct().collect()}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in add_parsed(df, "s", "v", "st").collect():
        want = by_the_rules(r.s)
        assert r.st == want[1], (r.s, r.v, r.st, want)
        assert (r.v is None and want[0] is None) or math.isclose(r.v, want[0], rel_tol=1e-12), (r.s, r.v, want)


def test_naive_cast(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("1,000",), ("1e3",), ("5.",), (".5",), ("-7",), (None,)], "s string")
    got = [r[0] for r in df.select(naive_number(F.col("s"))).collect()]
    assert got == [12.5, None, 1000.0, None, None, -7.0, None]
