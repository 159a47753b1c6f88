"""Search-console page exports (numbers as text) normalised to typed per-page metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws

# First path segments that name a page kind, the next segment being the slug.
PAGE_KINDS = ["glossary", "guides", "compare"]

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _read_decimal(text):
    t = strip_ws(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def read_count(column: str):
    """Clicks or impressions of an export: a decimal number without its fraction, 0 if there is none to read."""
    v = _read_decimal(F.col(column))
    return F.coalesce(F.when(v.isNotNull(), F.floor(F.abs(v)) * F.signum(v)).cast("bigint"), F.lit(0).cast("bigint"))


def normalise(df: DataFrame, host: str) -> DataFrame:
    """Rows of one host (case-insensitive) with slug, kind and typed clicks, impressions, ctr, position."""
    url = strip_ws(F.col("page"))
    host_of = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    path = F.regexp_replace(path, r"^/+|/+$", "")
    segs = F.split(path, "/")
    first, second = F.get(segs, 0), F.get(segs, 1)
    kinded = first.isin(PAGE_KINDS) & second.isNotNull()
    kind = F.when(path == "", "other").when(kinded, first).otherwise("other")
    slug = F.when(path == "", "__home__").when(kinded, second).otherwise(F.element_at(segs, -1))

    ctr_text = strip_ws(F.col("ctr"))
    pct = ctr_text.contains("%")
    ctr = F.when(pct, _read_decimal(F.regexp_replace(ctr_text, "%", "")) / 100).otherwise(_read_decimal(ctr_text))
    pos = _read_decimal(F.col("position"))
    kept = df.where((F.col("page").isNotNull()) & (url != "") & (host_of == host.lower()))
    return kept.select(
        "row_id", "report_date", slug.alias("slug"), kind.alias("kind"), read_count("clicks").alias("clicks"),
        read_count("impressions").alias("impressions"), F.coalesce(ctr, F.lit(0.0)).alias("ctr"),
        F.when(pos != 0, pos).alias("position"))
