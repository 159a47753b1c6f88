"""Date text casting and calendar grain labels as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.parse import strip_ws

DATE_OK = "ok"
DATE_EMPTY = "empty"
DATE_BAD = "bad"

# Accepted date-text shapes: year-first when the text starts with a year,
# else day-first. Month-first reading is never used.
_YMD_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_YMD_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
_YMD_COMPACT = r"^[0-9]{8}$"
_DMY = r"^[0-9]{2}[/.\-][0-9]{2}[/.\-][0-9]{4}$"
_DMY_SAME_SEP = r"^[0-9]{2}([/.\-])[0-9]{2}\1[0-9]{4}$"


def cast_date_text(c: Column | str) -> Column:
    """struct<day: date, status: string> from date text.

    Shapes yyyy-MM-dd, yyyy/MM/dd, yyyyMMdd, dd/MM/yyyy, dd.MM.yyyy and
    dd-MM-yyyy; anything else, or a day that does not exist, gives null with
    status 'bad'; null or blank text gives status 'empty'.
    """
    if isinstance(c, str):
        c = F.col(c)
    t = strip_ws(c.cast("string"))
    iso = (
        F.when(t.rlike(_YMD_DASH), t)
        .when(t.rlike(_YMD_SLASH), F.translate(t, "/", "-"))
        .when(t.rlike(_YMD_COMPACT),
              F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)))
        .when(t.rlike(_DMY_SAME_SEP),
              F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)))
    )
    day = F.try_to_date(iso, "yyyy-MM-dd")
    status = (F.when(t.isNull() | (t == ""), F.lit(DATE_EMPTY))
              .when(day.isNull(), F.lit(DATE_BAD))
              .otherwise(F.lit(DATE_OK)))
    return F.struct(day.alias("day"), status.alias("status"))


def week_ending_monday(d: Column) -> Column:
    """End of the Tuesday-to-Monday week holding d (the Monday on or after d)."""
    return F.date_add(d, ((F.lit(7) - F.weekday(d)) % 7).cast("int"))


def week_ending_sunday(d: Column) -> Column:
    """End of the Monday-to-Sunday week holding d."""
    return F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int"))


def grain_label(d: Column, grain: str) -> Column:
    """Text bucket of a date: day, week ('start/end', week ending Monday), month, quarter, year."""
    if grain == "day":
        return F.date_format(d, "yyyy-MM-dd")
    if grain == "week":
        end = week_ending_monday(d)
        return F.when(d.isNotNull(), F.concat(F.date_format(F.date_sub(end, 6), "yyyy-MM-dd"), F.lit("/"),
                                              F.date_format(end, "yyyy-MM-dd")))
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    if grain == "quarter":
        return F.when(d.isNotNull(), F.concat(F.year(d).cast("string"), F.lit("Q"),
                                              F.quarter(d).cast("string")))
    if grain == "year":
        return F.year(d).cast("string")
    raise ValueError(f"unknown grain {grain!r}")
