"""Date functions for the warehouse calendar and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date of the unknown member row of date dimensions, and the end date of an
# open (current) type-2 version.
UNKNOWN_DATE = dt.date(1900, 1, 1)
OPEN_END_DATE = dt.date(9999, 12, 31)


ISO_FORMAT = "yyyy-MM-dd"


def _iso_date(text: Column) -> Column:
    """The date that is written exactly like this, or null. Takes a fraction of the time of parsing by a pattern."""
    date = text.try_cast("date")
    return F.when(date.cast("string") == text, date)


def parse_date(text: Column, fmt: str = ISO_FORMAT) -> Column:
    """Text date in ``fmt``; an unparsable value fails the job (ANSI)."""
    parsed = F.to_date(F.trim(text), fmt)
    return F.coalesce(_iso_date(F.trim(text)), parsed) if fmt == ISO_FORMAT else parsed


def try_parse_date(text: Column, fmt: str = ISO_FORMAT) -> Column:
    """Text date in ``fmt``; an unparsable value gives null."""
    parsed = F.try_to_date(F.trim(text), fmt)
    return F.coalesce(_iso_date(F.trim(text)), parsed) if fmt == ISO_FORMAT else parsed


def date_key(col: Column) -> Column:
    """``YYYYMMDD`` as a long."""
    return F.date_format(col, "yyyyMMdd").cast("long")


def date_parts(col: Column) -> dict[str, Column]:
    """Day of month, month, quarter and year as integers."""
    return {"day": F.dayofmonth(col), "month": F.month(col),
            "quarter": F.quarter(col), "year": F.year(col)}


def day_name(col: Column) -> Column:
    """English day name (``Monday`` ... ``Sunday``)."""
    return F.date_format(col, "EEEE")


def is_weekend(col: Column) -> Column:
    """True on Saturday and Sunday (ISO weekday 6 or 7)."""
    return (F.weekday(col) + 1) >= 6


def month_start(col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col, "month")
