"""Date expressions: day-first request dates and whole-day offsets.

Request dates arrive as text in several forms. Each value is read on its own:
``d-m-yyyy``, ``d/m/yyyy`` or ``d.m.yyyy`` (day first, one or two digit day and
month), ``yyyy-mm-dd`` or ``yyyymmdd``. Impossible dates and any other text are
null. Parsing uses the strict built-in date parser after a shape check, so it
is codegen'd and never raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_text

DAY_FIRST_SHAPES = (r"^\d{1,2}-\d{1,2}-\d{4}$", r"^\d{1,2}/\d{1,2}/\d{4}$", r"^\d{1,2}\.\d{1,2}\.\d{4}$")
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
COMPACT_SHAPE = r"^\d{8}$"

MAX_DATE = dt.date(9999, 12, 31)
MIN_DATE = dt.date(1, 1, 1)


def parse_request_date(col: Column | str) -> Column:
    """Text to DATE under the day-first rule; null when unreadable."""
    t = clean_text(col)
    day_first = t.rlike(DAY_FIRST_SHAPES[0]) | t.rlike(DAY_FIRST_SHAPES[1]) | t.rlike(DAY_FIRST_SHAPES[2])
    parts = F.split(t, r"[-/.]")
    normalised = F.concat(parts.getItem(2), F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(0), 2, "0"))
    return (F.when(day_first, F.try_to_date(normalised, "yyyyMMdd"))
            .when(t.rlike(ISO_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(COMPACT_SHAPE), F.try_to_date(t, "yyyyMMdd")))


def add_whole_days(as_of: dt.date, days: Column) -> Column:
    """``as_of`` plus ``floor(round(days, 9))`` calendar days.

    Rounding to nine places first keeps sums such as ``0.29 * 100`` from
    flooring one day short. Null when ``days`` is null or the date would leave
    0001-01-01 .. 9999-12-31.
    """
    whole = F.floor(F.round(days, 9))
    hi = (MAX_DATE - as_of).days
    lo = (MIN_DATE - as_of).days
    return F.when((whole <= hi) & (whole >= lo),
                  F.date_add(F.lit(as_of), whole.cast("int")))


def day_first_text(col: Column | str) -> Column:
    """DATE as ``dd-mm-yyyy`` text."""
    return F.date_format(col, "dd-MM-yyyy")


def iso_text(col: Column | str) -> Column:
    """DATE as ``yyyy-mm-dd`` text."""
    return F.date_format(col, "yyyy-MM-dd")
