"""Date helpers shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def parse_day(col: Column | str) -> Column:
    """A real ``yyyy-MM-dd`` date, else null (``2026-02-30``, ``20260405`` and blanks give null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def day_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def month_day(col: Column | str) -> Column:
    """``MMdd`` text of a date, as used in row keys."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMdd")
