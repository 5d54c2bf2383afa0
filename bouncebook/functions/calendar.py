"""Dates, calendar parts and literal times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal, independent of the session zone."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def as_of_date(day: dt.date | None) -> Column:
    """The observation day of a report; ``None`` means today."""
    return F.current_date() if day is None else date_literal(day)


def midnight(day: Column) -> Column:
    """A DATE read as the TIMESTAMP_NTZ at its midnight."""
    return day.cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(ts)


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (1..53)."""
    return F.weekofyear(day)


def iso_year_text(day: Column) -> Column:
    """ISO-8601 week-numbering year as text: 2024-12-30 belongs to '2025'."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("string")


def calendar_month(day: Column) -> Column:
    return F.month(day)


def days_between(start: Column, end: Column) -> Column:
    """Number of day boundaries from ``start`` to ``end`` (negative when earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start))
