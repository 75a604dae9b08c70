"""Date parsing that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(c: Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is eight digits naming a real day.

    Casting an ISO date takes half the time of parsing by a pattern."""
    iso = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def parse_iso_day(c: Column) -> Column:
    """The date in the first 10 characters (``yyyy-MM-dd``) of an ISO-8601 text; NULL if invalid.

    The day is taken from the text itself, never through a session-zone timestamp.
    """
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar day in UTC of a timestamp instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_instant(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``'2023-01-01 00:00:00'``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    text = str(value).replace(" ", "T")
    if "T" not in text:
        text += "T00:00:00"
    return F.lit(text + "Z").cast("timestamp")


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``yyyy-MM-dd`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
