"""Calendar buckets and labels.

Buckets are plain dates, so they sort by time; labels are formatted after sorting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding date ``d``."""
    return F.trunc(d, "week")


def month_label(d: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def day_label(d: Column) -> Column:
    """'dd.MM.yyyy' label of a date."""
    return F.date_format(d, "dd.MM.yyyy")


def month_year_label(d: Column) -> Column:
    """'MM.yyyy' label of a date."""
    return F.date_format(d, "MM.yyyy")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def as_date(value: str | dt.date | None) -> Column:
    """A date literal; ``None`` means today."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text (a date alone means midnight UTC)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat()
    return F.to_timestamp(F.lit(str(value) + ("" if "+" in str(value) or str(value).endswith("Z") else "Z")))


def month_index(d: Column) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; differences count calendar months."""
    return F.year(d) * 12 + F.month(d) - 1
