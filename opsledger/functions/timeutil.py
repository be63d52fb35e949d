"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The timestamp at which a calendar date starts in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_DAY_MICROS))


def next_month(day: Column) -> Column:
    """The first day of the month after a date's."""
    return F.add_months(F.trunc(day, "MM"), 1)


def utc_timestamp(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time such as "2024-07-01 00:00:00"."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)
