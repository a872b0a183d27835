"""Calendar helpers that read instants in UTC whatever the session time zone is."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_index(d) -> Column:
    """Months since year 0 of a date, for whole-month differences."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def utc_minute(ts) -> Column:
    """Whole minutes since the epoch; used to cut time-ordered work into bounded chunks."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(60_000_000))


def utc_instant(text: str) -> Column:
    """A timestamp literal from ISO text; text without an offset is read as UTC."""
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def plus_days(ts, days) -> Column:
    """The instant ``days`` times 24 hours later, whatever the session time zone does meanwhile."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + days * F.lit(_MICROS_PER_DAY))
