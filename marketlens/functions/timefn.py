"""Time helpers: exchange-local dates and clock times.

All of them assume the session clock is UTC (see ``session.prepare``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_time(ts: str | Column, tz: str | Column) -> Column:
    """The instant ``ts`` as wall-clock time in zone ``tz`` (daylight saving included)."""
    tz_col = F.col(tz) if isinstance(tz, str) else tz
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(ts_col, tz_col)


def local_date(ts: str | Column, tz: str | Column) -> Column:
    """Calendar date of ``ts`` read as wall time in zone ``tz``."""
    return F.to_date(local_wall_time(ts, tz))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_timestamp(value) -> _dt.datetime:
    """A UTC instant from a datetime, date or ISO text (naive means UTC)."""
    if isinstance(value, _dt.datetime):
        ts = value
    elif isinstance(value, _dt.date):
        ts = _dt.datetime(value.year, value.month, value.day)
    else:
        ts = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return ts


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def years_before(as_of, years: int) -> Column:
    """The date ``years`` calendar years before ``as_of``."""
    return F.add_months(F.lit(as_date(as_of)), -12 * years)


def years_before_day(as_of, years: int) -> _dt.date:
    """The same as a value: 29 February goes to the 28th."""
    day = as_date(as_of)
    return day.replace(year=day.year - years, day=28 if (day.month, day.day) == (2, 29) else day.day)
