"""Time expressions that give UTC results whatever the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp shifted so that session-zone rendering shows its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def iso_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' in UTC, plus '.ffffff' only when the microseconds are non-zero."""
    wall = utc_wall_clock(ts)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(micros != 0, F.concat(base, F.lit("."), F.date_format(wall, "SSSSSS"))).otherwise(base)


def window_start(as_of, lookback_months: int) -> _dt.datetime:
    """Midnight UTC of `as_of` minus `lookback_months` calendar months, day clamped to month end."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    month_index = as_of.year * 12 + as_of.month - 1 - lookback_months
    year, month = divmod(month_index, 12)
    month += 1
    next_month = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - _dt.timedelta(days=1)).day
    return _dt.datetime(year, month, min(as_of.day, last_day))


def utc_timestamp_literal(moment: _dt.datetime) -> Column:
    """A timestamp literal for a naive UTC datetime, independent of the session zone."""
    micros = (moment - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
