"""Time helpers: instants, epoch-aligned buckets and calendar rounding.

Bucket arithmetic works on microseconds since the epoch, so results do not
depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "s": 1_000_000,
    "m": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
    "w": 7 * 86_400_000_000,
}


def instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text such as ``2026-12-01T00:00:00Z``."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.lit(instant(value))


def duration_micros(amount: int, unit: str) -> int:
    """Fixed-length duration in microseconds; unit is s, m, h, d or w."""
    return amount * MICROS[unit]


def shift(value: str | dt.datetime, amount: int, unit: str) -> dt.datetime:
    """Instant moved by a fixed-length duration."""
    return instant(value) + dt.timedelta(microseconds=duration_micros(amount, unit))


def bucket_start(ts: Column | str, width_micros: int) -> Column:
    """Start of the fixed-width, epoch-aligned bucket holding ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros)))


def hour_start(ts: Column | str) -> Column:
    return bucket_start(ts, MICROS["h"])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = F.floor(micros / F.lit(MICROS["d"])).cast("int")
    return F.date_from_unix_date(days)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in (fractional) milliseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


_CALENDAR_UNITS = {"y": "year", "M": "month", "w": "week", "d": "day", "h": "hour",
                   "m": "minute", "s": "second"}


def relative_instant(now: str | dt.datetime, amount: int = 0, unit: str = "d",
                     round_to: str | None = None, round_up: bool = False) -> dt.datetime:
    """Date math such as ``now-1M/M``: move ``now`` by ``amount`` calendar
    ``unit`` (y, M, w, d, h, m, s), then round down to the start of
    ``round_to``.  ``round_up`` gives the last microsecond of that unit instead,
    as an inclusive upper bound (``lte``) or an exclusive lower one (``gt``)
    needs.  Weeks start on Monday; all rounding is in UTC.
    """
    t = instant(now)
    if unit == "y":
        t = _add_months(t, 12 * amount)
    elif unit == "M":
        t = _add_months(t, amount)
    else:
        t = t + dt.timedelta(microseconds=duration_micros(amount, unit))
    if round_to is None:
        return t
    start = _truncate(t, round_to)
    if not round_up:
        return start
    following = _next_start(start, round_to)
    return following - dt.timedelta(microseconds=1)


def _add_months(t: dt.datetime, months: int) -> dt.datetime:
    index = t.year * 12 + (t.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    days_in_month = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return t.replace(year=year, month=month, day=min(t.day, days_in_month))


def _truncate(t: dt.datetime, unit: str) -> dt.datetime:
    if unit == "y":
        return t.replace(month=1, day=1, hour=0, minute=0, second=0, microsecond=0)
    if unit == "M":
        return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    if unit == "w":
        day = t.replace(hour=0, minute=0, second=0, microsecond=0)
        return day - dt.timedelta(days=day.weekday())
    if unit == "d":
        return t.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "h":
        return t.replace(minute=0, second=0, microsecond=0)
    if unit == "m":
        return t.replace(second=0, microsecond=0)
    if unit == "s":
        return t.replace(microsecond=0)
    raise ValueError(f"unknown unit {unit!r}; use one of {sorted(_CALENDAR_UNITS)}")


def _next_start(start: dt.datetime, unit: str) -> dt.datetime:
    if unit == "y":
        return _add_months(start, 12)
    if unit == "M":
        return _add_months(start, 1)
    return start + dt.timedelta(microseconds=duration_micros(1, unit))
