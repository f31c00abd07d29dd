"""Calendar helpers for business time (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a naive ``datetime``."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(str(value)))


def day_number(ts: Column | str, first_day: str) -> Column:
    """Days from ``first_day`` to the date of ``ts``, plus one (day 1 = first day)."""
    return F.datediff(F.to_date(_col(ts)), F.to_date(F.lit(first_day))) + F.lit(1)


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    d = F.to_date(_col(ts))
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday-based offset is (dow + 5) % 7.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double, for NTZ or zoned timestamps.

    Counted in microseconds, so the session time zone plays no part.
    """
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)).cast("double") / F.lit(3_600_000_000.0)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, zone-free."""
    return F.timestamp_diff("MICROSECOND", to_ntz("1970-01-01 00:00:00"), _col(ts))


def utc_instant(value: str | dt.datetime) -> Column:
    """A ``timestamp`` literal for an instant given in UTC, whatever the session zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(f"{str(value).replace('T', ' ')}Z"), "yyyy-MM-dd HH:mm[:ss][.SSSSSS]X")
