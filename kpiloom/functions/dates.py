"""Calendar expressions: buckets, look-back scopes, report weeks and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_UNITS = ("day", "week", "month", "quarter", "year")

# Look-back scopes: name -> (amount, unit). Unknown names fall back to 30 days.
SCOPES = {
    "past_7_days": (7, "day"),
    "past_30_days": (30, "day"),
    "past_4_months": (4, "month"),
    "past_12_months": (12, "month"),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_unit(unit: str) -> str:
    """The truncation unit used for ``unit``; anything unknown means month."""
    u = (unit or "").strip().lower()
    return u if u in BUCKET_UNITS else "month"


def bucket_start(c, unit: str) -> Column:
    """First day of the unit containing the date; weeks start on Monday."""
    return F.date_trunc(bucket_unit(unit), _col(c).cast("timestamp_ntz")).cast("date")


def bucket_end(c, unit: str) -> Column:
    """Last day of the unit containing the date (Sunday for weeks)."""
    u = bucket_unit(unit)
    start = bucket_start(c, u)
    if u == "day":
        return start
    if u == "week":
        return F.date_add(start, 6)
    months = {"month": 1, "quarter": 3, "year": 12}[u]
    return F.date_sub(F.add_months(start, months), 1)


def scope_start(as_of: dt.date, scope: str) -> dt.date:
    """Start date of a named look-back scope ending at ``as_of``.

    Calendar-month scopes move a missing day to the month's last day."""
    amount, unit = SCOPES.get(scope, (30, "day"))
    if unit == "day":
        return as_of - dt.timedelta(days=amount)
    return add_months(as_of, -amount)


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def week_of_month(c) -> Column:
    """(day + weekday of the month's first day - 1) div 7 + 1, Monday = 0; 1 to 6."""
    d = _col(c)
    return (F.floor((F.dayofmonth(d) + F.weekday(F.trunc(d, "month")) - 1) / 7) + 1).cast("int")


def monday_of(c) -> Column:
    return F.date_sub(_col(c), F.weekday(_col(c)))
