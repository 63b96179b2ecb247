"""Column expressions shared by the reports: counts, sums, rates and calendar labels.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_rows() -> Column:
    """Number of rows (facts carry a non-NULL key, so this counts facts)."""
    return F.count(F.lit(1))


def atc_clicks(flag: str = "is_atc_click") -> Column:
    """Add-to-cart clicks: the flag is TRUE; NULL counts as not."""
    return F.count_if(F.col(flag).eqNullSafe(True))


def as_money(col: str | Column) -> Column:
    """A decimal total given as DOUBLE, 0.0 when NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("double"), F.lit(0.0))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``100.0 * n / d`` in double precision; 0.0 when ``d`` is 0 or NULL. Not rounded or capped."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.coalesce(F.try_divide(n.cast("double") * F.lit(100.0), d.cast("double")), F.lit(0.0))


def to_date(value) -> dt.date | None:
    """A date from a ``date``, ``datetime`` or ISO ``YYYY-MM-DD`` string; ``None`` stays ``None``."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_key(value) -> int:
    """The integer day key ``YYYYMMDD`` of a date."""
    d = to_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def date_of_key(col: str | Column) -> Column:
    """The DATE an integer ``YYYYMMDD`` key names (NULL if it names no date)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.lpad(c.cast("string"), 8, "0"), "yyyyMMdd")


def hour_label(hour: str | Column) -> Column:
    """``HH:00`` for an hour number 0-23 (take it with ``F.hour`` of a wall-clock timestamp)."""
    c = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(F.lpad(c.cast("string"), 2, "0"), F.lit(":00"))


def day_name(ts: str | Column) -> Column:
    """Full English weekday name of a timestamp's wall-clock date, e.g. ``Sunday``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c.cast("date"), "EEEE")


def day_of_week(ts: str | Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(c.cast("date")) - 1
