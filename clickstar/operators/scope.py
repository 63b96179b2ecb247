"""Scoping facts: date windows over the calendar and filters by entity or attribute.

Filters are semi-joins against the (small, filtered) dimension rows, so the fact
is never widened; adaptive execution turns them into broadcast joins when the
filtered side is small at run time and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import date_key, to_date
from clickstar.schema import ENTITIES


def require_window(start, end) -> tuple:
    """Both bounds of a required window, as dates; a missing one is an error."""
    if start is None or end is None:
        raise ValueError("start_date and end_date are both required")
    return to_date(start), to_date(end)


def calendar(dimdate: DataFrame, start=None, end=None) -> DataFrame:
    """Calendar rows with ``fulldate`` from ``start`` and/or up to ``end`` (each optional)."""
    cal = dimdate
    if start is not None:
        cal = cal.where(F.col("fulldate") >= F.lit(to_date(start)))
    if end is not None:
        cal = cal.where(F.col("fulldate") <= F.lit(to_date(end)))
    return cal


def date_window(fact: DataFrame, dimdate: DataFrame, start=None, end=None) -> DataFrame:
    """Keep facts whose day is a calendar day in ``[start, end]``.

    Applies only when both bounds are given; otherwise every fact stays, NULL
    and uncalendared day keys included.
    """
    if start is None or end is None:
        return fact
    days = calendar(dimdate, start, end).select("datekey")
    return fact.join(days, "datekey", "left_semi")


def calendared(fact: DataFrame, dimdate: DataFrame, start=None, end=None, both: bool = True) -> DataFrame:
    """Facts on calendar days only (NULL and unknown day keys drop out).

    With ``both`` the bounds apply only when both are given; otherwise either
    bound applies alone.
    """
    if both and (start is None or end is None):
        start = end = None
    days = calendar(dimdate, start, end).select("datekey")
    return fact.join(days, "datekey", "left_semi")


def datekey_range(fact: DataFrame, start, end) -> DataFrame:
    """Facts whose integer day key lies in ``[start, end]`` written as ``YYYYMMDD``; no calendar lookup."""
    return fact.where(F.col("datekey").between(date_key(start), date_key(end)))


def entity_keys(dim: DataFrame, entity: str, value) -> DataFrame:
    """Surrogate keys of every dimension row whose lookup column equals ``value`` exactly."""
    e = ENTITIES[entity]
    return dim.where(F.col(e.lookup) == F.lit(value)).select(e.key)


def for_entity(fact: DataFrame, dim: DataFrame, entity: str, value) -> DataFrame:
    """Facts of every member whose lookup column equals ``value`` (all versions of a natural key)."""
    key = ENTITIES[entity].key
    return fact.join(entity_keys(dim, entity, value), key, "left_semi")


def given(value) -> bool:
    """An optional text filter applies unless it is ``None`` or ``''``."""
    return value is not None and value != ""


def with_attribute(fact: DataFrame, dim: DataFrame, key: str, column: str, value) -> DataFrame:
    """Facts whose member has ``column == value``; no filter when ``value`` is ``None`` or ``''``."""
    if not given(value):
        return fact
    return fact.join(dim.where(F.col(column) == F.lit(value)).select(key), key, "left_semi")
