"""Ranking and pages of ranked rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PAGE_SIZE = 100


def check_page(page: int, size: int) -> None:
    """Pages start at 1; a page holds 1 to 100 rows."""
    if page is None or int(page) < 1:
        raise ValueError("page must be at least 1")
    if size is None or not 1 <= int(size) <= MAX_PAGE_SIZE:
        raise ValueError(f"size must be between 1 and {MAX_PAGE_SIZE}")


def ranked(measure: str, key: str) -> list[Column]:
    """Largest measure first; ties broken by key ascending, NULL last."""
    return [F.col(measure).desc(), F.col(key).asc_nulls_last()]


def paginate(df: DataFrame, order: list[Column], page: int = 1, size: int = 20) -> DataFrame:
    """Ranked rows ``(page-1)*size+1`` to ``page*size``.

    Planned as a top-k (each partition keeps ``page*size`` rows), never as a
    global sort of the whole ranking.
    """
    check_page(page, size)
    return df.orderBy(*order).offset((int(page) - 1) * int(size)).limit(int(size))
