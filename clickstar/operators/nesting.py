"""Nested result documents and their flattened, positioned form.

Reports return flat rows. A dashboard wants some of them as ordered documents:
a list, a list of named series of points, or a paged envelope. The flattened
forms carry the positions explicitly so order survives any later shuffle.
Positions are computed with windows over bounded inputs only (the distinct
series names; the points of one series), never by gathering a whole result
into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.paging import check_page, paginate


def positioned(df: DataFrame, order: list[Column], name: str = "position",
               partition: list[str] | None = None) -> DataFrame:
    """Add 1-based positions in ``order`` (within ``partition`` groups when given).

    Without a partition the window runs in a single task, so use it only on
    results whose size is bounded (a page, the days of a week).
    """
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def flatten_series(df: DataFrame, name: str = "name", point_order: str = "date") -> DataFrame:
    """``(series_position, name, point_position, <point columns>)`` for rows of named series.

    Series are ordered by name (NULL last) and points by ``point_order``. Series
    positions come from the distinct names alone, then are joined back on a
    NULL-safe name match.
    """
    names = df.select(name).distinct()
    names = positioned(names, [F.col(name).asc_nulls_last()], "series_position")
    points = positioned(df, [F.col(point_order).asc()], "point_position", partition=[name])
    joined = points.join(names.withColumnRenamed(name, "_series_name"),
                         points[name].eqNullSafe(F.col("_series_name")))
    rest = [c for c in df.columns if c != name]
    return (joined.select("series_position", name, "point_position", *rest)
            .orderBy("series_position", "point_position"))


def as_list(df: DataFrame, order: list[str], field: str = "data") -> DataFrame:
    """The whole (small) result as one row holding an ordered array of structs.

    ``order`` columns lead each struct so sorting the array sorts the rows; they
    are then dropped from the elements. Use only for bounded results.
    """
    payload = [c for c in df.columns if c not in order]
    items = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order + payload])))
    keep = F.transform(items, lambda x: F.struct(*[x[c].alias(c) for c in payload]))
    return df.agg(keep.alias(field))


def as_series(df: DataFrame, name: str = "name", point_order: str = "date") -> DataFrame:
    """``{series: [{name, data: [...]}]}`` as one row: points nested per series name, series by name."""
    points = [c for c in df.columns if c != name]
    per_series = df.groupBy(name).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(*[F.col(point_order)] + [F.col(c) for c in points if c != point_order]))),
                    lambda x: F.struct(*[x[c].alias(c) for c in points])).alias("data"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(name).isNull().alias("_null_last"), F.col(name), F.col("data"))))
    return per_series.agg(F.transform(ordered, lambda s: F.struct(s[name].alias(name), s["data"].alias("data"))).alias("series"))


def as_page(rows: DataFrame, order: list[Column], key: str, members: DataFrame, page: int, size: int) -> DataFrame:
    """One row: the ranking ``rows``' page as a document ``(total_items, items, page, size, total_pages)``.

    ``items`` lists the page's rows in ``order`` without ``key``; it is empty past
    the last page. ``total_items`` counts ``members``, whatever the page.
    """
    check_page(page, size)
    items = positioned(paginate(rows, order, page, size), order).drop(key)
    total = members.agg(F.count(F.lit(1)).alias("total_items"))
    return as_list(items, ["position"], "items").withColumn("total_items", total.scalar()).select(
        "total_items", "items", F.lit(int(page)).alias("page"), F.lit(int(size)).alias("size"),
        F.ceil(F.col("total_items") / F.lit(int(size))).cast("bigint").alias("total_pages"))
