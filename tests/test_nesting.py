"""Nested result documents and their flattened forms agree."""

import datetime as dt

from pyspark.sql import functions as F

from clickstar.operators.nesting import as_list, as_series, flatten_series
from clickstar.plans import overview
from tests.edge_star import edge_star

W = dict(start_date="2024-01-06", end_date="2024-01-10")


def test_series_document_matches_flattened_rows(spark):
    trend = overview.overview_click_trends_by_type(spark, edge_star(spark), **W)
    doc = as_series(trend).first()["series"]
    assert [s["name"] for s in doc] == ["qr", "shoppable", None]
    assert [[(p["date"], p["value"]) for p in s["data"]] for s in doc] == [
        [(dt.date(2024, 1, 7), 2)], [(dt.date(2024, 1, 6), 2)], [(dt.date(2024, 1, 9), 1)]]
    flat = [(r.series_position, r.name, r.point_position, r.date, r.value) for r in flatten_series(trend).collect()]
    from_doc = [(i + 1, s["name"], j + 1, p["date"], p["value"])
                for i, s in enumerate(doc) for j, p in enumerate(s["data"])]
    assert flat == from_doc


def test_list_document_keeps_order(spark):
    rows = spark.createDataFrame([(3, "c", 30), (1, "a", 10), (2, "b", None)], "k int, label string, v int")
    doc = as_list(rows, ["k"]).first()["data"]
    assert [(d["label"], d["v"]) for d in doc] == [("a", 10), ("b", None), ("c", 30)]
    assert "k" not in doc[0].asDict()


def test_series_points_are_ordered_within_long_series(spark):
    days = spark.range(40).select(F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("name"),
                                  F.date_add(F.lit(dt.date(2024, 1, 1)), (39 - F.col("id")).cast("int")).alias("date"),
                                  F.col("id").alias("value"))
    doc = as_series(days).first()["series"]
    for s in doc:
        dates = [p["date"] for p in s["data"]]
        assert dates == sorted(dates) and len(dates) == 20
