"""A refreshed aggregate equals one built at once, and only touched days are rebuilt."""

import os
from decimal import Decimal

from clickstar.plans import aggregates
from clickstar.plans.ingest import utc_instant
from clickstar.star import Star
from tests.oracle import duck, rows

ROW = "clickfactkey bigint, datekey int, linkkey bigint, campaignkey bigint, retailerkey bigint, locationkey bigint, devicekey bigint, is_atc_click boolean, click_value decimal(18,2), loaded_at timestamp"


def deliveries(spark, star, given):
    """Made-up deliveries ``(click, day, campaign, value, hour of load)`` in the full layout of the fact."""
    raw = star.table("factlinkclicks")
    full = [(k, day, 1, campaign, None, 1, 1, True, None if value is None else Decimal(value), utc_instant(f"2024-03-01 {hour:02d}:00:00")) for k, day, campaign, value, hour in given]
    return raw.limit(0).unionByName(spark.createDataFrame(full, ROW), allowMissingColumns=True).select(*raw.columns)


def test_later_loads_touch_only_their_days(spark, data_dir, scratch):
    star, folder = Star.from_parquet(spark, os.path.join(data_dir, "sf0.001")), os.path.join(scratch, "aggregate")
    aggregates.store_click_aggregate(spark, deliveries(spark, star, [
        (1, 20240101, 1, 1, 1), (2, 20240102, 1, 2, 1), (3, 20240103, 2, 3, 1), (4, None, 2, None, 1), (5, 20240105, 2, 5, 9)]), star.dimlink, folder)
    # Click 2 was its day's only one and moves; click 5 comes again, but earlier than the stored delivery.
    later = deliveries(spark, star, [(2, 20240103, 1, 7, 2), (6, None, None, 8, 2), (5, 20240104, 2, 5, 2)])
    days = aggregates.add_to_click_aggregate(spark, later, star.dimlink, folder)
    assert {*days} == {20240102, 20240103, 20240104, 20240105, None}
    rebuilt = spark.read.parquet(os.path.join(folder, "aggregate-rows", "part=1"))
    assert 20240101 not in {r["datekey"] for r in rebuilt.collect()}
    read = aggregates.read_click_aggregate(spark, folder)
    per_day = {(r["datekey"], r["member"]): (r["clicks"], r["total_link_value"]) for r in read.where("dimension = 'campaignkey'").collect()}
    assert per_day == {(20240101, "1"): (1, 1.0), (20240103, "1"): (1, 7.0), (20240103, "2"): (1, 3.0), (20240105, "2"): (1, 5.0),
                       (None, "2"): (1, 0.0), (None, None): (1, 8.0)}
    before = rows(read.collect())
    aggregates.add_to_click_aggregate(spark, later, star.dimlink, folder)
    assert rows(aggregates.read_click_aggregate(spark, folder).collect()) == before


def test_a_load_without_rows_changes_nothing(spark, data_dir, scratch):
    path, folder = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "aggregate")
    got = rows(aggregates.refresh_click_aggregate(spark, path, cutoff="2030-01-01", output=folder).collect())
    assert got == rows(duck(path).execute(aggregates.REFRESH_CLICK_AGGREGATE_SQL).fetchall())


def test_clicks_are_read_once_and_reduced_by_sorting(spark, data_dir):
    star = Star.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    reduced = aggregates._latest_values(star.table("factlinkclicks"))
    assert "SortAggregate" in reduced._jdf.queryExecution().executedPlan().toString()
    plan = aggregates.click_aggregate(reduced, star.dimlink)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("max_by(struct(") == reduced._jdf.queryExecution().executedPlan().toString().count("max_by(struct(") > 0
