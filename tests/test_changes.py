"""Change reports on the small star, checked by hand."""

import datetime as dt

import pytest

from clickstar.plans import changes
from tests.edge_star import edge_star


def test_link_lifecycle_counts_days_until_half(spark):
    got = {r["link_natural_key"]: tuple(r)[1:] for r in changes.link_lifecycle(spark, edge_star(spark)).collect()}
    day = lambda d: dt.date(2024, 1, d)
    assert got == {"L1": (2, day(6), day(6), 1, day(6), 0), "L2": (2, day(7), day(7), 1, day(7), 0),
                   "L3": (1, day(9), day(9), 1, day(9), 0)}


def test_published_figures_know_only_earlier_loads(spark):
    got = {r["date"].day: tuple(r)[1:] for r in changes.published_kpi_restatements(spark, edge_star(spark), 10).collect()}
    # Click 2 was first loaded on 15 January with value 99.00, everything else on 1 February.
    assert got[6] == (1, 2, 0, 1, 99.0, 12.5)
    assert got[7] == (0, 2, 0, 1, 0.0, 5.25)
    assert got[9] == (0, 1, 1, 1, 0.0, 0.0)


def test_change_drivers_add_up_per_dimension(spark):
    rows = changes.click_change_drivers(spark, edge_star(spark), "2024-01-07", "2024-01-07").collect()
    for name in {r["dimension"] for r in rows}:
        mine = [r for r in rows if r["dimension"] == name]
        assert (sum(r["clicks_before"] for r in mine), sum(r["clicks_after"] for r in mine)) == (2, 2)
    assert {r["label"]: r["growth_points"] for r in rows if r["dimension"] == "utm_source"} == {
        "search": -100.0, "": 50.0, None: 50.0}


def test_change_drivers_windows(spark):
    star = edge_star(spark)
    assert changes.click_change_drivers(spark, star, "2024-01-09", "2024-01-07").isEmpty()
    with pytest.raises(ValueError):
        changes.click_change_drivers(spark, star, "2024-01-09", None)
