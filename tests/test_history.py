"""KPIs of past dates don't depend on the other dates asked for, and end as the final ones."""

import os

from clickstar.plans import exports, history
from tests.oracle import rows


def test_dates_are_independent(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    some = rows(history.daily_kpis_as_known(spark, path, ["2024-05-01", "2024-02-10", "2024-02-10"]).collect())
    one = rows(history.daily_kpis_as_known(spark, path, ["2024-02-10"]).collect())
    assert one and one == {r: n for r, n in some.items() if str(r[0]) == "2024-02-10"}


def test_once_all_has_arrived_they_are_final(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    got = history.daily_kpis_as_known(spark, path, ["2030-01-01"]).drop("as_of")
    assert rows(got.collect()) == rows(exports.daily_kpis(spark, path).collect())


def test_no_dates(spark, data_dir):
    assert history.daily_kpis_as_known(spark, os.path.join(data_dir, "sf0.001"), []).count() == 0
