"""Shifts in daily clicks equal the best of all possible splits; planted outliers are found."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from clickstar.plans import series
from clickstar.star import Star
from tests.oracle import duck

DAYS_SQL = """WITH c AS (SELECT * FROM factlinkclicks QUALIFY row_number() OVER (PARTITION BY clickfactkey ORDER BY loaded_at DESC) = 1)
SELECT link_natural_key, fulldate, count(*) FROM c JOIN dimlink USING (linkkey) JOIN dimdate USING (datekey)
WHERE link_natural_key IS NOT NULL GROUP BY 1, 2"""


def cost(part):
    """The best whole level of a period, the smaller on a tie, and its squared differences."""
    return min((sum((x - level) ** 2 for x in part), level) for level in range(min(part), max(part) + 1))


def every_split(counts, shortest):
    """All splits of a short series; the best by cost, number of periods and then starts from the last period back."""
    n, found = len(counts), []
    for k in range(max(1, n // shortest)):
        for cuts in itertools.combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            if k and min(b - a for a, b in zip(bounds, bounds[1:])) < shortest:
                continue
            total = sum(10 * cost(counts[a:b])[0] for a, b in zip(bounds, bounds[1:])) + k * cost(counts)[0]
            found.append((total, k, bounds[-2::-1], bounds))
    bounds = min(found)[3]
    return [(a, b, cost(counts[a:b])[1], sum(counts[a:b])) for a, b in zip(bounds, bounds[1:])]


@pytest.mark.parametrize("kind", [np.int64, object])
@pytest.mark.parametrize("n, shortest", [(1, 7), (5, 7), (12, 3), (14, 7), (11, 2)])
def test_periods_equal_the_best_split(kind, n, shortest):
    rng = np.random.default_rng(n)
    counts = np.concatenate((rng.integers(0, 4, (12, n)), rng.integers(0, 2, (12, n)) * 9, np.zeros((1, n), int), np.arange(n)[None] // 4))
    found = {}
    for row, *period in sorted(zip(*series.best_periods(counts.astype(kind), shortest))):
        found.setdefault(int(row), []).append(tuple(map(int, period)))
    for row, own in enumerate(counts.tolist()):
        assert found[row] == every_split(own, shortest)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_of_links_cover_their_series(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    clicks = {}
    for link, day, n in duck(path).execute(DAYS_SQL).fetchall():
        clicks.setdefault(link, {})[day] = n
    first, last = min(map(min, clicks.values())), max(map(max, clicks.values()))
    calendar = sorted({d for d, in duck(path).execute("SELECT fulldate FROM dimdate").fetchall() if first <= d <= last})
    found = {}
    for r in series.link_click_shifts(spark, path).collect():
        found.setdefault(r["link_natural_key"], []).append(tuple(r)[1:])
    assert found.keys() == clicks.keys()
    for link, periods in found.items():
        days = [d for start, end, *_ in sorted(periods) for d in calendar if start <= d <= end]
        assert days == calendar
        for start, end, level, n in periods:
            own = [clicks[link].get(d, 0) for d in calendar if start <= d <= end]
            assert (level, n) == (cost(own)[1], sum(own)) and len(own) >= 7


def made_up_star(spark, data_dir, counts):
    """A star whose one campaign has the given clicks per day from 2024-01-01 on."""
    star = Star.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    facts, key = [], 0
    for i, n in enumerate(counts):
        day = dt.date(2024, 1, 1) + dt.timedelta(i)
        facts += [(key + k, int(f"{day:%Y%m%d}"), 1, dt.datetime(2024, 7, 1)) for k in range(n)]
        key += n
    given = spark.createDataFrame(facts, "clickfactkey bigint, datekey int, campaignkey bigint, loaded_at timestamp")
    raw = star.table("factlinkclicks")
    full = raw.limit(0).unionByName(given, allowMissingColumns=True)
    frames = {name: star.table(name) for name in ("dimdate", "dimcampaign")} | {"factlinkclicks": full.select(*raw.columns)}
    return Star.from_frames(spark, frames)


def test_planted_outliers_are_found(spark, data_dir):
    counts = [10 + i // 10 + (20 if i % 7 == 5 else 0) for i in range(56)]
    counts[20], counts[40] = 60, 0
    got = series.campaign_weekly_outliers(spark, made_up_star(spark, data_dir, counts)).collect()
    assert len(got) == 56
    assert {r["date"] for r in got if r["is_outlier"]} == {dt.date(2024, 1, 21), dt.date(2024, 2, 10)}


def test_short_series_have_no_outliers(spark, data_dir):
    got = series.campaign_weekly_outliers(spark, made_up_star(spark, data_dir, [1, 90, 1, 0, 3])).collect()
    assert [(r["clicks"], r["trend"], r["is_outlier"]) for r in sorted(got, key=lambda r: r["date"])] == [
        (n, None, False) for n in (1, 90, 1, 0, 3)]
