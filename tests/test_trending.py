"""Trending scores from a stream equal a plain sum over clicks, however the deliveries are cut into runs."""

import datetime as dt
import os
import random
import shutil

import pytest

from clickstar.sources.current_table import part_numbers, read_batches
from clickstar.streaming import trending

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_deliveries():
    """Clicks on five links, link 4 on the first day only; some come again later or have no link."""
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 1, 1, 2, 3, None]), START + dt.timedelta(seconds=rng.randrange(10 * 86_400))) for i in range(400)]
    rows += [(1000 + i, 4, START + dt.timedelta(hours=i)) for i in range(12)]
    rows += [(key, 3, at + dt.timedelta(days=rng.randint(0, 4), seconds=1)) for key, _, at in rng.sample(rows, 80)]
    return sorted(rows + rows[:5], key=lambda r: r[2])


def plain_scores(rows, half_life, least):
    first = {}
    for key, link, at in rows:
        first.setdefault(key, (link, at))
    found, end = {}, START + dt.timedelta(days=1)
    while end <= rows[-1][2]:
        for link in range(5):
            score = sum(0.5 ** ((end - at).total_seconds() / 3600 / half_life) for x, at in first.values() if x == link and at < end)
            if score >= least:
                found[((end - dt.timedelta(days=1)).date(), link)] = pytest.approx(score, rel=1e-9)
        end += dt.timedelta(days=1)
    return found


@pytest.mark.parametrize("cuts, half_life, least", [([], 24, 1), ([150, 151, 300], 24, 2), ([200], 2.5, 0.01)])
def test_scores(spark, scratch, cuts, half_life, least):
    rows = made_up_deliveries()
    feed, table, checkpoint = (os.path.join(scratch, x) for x in ("feed", "table", "checkpoint"))
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], "clickfactkey long, linkkey long, loaded_at timestamp").write.mode("append").parquet(feed)
        found = trending.stream_trending_links(spark, feed, table, checkpoint, half_life, least).collect()
    assert {(r["score_date"], r["linkkey"]): r["score"] for r in found} == plain_scores(rows, half_life, least)
    assert len(found) == len({(r["score_date"], r["linkkey"]) for r in found})
    if half_life < 3:  # the link that went idle has left the state
        scores = os.path.join(table, "scores")
        last = max(part_numbers(spark, scores, "batch="))
        assert 4 not in {r["linkkey"] for r in read_batches(spark, scores, trending.SCORES, last - 1).collect()}


def test_a_batch_is_read_twice_at_most(spark, scratch):
    rows, reads = made_up_deliveries(), spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted), "clickfactkey long, linkkey long, loaded_at timestamp")
    trending.apply_trending_batch(batch, 0, scratch, 24, 1)
    assert reads.value == 2 * len(rows)  # for the newest date, and for each click's first delivery


def test_a_batch_stopped_between_its_tables_is_completed(spark, scratch):
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    # Made-up odd rows: a click without a key comes twice, one without a load time once.
    rows = made_up_deliveries() + [(None, 1, START), (None, 1, START), (5000, 2, None)]
    batch = spark.createDataFrame(rows, "clickfactkey long, linkkey long, loaded_at timestamp")
    trending.apply_trending_batch(batch, 0, whole, 24, 1)
    shutil.copytree(os.path.join(whole, "seen"), os.path.join(stopped, "seen"))
    for _ in range(2):
        trending.apply_trending_batch(batch, 0, stopped, 24, 1)
    for name in ("trending", "scores"):
        first, second = ({(r["score_date"], r["linkkey"]): r["score"] for r in read_batches(
            spark, os.path.join(table, name), trending.SCORES).collect()} for table in (whole, stopped))
        assert first and second == pytest.approx(first, rel=1e-9)
    assert read_batches(spark, os.path.join(stopped, "seen"), trending.SEEN).count() == len({key for key, _, _ in rows})
