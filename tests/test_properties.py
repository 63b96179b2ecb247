"""Core operators against brute-force Python on generated deliveries (with repeats and NULLs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstar.operators.dedup import latest_per_key, upsert_latest
from clickstar.operators.paging import ranked
from clickstar.operators.ranking import dense_positions

SCHEMA = "k bigint, v bigint, tag string, loaded_at timestamp"
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Deliveries: (key, value, tag, load offset in hours); equal (key, load time) rows are made identical.
deliveries = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(-3, 3)),
                                st.one_of(st.none(), st.sampled_from(["", "a", "A "])), st.integers(0, 5)),
                      min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(raw):
    first = {}
    for k, v, tag, h in raw:
        first.setdefault((k, h), (k, v, tag, BASE + dt.timedelta(hours=h)))
    return [first[(k, h)] for k, _, _, h in raw]


def _latest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[3] > best[r[0]][3]:
            best[r[0]] = r
    return best


def _as_dict(df):
    return {r.k: (r.k, r.v, r.tag, r.loaded_at.replace(tzinfo=dt.timezone.utc)) for r in df.collect()}


@SETTINGS
@given(raw=deliveries)
def test_latest_per_key_matches_brute_force(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = latest_per_key(df, "k").collect()
    assert len(got) == len({r[0] for r in rows})
    assert _as_dict(latest_per_key(df, "k")) == _latest(rows)


@SETTINGS
@given(raw=deliveries, cut=st.integers(0, 5))
def test_upsert_equals_one_shot(spark, raw, cut):
    rows = _rows(raw)
    early = [r for r in rows if r[3] < BASE + dt.timedelta(hours=cut)]
    late = [r for r in rows if r[3] >= BASE + dt.timedelta(hours=cut)]
    target = latest_per_key(spark.createDataFrame(early, SCHEMA), "k")
    batch = spark.createDataFrame(late, SCHEMA)
    merged = upsert_latest(target, batch, "k")
    assert _as_dict(merged) == _latest(rows)
    assert _as_dict(upsert_latest(merged, batch, "k")) == _latest(rows)


@SETTINGS
@given(counts=st.lists(st.integers(0, 4), min_size=0, max_size=40))
def test_dense_positions_match_sorted_order(spark, counts):
    data = [(i, c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(data, "linkkey bigint, clicks bigint").repartition(4)
    got = [(r["rank"], r.linkkey) for r in dense_positions(spark, df, ranked("clicks", "linkkey")).collect()]
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(data, key=lambda t: (-t[1], t[0])))]
    assert got == want
