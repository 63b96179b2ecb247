"""Targets, rates and rounded copies of a source mix."""

import os
import re

import numpy as np
import pytest

from clickstar.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1), most=3.0):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 10, None: 500}, {"a": 0, "b": 5}, {"z": 7}, {"a": 1, "B": 1, "é": 100, "": 10_000},
])
def test_targets_are_shared_again_until_none_is_above_its_bound(spark, sizes):
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.target_words(spark, sources).collect()}
    want = slow_targets(sizes)
    assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s]) for s in want)


def test_mix_comes_near_its_targets(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    rows = mixing.mix_sources(spark, docs).collect()
    again = mixing.mix_sources(spark, docs.repartition(5)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert all(r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"] for r in rows)
    taken, target, largest = {}, {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest.get(r["source"], 0), r["size"])
    assert all(abs(taken[s] - target[s]) <= max(0.02 * target[s], largest[s] / 10) for s in taken)
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").limit(200).collect()}
    sizes = {r["doc_id"]: r["size"] for r in rows}
    assert all(sizes[i] == len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items())


def bisected(f, goal, low=-60.0, high=60.0):
    """Where the increasing function ``f`` reaches ``goal``."""
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if f(middle) < goal else (low, middle)
    return (low + high) / 2


def slow_tilts(words, target, most, slack):
    """Meet one constraint after another until all hold."""
    source, tilt = np.zeros(len(words)), np.zeros(words.shape[1])
    give = slack * words.sum()
    for _ in range(400):
        for s in range(len(words)):
            source[s] = bisected(lambda x: (words[s] * np.minimum(most, np.exp(x + tilt))).sum(), target[s])
        for k in range(len(tilt)):
            tilt[k] = bisected(lambda x: (words[:, k] * np.minimum(most, np.exp(source + x))).sum() + give * x, words[:, k].sum())
    return tilt, np.minimum(most, np.exp(source[:, None] + tilt))


@pytest.mark.parametrize("words, target", [
    ([[900, 100, 0], [50, 400, 50], [10, 20, 470]], [700, 400, 900]),
    ([[900, 100, 0], [0, 10, 90], [300, 300, 300]], [1000, 300, 600]),  # the second gives all it can
    ([[0, 0, 500], [500, 0, 0], [0, 0, 0]], [900, 100, 0]),  # lengths contradict the sources
])
def test_rates_equal_those_of_a_plain_solver(spark, words, target):
    words, target = np.array(words, float), np.array(target, float)
    sources = spark.createDataFrame([(t, w) for t, w in zip(target.tolist(), words.tolist())], "target double, words array<double>")
    tilt = mixing.length_tilts(sources, 3, 3.0, slack=0.05)
    rates, _ = mixing.tilted_rates(words, target, tilt, 3.0)
    want_tilt, want = slow_tilts(words, target, 3.0, 0.05)
    assert tilt == pytest.approx(want_tilt, abs=1e-4)
    assert rates[words > 0] == pytest.approx(want[words > 0], abs=1e-3)
    assert (rates * words).sum(axis=1) == pytest.approx(target)


def test_mix_keeps_the_lengths_of_the_corpus(spark):
    docs = spark.createDataFrame([(i, "w " * (2000 if (i % 10 < 7) == (i % 2 == 0) else 20), "ab"[i % 2]) for i in range(600)],
                                 "doc_id int, text string, source string")
    rows = mixing.mix_sources(spark, docs, weights=(3, 1)).collect()
    size, taken = (sum(r[c] for r in rows if r["size"] == 2000) for c in ("size", "taken"))
    short, short_taken = (sum(r[c] for r in rows if r["size"] == 20) for c in ("size", "taken"))
    assert taken == pytest.approx(size, rel=0.02) and short_taken == pytest.approx(short, rel=0.2)


@pytest.mark.parametrize("rate", [0.0, 0.3, 1.0, 1.37, 2.999, 3.0])
def test_short_documents_make_up_for_long_ones(rate):
    sizes = np.array([5000, 900, *range(400, 0, -4), 0, 0])
    copies = mixing.rounded_copies(sizes, np.full(len(sizes), rate))
    assert abs((copies * sizes).sum() - rate * sizes.sum()) <= max(10, 0.001 * rate * sizes.sum())
    assert ((copies == np.floor(rate)) | (copies == np.ceil(rate)) | (sizes == 0)).all() and not copies[-2:].any()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "a", 1), (3, "one two", None, 1), (3, "one two", None, 1), (4, "w " * 200_000, "a", 1)],
                                 "doc_id int, text string, source string, size int")
    got = {(r["doc_id"], r["size"], r["source_size"]) for r in mixing.mix_sources(spark, docs).collect()}
    assert got == {(1, 0, 4), (2, 0, 200_000), (3, 2, 4), (4, 200_000, 200_000)}
    assert mixing.mix_sources(spark, docs.limit(0)).count() == 0
