"""Frequent label combinations: clicks with the same labels are counted together before any combination is."""

import os
from collections import Counter
from itertools import combinations

import pytest

from clickstar.plans import profiles
from clickstar.star import Star


@pytest.mark.parametrize("least", [3.0, 20.0, 100.0])
def test_combinations_equal_a_plain_count(spark, data_dir, monkeypatch, least):
    stored = []
    write = profiles.write_shared
    monkeypatch.setattr(profiles, "write_shared", lambda *args: stored.append(write(*args)) or stored[-1])
    folder = os.path.join(data_dir, "sf0.001")
    got = {tuple(r)[:8]: (r["clicks"], r["lift"]) for r in profiles.frequent_click_profiles(spark, folder, least).collect()}
    clicks = [tuple(r) for r in profiles.labelled_clicks(Star.of(spark, folder)).collect()]
    assert stored[0].count() == len(set(clicks))
    counts = Counter()
    for labels, times in Counter(clicks).items():
        held = [i for i, label in enumerate(labels) if label is not None]
        for size in range(1, len(held) + 1):
            for chosen in combinations(held, size):
                counts[tuple(label if i in chosen else None for i, label in enumerate(labels))] += times
    want = {}
    for labels, times in counts.items():
        held = [i for i, label in enumerate(labels) if label is not None]
        if len(held) > 1 and times * 100 >= least * len(clicks):
            lift = times / len(clicks)
            for i in held:
                lift /= counts[tuple(label if k == i else None for k, label in enumerate(labels))] / len(clicks)
            want[labels] = (times, pytest.approx(lift))
    assert got == want
