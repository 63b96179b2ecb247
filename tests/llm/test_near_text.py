"""SimHash fingerprints and links against brute force."""

import random

import pytest
import xxhash

from clickstar.llm.components import connected_components
from clickstar.llm.near_text import fingerprint, fingerprint_links, near_duplicates, ring_chains


def slow_fingerprint(text, k=3):
    words = text.lower().split() if text.isascii() else text.encode().lower().decode().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for x, y in links:
        a, b = find(x), find(y)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "Two WORDS", "É a É a é", *(" ".join(rng.choices("a b C d é".split(), k=n)) for n in range(1, 40))]
    assert [fingerprint(t.encode()) for t in texts] == [slow_fingerprint(t) for t in texts]


@pytest.mark.parametrize("segments", [3, 5, 7])
def test_every_pair_within_two_bits_has_a_chain_within_budget(segments):
    rng = random.Random(2)
    chains = ring_chains(2, segments)
    for _ in range(3000):
        diff = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 2)))
        assert any(all((diff & mask).bit_count() <= budget for mask, budget in chain) for chain in chains)


@pytest.mark.parametrize("crowded", [0, 5, 2000])
def test_links_join_what_brute_force_joins(spark, crowded):
    rng = random.Random(3)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(8):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.add(base - (1 << 64) if base >> 63 else base)
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in values], "value bigint")
    links = fingerprint_links(frame, 2, crowded=crowded)
    rows = [tuple(r) for r in links.collect()]
    close = [(x, y) for i, x in enumerate(values) for y in values[i + 1:] if ((x ^ y) & (2 ** 64 - 1)).bit_count() <= 2]
    assert all(((x ^ y) & (2 ** 64 - 1)).bit_count() <= 2 for x, y in rows)
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    want = groups(close, values)
    assert {v: found.get(v, v) for v in values} == want


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200)]
    links += [(300, 300), (7, 7)] + links[:5]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(
        spark, spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    want = groups(links, {n for x in links for n in x})
    assert got == {n: c for n, c in want.items() if n != 300}


def test_odd_rows_and_clashing_columns(spark):
    copy = "The quick brown fox jumps over the lazy dog near the old mill by the river"
    rows = [(5, None, "x"), (9, "", "y"), (3, " \n", "z"), (1, copy, None), (2, copy.upper(), ""), (2, copy, ""), (7, "word " * 100_000, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(spark, docs).collect())
    assert got == [(1, 1), (2, 1), (2, 1), (3, 3), (5, 3), (7, 7), (9, 3)]
    assert near_duplicates(spark, docs.limit(0)).count() == 0
