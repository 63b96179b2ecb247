"""The draw by likeness equals a plain computation of gains, weights, scores and ranks."""

import hashlib
import math
import random
import re
import zlib

import pytest

from clickstar.llm import target_draw

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, least, longest, buckets):
    counts = {}
    for name, texts in (("s", [t for _, t in docs]), ("t", target)):
        counts[name] = [0] * buckets
        for text in texts:
            for f in features(text, longest)[1]:
                counts[name][zlib.crc32(f.encode()) % buckets] += 1
    s, t = counts["s"], counts["t"]
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        words, own = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in own)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([len(words) < least, -(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))), i is None, i or 0, len(own), weight, i])
    rows.sort(key=lambda r: r[:6])
    k = sum(not r[0] for r in rows) * percent // 100
    return sorted([(r[6], r[4], r[5], -r[1], n + 1 if n < k else None) for n, r in enumerate(rows)], key=str)


@pytest.mark.parametrize("longest, percent", [(1, 10), (1, 100), (3, 35)])
def test_equals_plain_computation(spark, longest, percent):
    rng = random.Random(longest)
    words = ["The", "a", "Zebra", "über", "x1", "日本", "b-c", "d_e", "\x00", "É", " ", "fish"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "many words " * 5000), (None, "a fish " * 9), (None, "a fish " * 9), (7, docs[7][1]), (7, "the a " * 8)]
    target = ["a fish", None, "über Fish fish"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, rank int").repartition(4)
    found = target_draw.draw_like(spark, frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent,
                                  least_words=8, longest=longest, buckets=50)
    assert sorted(map(tuple, found.collect()), key=str) == plain_draw(docs, target, percent, 8, longest, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert target_draw.draw_like(spark, docs, docs).collect() == []
    some = spark.createDataFrame([(i, "word " * 30) for i in range(20)], "doc_id bigint, text string")
    found = target_draw.draw_like(spark, some, docs)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2]


def test_keys_with_many_ties(spark):
    rows = spark.range(5000).selectExpr("id % 7 AS a", "id % 3 AS b")
    want = sorted((i % 7, i % 3) for i in range(5000))
    assert [target_draw.kth_key(rows, ["a", "b"], k) for k in (1, 2500, 5000)] == [want[0], want[2499], want[4999]]
