"""Token pieces equal the tokenizer's own ids; packing keeps every capacity and wastes little."""

import os
import zlib

import numpy as np
import pytest

from clickstar.llm import packing

ODD = ["Ünïcode’s don't  x3D Áé ß 'S 12ab--c\x85d   İstanbul", "", None, "日本語 text!!\x0b\x0cz <|endoftext|> a", " \n ", "x" * 30_000, "ok ok", "T\u0308 J\u030c aT\u0308b H\u0331 W\u030a Y\u030a"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_hold_the_tokenizers_ids(spark, data_dir, tokenizer):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id bigint, text string"))
    found = {}
    for r in packing.token_pieces(docs, tokens=512, keep_ids=True).collect():
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        found.setdefault(r["doc_id"], {})[r["piece"]] = (r["start"], r["ids"])
    for r in docs.collect():
        want = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        pieces = [found[r["doc_id"]][i] for i in range(len(found[r["doc_id"]]))]
        assert [x for _, ids in pieces for x in ids] == want
        assert [s for s, _ in pieces] == [*range(0, len(want), 512)]


@pytest.mark.parametrize("capacity", [
    packing.Capacity(100), packing.Capacity(100, documents=3, weights=(1, 1, 0)),
    packing.Capacity(100, attention=4000, weights=(1, 0, 1)), packing.Capacity(100, 4, 10_000, (1, 0.5, 0.5)),
])
def test_no_capacity_is_exceeded(capacity):
    lengths = np.random.default_rng(1).integers(1, 61, 3000)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in range(sequence.max() + 1):
        at = np.flatnonzero(sequence == s)
        at = at[np.argsort(offset[at])]
        assert len(at) and (offset[at] == np.cumsum(lengths[at]) - lengths[at]).all()
        assert lengths[at].sum() <= 100 and len(at) <= (capacity.documents or 1e9)
        assert (lengths[at] ** 2).sum() <= (capacity.attention or 1e9)
    if capacity == packing.Capacity(100):
        assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def plain_best_fit(lengths, capacity):
    """What each sequence holds of every bounded capacity when every piece looks at every sequence."""
    limit = [capacity.tokens, capacity.documents, capacity.attention]
    held = []  # sequences with equal bounded sums are as good as each other, whatever else they hold
    for n in sorted(map(int, lengths), reverse=True):
        best, at = None, None
        for i, used in enumerate(held):
            left = [m and m - u - x for m, u, x in zip(limit, used, (n, 1, n * n))]
            if all(x is None or x >= 0 for x in left):
                norm = sum((w * x / m) ** 2 for w, x, m in zip(capacity.weights, left, limit) if m)
                if best is None or norm < best:
                    best, at = norm, i
        if at is None:
            held.append((0, 0, 0))
            at = -1
        held[at] = tuple(u + x for u, x in zip(held[at], (n, 1, n * n)))
    return bounded(held, capacity)


def bounded(held, capacity):
    limit = [capacity.tokens, capacity.documents, capacity.attention]
    return sorted(tuple(x for x, m in zip(sums, limit) if m) for sums in held)


@pytest.mark.parametrize("capacity", [
    packing.Capacity(100), packing.Capacity(100, documents=3, weights=(1, 0.7, 0)), packing.Capacity(100, 5, 3900, (1, 0.31, 0.57)),
    packing.balanced_capacity(100),
])
def test_every_piece_goes_where_it_fits_best(capacity):
    lengths = np.random.default_rng(2).integers(1, 61, 400)
    sequence, _ = packing.best_fit(lengths, capacity)
    held = [lengths[sequence == s] for s in range(sequence.max() + 1)]
    sums = [(int(x.sum()), len(x), int((x * x).sum())) for x in held]
    assert bounded(sums, capacity) == plain_best_fit(lengths, capacity)


def test_more_constraints_cost_no_sequence():
    lengths = np.minimum(np.random.default_rng(3).lognormal(5, 1.2, 5000).astype(int) + 1, 2048)
    used = [packing.best_fit(lengths, c)[0].max() for c in (packing.Capacity(2048), packing.balanced_capacity(2048))]
    assert used[1] <= used[0]


def test_packed_rows_keep_their_columns(spark):
    pieces = spark.createDataFrame([(1, 0, 0, 2048, "a", 3), (2, 0, 0, 1, "b", 3), (2, 0, 0, 1, "b", 3)],
                                   "doc_id bigint, piece int, start bigint, length bigint, note string, offset int")
    rows = packing.pack(spark, pieces).collect()
    assert sorted((r["doc_id"], r["note"], r["offset"]) for r in rows) == [(1, "a", 0), (2, "b", 0), (2, "b", 1)]
    assert packing.pack(spark, pieces.limit(0)).count() == 0
