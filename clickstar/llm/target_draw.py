"""Drawing the documents that look most like a target collection, by importance resampling.

Texts are seen as bags of hashed word runs. How much more frequent a bucket is in
the target than in the documents gives its gain; a document's weight is the sum of
its features' gains. With Gumbel noise added to the weights, the highest scores
are a random draw without replacement whose odds follow the weights.

The draw is a distributed quickselect: random pivots split the score range, one
counting pass tells between which two the last drawn document lies, and only that
part is looked at again. Just the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.ranking import dense_positions
from clickstar.session import write_shared

PIVOTS = 16
# A-Z become lower case; other ASCII characters that are no letters or digits separate words.
LETTERS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A else 0x20
                for b in range(256))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(words of all texts one after another, each word's row)``; NULL has none."""
    kind = texts.type
    valid, offsets, data = texts.buffers()
    spaced = pa.Array.from_buffers(kind, len(texts), [valid, offsets, pa.py_buffer((data or b"") and data.to_pybytes().translate(LETTERS))],
                                   offset=texts.offset)
    lists = pc.ascii_split_whitespace(pc.fill_null(spaced, ""))
    rows = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), rows[full.to_numpy(zero_copy_only=False)]


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bucket and row of each feature, words per row)``: runs of up to ``longest`` words, by CRC-32."""
    words, rows = _words(texts)
    runs, found, found_rows = words, [], []
    for n in range(longest):
        inside = rows[n:] == rows[:len(rows) - n] if n else np.ones(len(rows), bool)
        if n:
            runs = pc.binary_join_element_wise(runs.slice(0, len(inside)), words.slice(n), " ")
        coded = runs.filter(pa.array(inside)).dictionary_encode()
        crc = np.fromiter((zlib.crc32(w.encode()) % buckets for w in coded.dictionary.to_pylist()), np.int64)
        found.append(crc[coded.indices.to_numpy()])
        found_rows.append(rows[:len(inside)][inside])
    return np.concatenate(found), np.concatenate(found_rows), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; every task sends one row per bucket at most."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_features(batch.column(0), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"]] = sums["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the logarithm of its smoothed share in the target over that in the corpus, floored."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def text_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` per row of ``docs(doc_id, text)``."""
    def run(batches):
        for batch in batches:
            buckets, rows, words = _features(batch.column(1), longest, len(gains))
            weight = np.zeros(batch.num_rows, np.int64)
            np.add.at(weight, rows, gains[buckets])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(np.bincount(rows, minlength=batch.num_rows)), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, settled by ``seed`` and ``doc_id`` alone; NULL counts as an empty identifier."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def kth_key(rows: DataFrame, key: list[str], k: int) -> tuple:
    """The ``k``-th smallest (from 1) of ``rows``' composite keys, BIGINT columns without NULLs.

    Each round takes random keys of the remaining range as pivots and counts the
    keys below and at each of them, so ties need no special care.
    """
    whole = F.struct(*key)
    at = lambda pivot: F.struct(*[F.lit(v).cast("bigint").alias(c) for v, c in zip(pivot, key)])
    before, rest = 0, rows.select(*key)
    for turn in range(10_000):
        pivots = sorted({tuple(r) for r in rest.orderBy(F.xxhash64(F.lit(turn), *key)).limit(PIVOTS).collect()})
        counts = rest.agg(*[F.count_if(whole < at(p)) for p in pivots], *[F.count_if(whole == at(p)) for p in pivots]).first()
        below, equal = counts[:len(pivots)], counts[len(pivots):]
        low = high = None
        for pivot, less, same in zip(pivots, below, equal):
            if before + less < k <= before + less + same:
                return pivot
            if before + less + same < k:
                low = pivot, less + same
            elif high is None:
                high = pivot
        if low:
            before, rest = before + low[1], rest.where(whole > at(low[0]))
        if high:
            rest = rest.where(whole < at(high))
    raise ValueError(f"there is no key number {k}")


def draw_like(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
              longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more words, by likeness to ``target(text)``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row of
    ``docs(doc_id, text)``; drawn rows have ranks 1, 2, 3, ... by falling score, ties
    going to the smaller doc_id and rows without doc_id coming last, and others a NULL
    rank. NULL and empty texts have no features and weigh 0. Repeated rows are drawn
    one by one. An empty target leaves every bucket to the corpus' own share.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    score = F.col("weight") + noise(F.col("doc_id"), seed)
    scored = write_shared(text_weights(docs, gains, longest).withColumn("score", score), spark, "scores")
    k = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("bigint").alias("rank")
    if not k:
        return scored.select(*columns, undrawn)
    key = ["falling", "unnamed", "named", "features"]
    scored = scored.withColumns({"falling": -F.col("score"), "unnamed": F.col("doc_id").isNull().cast("bigint"),
                                 "named": F.coalesce("doc_id", F.lit(0)), "features": F.col("n_features")})
    last = kth_key(scored.where(F.col("n_words") >= least_words), key, k)
    drawn = (F.col("n_words") >= least_words) & (F.struct(*key) <= F.struct(*[F.lit(v).cast("bigint").alias(c) for v, c in zip(last, key)]))
    ranked = dense_positions(spark, scored.where(drawn).select(*columns, *key), [F.col(c) for c in key])
    # Equal rows may share the last drawn key; just as many as needed are taken.
    return scored.where(~drawn).select(*columns, undrawn).unionByName(
        ranked.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank")))
