"""Exact deduplication: groups, weak digests, and a feed that goes on after a stop."""

import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickstar.llm import exact_text

ROWS = [(1, "a"), (2, "a"), (9, "a "), (3, None), (4, ""), (5, "É"), (6, "E\u0301"), (7, "x" * 500_000), (8, "x" * 500_000), (8, "x" * 500_000)]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_groups_of_equal_bytes(spark):
    docs = spark.createDataFrame([(i, t, "k") for i, t in ROWS], "doc_id int, text string, digest string")
    assert sorted(map(tuple, exact_text.exact_duplicates(spark, docs).collect())) == expected(ROWS)
    assert exact_text.exact_duplicates(spark, docs.limit(0)).count() == 0


def test_rows_without_doc_id(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (None, "b")], "doc_id int, text string")
    got = exact_text.exact_duplicates(spark, docs).drop("digest").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1, 3, True), *[(None, 1, 3, None)] * 2, (None, None, 1, None)], key=str)


@pytest.mark.parametrize("weak", [lambda t: F.lit("same"), lambda t: F.length(t).cast("string")])
def test_texts_that_share_a_digest_stay_apart(spark, weak):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string")
    got = sorted(tuple(r)[:4] for r in exact_text.exact_duplicates(spark, docs, digest=weak).collect())
    assert got == [r[:4] for r in expected(ROWS)]


def test_state_outlives_a_stop(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string")
    feed, table, checkpoint = (os.path.join(scratch, x) for x in ("feed", "table", "checkpoint"))
    exact_text.arrivals(docs.where("doc_id < 4")).write.parquet(feed)
    exact_text.follow_arrivals(spark, feed, table, checkpoint)
    exact_text.arrivals(docs.where("doc_id >= 4")).write.mode("append").parquet(feed)
    exact_text.follow_arrivals(spark, feed, table, checkpoint, files_per_batch=1)
    got = {r["digest"]: (r["keep_id"], r["group_size"]) for r in exact_text.seen_digests(spark, table).collect()}
    assert got == {sha: (keep, size) for _, keep, size, _, sha in expected(ROWS)}
