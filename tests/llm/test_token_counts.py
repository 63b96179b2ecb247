"""Edited counts equal a count of the edited text from scratch."""

import os
import random

import pytest
from pyspark.sql import functions as F

from clickstar.llm import token_counts as T


@pytest.fixture(scope="module")
def count():
    return T.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_segments_have_the_tokens_of_the_whole(count):
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices(["word", " ", "\n", "  ", "\t", "é", "12", "'s", "\u00a0", "\u2003", "\x1c", "!?", "\u3000"], k=rng.randint(0, 200)))
        parts = T.segments(text, 5)
        assert "".join(parts) == text and sum(map(count, parts)) == count(text)


def test_random_edits(count):
    rng = random.Random(2)
    pieces = ["word", " ", "\n", "  ", "é", "12", "'s", "!?", "longer words"]
    for _ in range(150):
        text = "".join(rng.choices(pieces, k=rng.choice([0, 1, 30, 200])))
        tree = T.grow([(len(p), count(p)) for p in T.segments(text, 16)])
        for _ in range(6):
            start = rng.randint(0, len(text))
            stop = rng.choice([start, min(len(text), start + rng.randint(0, 60))])
            insert = "".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 40])))
            want = text[:start] + insert + text[stop:]
            text, tree, _ = T.edit(text, tree, start, stop, insert, count, 16)
            assert text == want and tree.chars[1] == len(want) and tree.tokens[1] == count(want)


def test_only_touched_segments_are_encoded(count):
    text = "some words here " * 20_000
    tree = T.grow([(len(p), count(p)) for p in T.segments(text)])
    _, after, encoded = T.edit(text, tree, 100_000, 100_004, "other", count)
    assert encoded < 3 * T.SEGMENT + 100 and after.chars[1] == len(text) + 1


def test_frames(spark, count):
    rows = [(1, None), (2, ""), (3, "a b c"), (4, "x y " * 50_000), (3, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("tokens", F.lit("clash"))
    counted = T.count_tokens(docs).withColumn("edits", F.when(F.col("doc_id") != 3, F.array(F.struct(
        F.lit(0).alias("start"), F.lit(1).alias("stop"), F.lit("new start").alias("insert")))))
    for r in T.apply_edits(counted).collect():
        text = dict(rows)[r["doc_id"]] or ""
        want = text if r["doc_id"] == 3 else "new start" + text[1:]
        assert (r["text"] or "") == want and r["tokens"] == count(want) and r["tokens_before"] == count(text)
    assert T.apply_edits(counted.limit(0)).count() == 0
