"""The random field: exact marginals, held-out accuracy, code-switched and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm import language
from clickstar.llm.queries import document_languages


def slow_marginals(local, transitions):
    step, n = np.exp(transitions), len(local)
    ahead, behind, message = np.zeros_like(local), np.ones_like(local), np.ones(local.shape[1])
    for t in range(n):
        message = (message @ step) * local[t]
        ahead[t] = message = message / message.sum()
    for t in range(n - 2, -1, -1):
        behind[t] = step @ (local[t + 1] * behind[t + 1])
        behind[t] /= behind[t].sum()
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True)


def test_marginals_match_a_plain_forward_backward_pass():
    rng = np.random.default_rng(0)
    counts, transitions = np.array([0, 150, 1, 49, 0, 64, 128, 1000]), rng.normal(size=(3, 3))
    local = rng.random((int(counts.sum()), 3))
    got, _ = language.marginals(local, counts, transitions)
    want = np.concatenate([slow_marginals(x, transitions) for x in np.split(local, np.cumsum(counts)[:-1]) if len(x)])
    assert np.allclose(got, want)


@pytest.fixture(scope="module")
def model():
    english = ["the house and the garden with this thing that was there", "it is the best of all the other things we think"]
    german = ["das haus und der garten mit dem ding das nicht schlecht war", "ich glaube dass die schönste zeit noch kommen wird"]
    return language.fit(english * 20 + german * 20, ["en"] * 40 + ["de"] * 40, steps=20)


def test_code_switched_text_comes_out_in_runs(spark, model):
    docs = spark.createDataFrame([(1, "this is the house with the garden ich glaube nicht dass das haus noch kommen wird", 0)],
                                 "doc_id bigint, text string, score int")
    row = language.label_languages(spark, docs, model).first()
    assert [s["lang"] for s in row["segments"]] == ["en", "de"]
    assert 5 <= row["segments"][0]["words"] <= 9 and row["lang"] == "de"


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "123 --- 4,5"), (4, "the " * 300_000), (4, "the thing"), (5, "\x00 ß")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {(r["doc_id"], r["lang"]) for r in language.label_languages(spark, docs, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "en")} <= got
    assert language.label_languages(spark, docs.limit(0), model).count() == 0


def test_nothing_to_learn_from():
    model = language.fit([], [])
    assert model.languages == ["und"]
    assert language.fit(["a b"], ["en"]).languages == ["en"]


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    held = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right, scores = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score")).first()
    assert right > 0.97 and 0 < scores <= 1
