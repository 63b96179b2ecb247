"""Ids and texts equal those of the sentencepiece library."""

import random

import pyarrow as pa
import pytest
import sentencepiece

from clickstar.llm import subwords

# Made-up texts: runs of spaces, the model's own space sign, control characters, names of special tokens, unknown signs.
ODD = [None, "", " ", "a", "a" * 500, " " * 40 + "the", "x" + " " * 31, "▁a ▁", "<s></s><unk><0x41>", "\x00\n\t\r\n", "日本語 𝒳𝒳 é é",
       "aaaa  aaaa", "== -- ## 1234567", "Straße, naïve　café !", "а и б " * 50]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=subwords.model_path(None))


def random_texts(n):
    rng = random.Random(5)
    parts = ["a", "b", "th", "ing", "er", "e", " ", "  ", " ", "\n", "é", "▁", "日", "𝒳", "0", "=", "T", "И", "с", "<s>", "'s", ".", "ll"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(n)]


def test_round_trip_through_spark(spark, library):
    texts = ODD + random_texts(400) + ODD
    docs = spark.createDataFrame([(i, t, "kept", [i]) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, other string, ids array<bigint>").repartition(3)
    coded = subwords.encode_texts(docs)
    found = subwords.decode_ids(coded).collect()
    assert len(found) == len(texts)
    at_once = subwords.encode_texts(docs, decoded=True).select("doc_id", "ids", "decoded").collect()
    assert sorted(at_once) == sorted((r["doc_id"], r["ids"], r[-1]) for r in found)
    for r in found:
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") + [library.eos_id()]
        assert r["decoded"] == library.decode(r["ids"]) == (texts[r["doc_id"]] or "").replace("▁", " ")


def test_no_rows_and_no_end(spark, library):
    docs = spark.createDataFrame([(1, "to be")], "doc_id int, text string")
    assert subwords.encode_texts(docs, end=False).first()["ids"] == library.encode("to be")
    assert subwords.decode_ids(subwords.encode_texts(docs.limit(0))).collect() == []
    assert subwords.decode_ids(spark.createDataFrame([(None,)], "ids array<int>")).first()["decoded"] is None


def test_decoding_any_ids(library):
    model, rng = subwords.piece_model(subwords.model_path(None)), random.Random(3)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(262), rng.randrange(3, 259)]) for _ in range(rng.randint(1, 8))]
        assert model.decode(subwords.np.array(ids, "int32")) == library.decode(ids), ids


def test_long_stretch_without_spaces(library):
    text = "".join(random.Random(2).choices("abcdest", k=5000))
    assert subwords.piece_model(subwords.model_path(None)).encode(pa.array([text]))[0].tolist() == library.encode(text)
