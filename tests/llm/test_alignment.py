"""Groups, links and their corpus-wide counts equal a plain comparison of every pair of tokens."""

import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickstar.llm import alignment, subwords

# Made-up texts: white space of many kinds, special tokens as plain text, signs that only one vocabulary knows.
TEXTS = [None, "", " ", "the cat", "the cat", "  two  spaces \n\n and lines\t\tx ", "<|endoftext|> <s>", "a▁b", "𝒳 é 日本語 naïve", "it's 12345 don't ==>",
         "aaaaaaaaaaaaaaaaaaaaaaa", "x　y z w \u0085 v", "f(x);\r\n  g();\r\r\n\r end\r", "unhappiness " * 300, "Straßenbahnhaltestelle, &&&***"]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=subwords.model_path(None))
    rows, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text and "▁" not in text:
            line = " " + text
            a, b, at = first.encode(line, add_special_tokens=False), second.encode(text), 0
            sizes = [*map(len, a.tokens)]
            spans = []
            for ids, lengths in ((a.ids, sizes), (b, [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b])):
                at, own = 0, []
                for i, n in zip(ids, lengths):
                    own.append((at, at + n, i))
                    at += n
                assert at == len(line.encode())
                spans.append(own)
            ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
            for low, high in zip([0, *ends], ends):
                groups.append("|".join(",".join(str(i) for s, e, i in own if low <= s and e <= high) for own in spans))
            near = 0
            for s, e, i in spans[0]:
                while spans[1][near][1] <= s:
                    near += 1
                k = near
                while k < len(spans[1]) and spans[1][k][0] < e:
                    links.append((i, spans[1][k][2]))
                    k += 1
            rows.append((len(a.ids), len(b), len(groups), links, ";".join(groups)))
        else:
            rows.append((0, 0, 0, [], ""))
        counts.update({*links})
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(a, b, g, len(links), text, sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
            for a, b, g, links, text in rows]


@pytest.mark.parametrize("made_up", [0, 300])
def test_equals_plain_comparison(spark, made_up):
    rng = random.Random(1)
    parts = ["th", "in", "g", "er", " ", " ", "é", "\n", "\r", ");", "12", "'s", ".", "  ", "An", "日", "&&", "aa", "tion"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(made_up)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, row int").repartition(3)
    found = alignment.count_links(spark, alignment.align_texts(docs)).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in found}
    assert len(found) == len(texts)
    for i, want in enumerate(plain(texts)):
        assert got[i] == want, texts[i]


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "cat"), (1, "cat"), (None, "cat")], "doc_id bigint, text string")
    found = alignment.count_links(spark, alignment.align_texts(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in found) == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert alignment.count_links(spark, alignment.align_texts(docs.limit(0))).collect() == []


def test_memory_beyond_the_result_is_bounded():
    both = alignment.aligner(os.path.join(os.environ["TOKENIZER_DIR"], alignment.FIRST_FILE), subwords.model_path(None))
    rng = random.Random(2)
    # Made-up words: 80,000 different ones, so that they fill several blocks.
    words = pa.array([" " + "".join(rng.choices("aeinorst", k=9)) + str(i) for i in range(80_000)])
    tracemalloc.start()
    found = both.align(words)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(found["groups"]) == len(words) == len(found["n_links"])
    assert peak - held < 100 << 20, (held >> 20, peak >> 20)
