"""Which tokens of two tokenizers stand for the same parts of a text, and how often across a corpus.

Both tokenizers keep a text's bytes, so their tokens are two ways of cutting one
line. Where both cut at the same byte, a group of tokens ends; tokens that overlap
are linked. Most groups are one token of each with the same bytes. A map from the
first vocabulary to the second, made once, names these pairs, and their counts fit
into one number per token of the first vocabulary. Only other pairs, from groups
where the tokenizers differ, are shuffled to be counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.packing import BYTE_SIGNS, gathered
from clickstar.llm.subwords import BLOCK, PieceModel, SPACE, in_portions, model_path, piece_model
from clickstar.session import write_shared

FIRST_FILE = "byte_bpe_50k.json"
# Characters whose equal words are aligned once, and characters whose links are in memory at once.
PORTION, ROWS_PORTION = 4 << 20, 1 << 19
WORDS_AT_ONCE = 500
SHIFT = 32
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space with the word behind it: no token of either tokenizer goes beyond a word's end. A carriage return, which
# tokens may hold after other signs, does not end a word.
WORDS = re.compile(rf"[{WHITE}]*[^{WHITE}]+(?:\r[{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
BLANK = {chr(i) for i in range(0x3001) if re.match(f"[{WHITE}]", chr(i))}
BEYOND = re.compile(rf"[^{WHITE}](?!\r)[{WHITE}]")
MARKS = b",|;"


class Aligner:
    """A byte-level tokenizer file and a piece model, with the tables that both need here."""

    def __init__(self, first: str, second: str):
        from tokenizers import Tokenizer

        # Spark runs a task on each core already; more threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(first)
        self.tokenizer.encode_special_tokens = True
        self.pieces: PieceModel = piece_model(second)
        if any(BEYOND.search(p.replace(SPACE, " ")) for p in self.pieces.ids):
            raise ValueError(f"{second} has tokens that go beyond a word's end")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        size = max(vocabulary.values()) + 1
        signs = {chr(i): b for b, i in BYTE_SIGNS.items()}
        same = {b: i for i, b in reversed([*enumerate(self.pieces.bytes)]) if not self.pieces.silent[i]}
        same |= {p.replace(SPACE, " ").encode(): i for p, i in self.pieces.ids.items()}
        self.first_bytes = np.zeros(size, np.int64)
        self.same = np.full(size, -1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = len(token)
            self.same[i] = same.get(bytes(signs.get(c, ord(c)) for c in token), -1)
        self.second_bytes = np.array([*map(len, self.pieces.bytes)])
        most = max(size, len(self.second_bytes))
        self.written = [str(i).encode() + MARKS[k:k + 1] for i in range(most) for k in range(3)]
        self.written_size = np.array([*map(len, self.written)])

    def first_ids(self, words: list[str]) -> np.ndarray:
        """The first tokenizer's ids of all words. Words are encoded many at a time, cut where white space would meet."""
        cuts = {*range(0, len(words), WORDS_AT_ONCE), len(words)} | {i + 1 for i, w in enumerate(words) if w[-1] in BLANK}
        cuts = sorted(cuts)
        lines = ["".join(words[a:b]) for a, b in zip(cuts, cuts[1:])]
        return np.concatenate([np.empty(0, np.int64), *(np.array(x.ids, np.int64) for x in
                               self.tokenizer.encode_batch_fast(lines, add_special_tokens=False))])

    def align(self, distinct: pa.Array) -> dict[str, tuple]:
        """For distinct words: their tokens per word, and groups (as text) and links, one after another.

        A link is the first token's id times 2**32 plus the second one's.
        """
        parts = [self._align_block(distinct.slice(at, n)) for at, n in in_portions(distinct, BLOCK) or [(0, 0)]]
        joined = {k: np.concatenate([part[k] for part in parts]) for k in parts[0] if k != "groups"}
        return joined | {"groups": [text for part in parts for text in part["groups"]]}

    def _align_block(self, distinct: pa.Array) -> dict[str, tuple]:
        stops = np.cumsum(pc.binary_length(distinct).to_numpy().astype(np.int64))
        a, b = self.first_ids(distinct.to_pylist()), self.pieces.many_word_ids(distinct)[0].astype(np.int64)
        a_ends, b_ends = np.cumsum(self.first_bytes[a]), np.cumsum(self.second_bytes[b])
        borders = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        again = np.diff(borders, prepend=-1) == 0
        groups, borders = borders[again], borders[~again]
        # Between two neighbouring borders lies exactly one overlap of a first and a second token.
        links = (a[np.searchsorted(a_ends, borders)] << SHIFT) | b[np.searchsorted(b_ends, borders)]
        per_word = lambda ends: np.diff(np.searchsorted(ends, stops, "right"), prepend=0)
        closes_a, closes_b = np.isin(a_ends, groups, True), np.isin(b_ends, groups, True)
        code = np.concatenate((3 * a + closes_a, 3 * b + 2 * closes_b))
        group = np.concatenate((2 * np.searchsorted(groups, a_ends), 2 * np.searchsorted(groups, b_ends) + 1))
        code = code[np.argsort(group, kind="stable")]
        text = b"".join(map(self.written.__getitem__, code.tolist()))
        written = np.concatenate(([0], np.cumsum(self.written_size[code])))[np.cumsum(per_word(a_ends) + per_word(b_ends))]
        texts = [text[x:y] for x, y in zip([0, *written.tolist()], written.tolist())]
        return {"n_a": per_word(a_ends), "n_b": per_word(b_ends), "n_groups": per_word(groups), "n_links": per_word(borders),
                "links": links, "groups": texts}


@lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """The tables for two tokenizer files, made once by each Python worker."""
    return Aligner(first, second)


ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, same array<int>, "
           "same_times array<int>, other array<bigint>, other_times array<int>")


def _coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """``(words per text, words of all texts one after another)``; texts that cannot be aligned have no words."""
    words = [WORDS.findall(" " + t) if t and SPACE not in t else [] for t in texts.to_pylist()]
    count = np.fromiter(map(len, words), np.int64, len(words))
    return count, pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()


def _lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def align_texts(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Token groups and links of each row of ``docs(doc_id, text)`` under two tokenizers.

    ``first`` is a byte-level tokenizer file, which encodes a space and the text,
    ``second`` a piece model, which puts that space there itself; both must be
    readable by every executor (default: ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``). Returns the numbers of
    tokens (``n_a``, ``n_b``), groups and links; ``groups`` as text, such as
    ``a1,a2|b1;a3|b2,b3``; and each distinct link with the times it occurs:
    ``same`` holds first ids linked to the second token of the same bytes,
    ``other`` the rest (first id times 2**32 plus second id).

    A NULL or empty text, and one that a tokenizer does not give back byte for
    byte (the piece model turns U+2581 into a space), has no tokens: all numbers
    are 0 and ``groups`` is ''.
    """
    paths = first or os.path.join(os.environ["TOKENIZER_DIR"], FIRST_FILE), model_path(second)

    def aligned(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        both = aligner(*paths)
        count, coded = _coded_words(texts)
        codes = coded.indices.to_numpy().astype(np.int64)
        found = both.align(coded.dictionary)
        pairs, found["links"] = np.unique(found["links"], return_inverse=True)
        stops = np.concatenate(([0], np.cumsum(count)))
        # A text has many more links than the distinct words, so fewer texts have theirs in memory at once.
        for at, n in in_portions(texts, ROWS_PORTION):
            yield linked(both, found, pairs, ids.slice(at, n), codes[stops[at]:stops[at + n]], count[at:at + n])

    def linked(both: Aligner, found: dict, pairs: np.ndarray, ids: pa.Array, codes: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        n = len(ids)
        row = np.repeat(np.arange(n), count)
        sums = [np.bincount(row, found[k][codes], n).astype(np.int64) for k in ("n_a", "n_b", "n_groups", "n_links")]
        at, pieces, groups = 0, found["groups"], []
        for k in count.tolist():
            groups.append(b"".join(map(pieces.__getitem__, codes[at:at + k].tolist()))[:-1].decode())
            at += k
        code, per_row = gathered(found["links"], found["n_links"], codes, count)
        key, times = np.unique(np.repeat(np.arange(n), per_row) * max(1, len(pairs)) + code, return_counts=True)
        row, pair = key // max(1, len(pairs)), pairs[key % max(1, len(pairs))]
        a = pair >> SHIFT
        same = both.same[a] == pair & ((1 << SHIFT) - 1)
        return pa.RecordBatch.from_arrays(
            [ids, *map(pa.array, sums), pa.array(groups, pa.string()), _lists(a[same], row[same], n, pa.int32()),
             _lists(times[same], row[same], n, pa.int32()), _lists(pair[~same], row[~same], n, pa.int64()),
             _lists(times[~same], row[~same], n, pa.int32())], re.findall(r"(\w+) [\w<>]+", ALIGNED))

    def run(batches):
        for batch in batches:
            for at, n in in_portions(batch.column(1), PORTION):
                yield from aligned(batch.column(0).slice(at, n), batch.column(1).slice(at, n))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def _same_counts(aligned: DataFrame) -> np.ndarray:
    """In how many rows each first id is linked to its second token of the same bytes."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            now = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            now[:len(total)] += total
            total = now
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["a", "n"])

    return _vector(aligned.select("same").mapInArrow(run, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n")))


def _vector(counts: DataFrame) -> np.ndarray:
    """``(a, n)`` rows, one per token of a vocabulary at most, as an array over ``a``."""
    rows = counts.toPandas()
    vector = np.zeros(int(rows["a"].max()) + 1 if len(rows) else 1, np.int64)
    vector[rows["a"]] = rows["n"]
    return vector


def count_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` rows of :func:`align_texts` with corpus-wide counts in place of the links.

    A pair of ids counts the rows that hold it linked. ``count_sum`` adds these
    counts over a row's links; ``n_best`` is the number of links whose pair is its
    first id's most frequent one, ties included. Repeated rows count repeatedly.
    """
    rows = write_shared(aligned.withColumn("row", F.monotonically_increasing_id()), spark, "aligned")
    others = rows.select("row", F.explode(F.arrays_zip("other", "other_times")).alias("x")).select(
        "row", F.col("x.other").alias("pair"), F.col("x.other_times").alias("times"))
    counts = write_shared(others.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), spark, "link-counts")
    same = _same_counts(rows)
    best = _vector(counts.groupBy(F.shiftright("pair", SHIFT).alias("a")).agg(F.max("n").alias("n")))
    size = max(len(same), len(best))
    same, best = np.pad(same, (0, size - len(same))), np.pad(best, (0, size - len(best)))
    best = np.maximum(same, best)

    def sums(batches):
        for batch in batches:
            lists = batch.column(1)
            a, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            most, total = np.zeros(len(lists), np.int64), np.zeros(len(lists), np.int64)
            np.add.at(most, row, times * (same[a] == best[a]))
            np.add.at(total, row, times * same[a])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(most), pa.array(total)], ["row", "n_best", "count_sum"])

    plain = rows.select("row", "same", "same_times").mapInArrow(sums, "row bigint, n_best bigint, count_sum bigint")
    # One row per token of the first vocabulary.
    most = F.broadcast(spark.createDataFrame([(int(a), int(best[a])) for a in np.flatnonzero(best)], "a bigint, most bigint"))
    rated = counts.withColumn("a", F.shiftright("pair", SHIFT)).join(most, "a").select(
        "pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("is_best"))
    rest = others.join(rated, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("is_best")).alias("n_best"),
                                                         F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    totals = plain.unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("same", "same_times", "other", "other_times").join(totals, "row").drop("row")
