"""Encoding texts with a SentencePiece BPE model and decoding ids back to text.

A BPE encoding is settled from left to right: every prefix of a text has one
encoding, and that encoding ends in one particular token. A table over the
prefixes stores this last token. A vocabulary automaton finds the tokens that
end at a position; of these, the one belongs there that stays apart from the last
token before it when the two are encoded together. Following the table backwards
from the end of the text gives the ids. The work grows with the text's length
alone, however long the stretches without spaces are.

No token goes beyond the end of a word, so each batch of texts is cut into words,
and the tables of its distinct words are filled side by side.
"""

from __future__ import annotations

import codecs
import os
import sys
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.packing import gathered

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Equal words are found within portions of texts, and distinct words are encoded in smaller blocks.
PORTION, BLOCK = 8 << 20, 1 << 19
NEVER = np.iinfo(np.int64).max


def model_path(model: str | None) -> str:
    """The model file to use: the given path, or the usual name in the folder TOKENIZER_DIR."""
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceModel:
    """The vocabulary of a SentencePiece BPE model file, with its own encoder and decoder.

    The model must leave texts as they are but for spaces (no normalization),
    put a space before each text, fall back to bytes for unknown characters and
    have no pieces that go beyond the end of a word; other models are refused.

    Tokens are numbered by their ids; one more number stands for any character
    without a piece of its own.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.unknown = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        byte_ids = [i for i in range(n) if model.is_byte(i)]
        self.silent = np.array([model.is_control(i) for i in range(n)])
        self.end = model.eos_id()
        self.ids = {names[i]: i for i in range(n) if i not in {*byte_ids, model.unk_id(), *np.flatnonzero(self.silent)}}
        if len(byte_ids) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids) or model.normalize(" Á ") != (
                f"{SPACE * 2}Á{SPACE}"):
            raise ValueError(f"{path} is not a BPE model with byte fallback over unchanged texts")
        self.byte_ids = np.zeros(256, np.int32)
        self.byte_ids[[int(names[i][3:5], 16) for i in byte_ids]] = byte_ids
        self.bytes = [p.replace(SPACE, " ").encode() for p in names]
        self.bytes[model.unk_id()] = " ⁇ ".encode()
        for value, i in enumerate(self.byte_ids.tolist()):
            self.bytes[i] = bytes([value])
        self.leading_space = np.zeros(n, bool)
        self.leading_space[[i for p, i in self.ids.items() if p.startswith(SPACE)]] = True
        self._learn_merges({p: -model.get_score(i) for p, i in self.ids.items()})

    def _learn_merges(self, order: dict[str, float]) -> None:
        """Tables of how tokens arise: rank of their last merge, its two parts, and all pairs that can merge."""
        n = self.unknown + 1
        steps = {score: rank for rank, score in enumerate(sorted({*order.values()}), 1)}
        self.rank, self.length = np.zeros(n, np.int64), np.ones(n, np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        self.automaton = ahocorasick.Automaton()
        self.characters = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        pairs = {}
        for piece, i in self.ids.items():
            self.length[i] = len(piece)
            for cut in range(1, len(piece)):
                if piece[:cut] in self.ids and piece[cut:] in self.ids:
                    pairs[self.ids[piece[:cut]] * n + self.ids[piece[cut:]]] = steps[order[piece]]
            parts = [*piece]
            while len(parts) > 2:
                best, at = min((order.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == np.inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2:
                self.rank[i], self.left[i], self.right[i] = steps[order[piece]], *map(self.ids.__getitem__, parts)
                self.automaton.add_word(piece, i)
            elif len(piece) == 1:
                self.characters[ord(piece)] = i
        self.automaton.make_automaton()
        self.pairs = np.array([*sorted(pairs), NEVER])
        self.pair_ranks = np.array([*(pairs[p] for p in sorted(pairs)), NEVER])

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which neighbours ``(left, right)`` remain two tokens when encoded together.

        Takes back their merges, latest first, and looks for a merge across the
        border that would have come before the one taken back. Of merges with
        equal ranks, the leftmost comes first.
        """
        apart = np.ones(len(left), bool)
        rows, before = np.arange(len(left)), np.full(len(left), NEVER)
        while len(rows):
            key = left * (self.unknown + 1) + right
            at = np.searchsorted(self.pairs, key)
            crossed = (self.pairs[at] == key) & (self.pair_ranks[at] < before)
            apart[rows[crossed]] = False
            a, b = self.rank[left], self.rank[right]
            on = ~crossed & ((a > 0) | (b > 0))
            rows, left, right, a, b = rows[on], left[on], right[on], a[on], b[on]
            first = a > b
            before = np.where(first, a, b + 1)
            left, right = np.where(first, self.right[left], left), np.where(first, right, self.left[right])
        return apart

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids of each word)`` of words with the spaces before them, one after another."""
        text = "".join(words).replace(" ", SPACE)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes)
        start = np.repeat(stops - sizes, sizes)
        # The table: the last token of the prefix that ends with each character, at first the character itself.
        last = self.characters[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        found = np.fromiter(self.automaton.iter(text), [("end", np.int64), ("token", np.int64)])
        ends, tokens = found["end"].copy(), found["token"].copy()
        begins = ends + 1 - self.length[tokens]
        inside = begins >= start[ends]
        ends, tokens, begins = ends[inside], tokens[inside], begins[inside]
        place = ends - start[ends]
        order = np.argsort(place, kind="stable")
        ends, tokens, begins, whole = ends[order], tokens[order], begins[order], (begins == start[ends])[order]
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)]):
            fits = whole[a:b].copy()
            inner = np.flatnonzero(~fits)
            fits[inner] = self.stay_apart(last[begins[a:b][inner] - 1], tokens[a:b][inner])
            last[ends[a:b][fits]] = tokens[a:b][fits]
        chosen = np.full(len(text), -1)
        at, first = stops - 1, stops - sizes
        while len(at):
            token = last[at]
            at = at - self.length[token]
            chosen[at + 1] = token
            on = at >= first
            at, first = at[on], first[on]
        places = np.flatnonzero(chosen >= 0)
        ids = chosen[places]
        strange = np.flatnonzero(ids == self.unknown)
        signs = [text[i].encode() for i in places[strange].tolist()]
        count = np.ones(len(ids), np.int64)
        count[strange] = [*map(len, signs)]
        out = np.repeat(ids, count)
        out[out == self.unknown] = self.byte_ids[np.frombuffer(b"".join(signs), np.uint8)]
        total = np.concatenate(([0], np.cumsum(count)))
        bounds = total[np.searchsorted(places, np.concatenate(([0], stops)))]
        return out.astype(np.int32), np.diff(bounds)

    def many_word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`word_ids`, for more words than should have their tables in memory at once."""
        blocks = np.cumsum(pc.utf8_length(words).to_numpy()) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(words)]
        parts = [self.word_ids(words.slice(a, b - a).to_pylist()) for a, b in zip(cuts, cuts[1:])]
        return tuple(map(np.concatenate, zip(*parts)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids of each text)``, one after another; NULL and empty texts have none."""
        words, count = _words(texts)
        coded = words.dictionary_encode()
        ids, sizes = self.many_word_ids(coded.dictionary)
        return gathered(ids, sizes, coded.indices.to_numpy(), count)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it.

        Control ids are silent; bytes that are no UTF-8 become U+FFFD each.
        """
        silent = np.flatnonzero(self.silent[ids])
        spoken = np.delete(ids, silent)
        runs = np.split(ids, silent) if len(silent) and silent[0] < len(spoken) else [spoken]
        text = "".join(b"".join(self.bytes[i] for i in run.tolist() if not self.silent[i]).decode("utf-8", "replace-each-byte")
                       for run in runs)
        return text[1:] if len(spoken) and self.leading_space[spoken[0]] else text


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(words of all texts one after another, words per text)``, each word with the spaces before it.

    Every text gets a space in front. U+2581 is the model's own sign for a space.
    """
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, none), none, space), texts, none)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
    begins = np.frombuffer(data or b"", np.uint8)[:bounds[-1]] == 0x20
    begins[1:] &= ~begins[:-1].copy()
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.append(np.flatnonzero(begins), bounds[-1])
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return words, np.diff(np.searchsorted(starts[:-1], bounds))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once by each Python worker."""
    return PieceModel(path)


def in_portions(texts: pa.Array, most: int = PORTION) -> list[tuple[int, int]]:
    """``(first row, rows)`` of portions of at most ``most`` characters; a longer text is a portion of its own."""
    portions, first, size = [], 0, 0
    for i, n in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if size and size + n > most:
            portions.append((first, i - first))
            first, size = i, 0
        size += n
    return [*portions, (first, len(texts) - first)] if len(texts) else []


def encode_texts(docs: DataFrame, model: str | None = None, end: bool = True, decoded: bool = False) -> DataFrame:
    """``docs`` plus ``ids``: the token ids of the column ``text``, closed by the model's end id if ``end`` is set.

    With ``decoded``, a column of that name holds the text that the ids give back.

    ``model`` is the path of a model file that every executor can read (default:
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``). A NULL or empty text
    has no ids but the end. Rows keep their other columns, repeated rows stay
    repeated, and a column named as a new one is replaced. An empty table gives an empty one.
    """
    path = model_path(model)
    names = ["ids", "decoded"][:1 + decoded]

    def run(batches):
        pieces = piece_model(path)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, n in in_portions(texts):
                ids, sizes = pieces.encode(texts.slice(first, n))
                stops = np.cumsum(sizes)
                if end:
                    ids, stops = np.insert(ids, stops, pieces.end), stops + np.arange(1, n + 1)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], stops)), pa.int32()), pa.array(ids))
                new = [lists]
                if decoded:
                    bounds = [0, *stops.tolist()]
                    new.append(pa.array([pieces.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, n).columns, *new], [*batch.schema.names, *names])

    kept = docs.drop(*names).withColumn("text", F.col("text").cast("string"))
    return kept.mapInArrow(run, _with(kept, "ids array<int>" + ", decoded string" * decoded))


def decode_ids(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``rows`` plus ``decoded``: the text of the column ``ids``, an array of INT; NULL gives NULL.

    Other columns are kept as by :func:`encode_texts`; one named decoded is replaced.
    """
    path = model_path(model)

    def run(batches):
        pieces = piece_model(path)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    kept = rows.drop("decoded")
    return kept.mapInArrow(run, _with(kept, "decoded string"))


def _with(rows: DataFrame, column: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), column])
