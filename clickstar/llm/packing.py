"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed longest first. Each goes to the
open sequence with room under every capacity whose residual vector, weighted
per capacity, is shortest once the piece is in; if none has room, a new sequence
opens. A full-length piece is a sequence of its own.
"""

from __future__ import annotations

import os
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import write_shared

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED_TOGETHER = 20_000
BYTES_AT_ONCE = 16 << 20
KNOWN_WORDS = 400_000

# Words made of these characters are cut into parts here: ASCII signs and precomposed Latin letters.
LATIN = r"^[\x21-\x7e\x{C0}-\x{12F}\x{131}-\x{24F}]*$"
# The tokenizer's own split pattern.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Byte-level vocabularies write printable Latin-1 bytes as themselves and the other bytes from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each residual weighs when sequences are compared.

    ``documents`` and ``attention`` are unlimited when None.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or np.inf, self.attention or np.inf], float)


def balanced_capacity(tokens: int = 2048) -> Capacity:
    """Sequences of ``tokens`` tokens where documents and attention cost count too when a piece has several places to go.

    Both have the limits that follow from the tokens: one document per token, and
    the attention cost of a single piece that fills the sequence. So they never
    cost a sequence, but their residuals take part in the choice.
    """
    return Capacity(tokens, documents=tokens, attention=tokens ** 2, weights=(1.0, 0.3, 0.3))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece; sequences count from 0 without gaps.

    A piece that exceeds a capacity by itself gets a sequence of its own.
    """
    limit = capacity.vector()
    bounded = np.isfinite(limit)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)])[bounded]
    limit = limit[bounded, None]
    weight = (np.array(capacity.weights)[bounded, None] / limit) ** 2
    least = needs.min(axis=1, keepdims=True) if len(lengths) else limit
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, names, used, opened = np.empty((len(limit), len(lengths))), np.empty(len(lengths), np.int64), 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[:, i:i + 1]
        at = used
        if used and not (need + least > limit).any():
            left = room[:, :used] - need
            residual = (left * left * weight).sum(axis=0)
            residual[(left < 0).any(axis=0)] = np.inf
            best = residual.argmin()
            at = best if residual[best] < np.inf else used
        if at == used:
            room[:, used], names[used] = limit[:, 0], opened
            used, opened = used + 1, opened + 1
        sequence[i], offset[i] = names[at], limit[0, 0] - room[0, at]
        room[:, at] -= need[:, 0]
        if (room[:, at] < least[:, 0]).any():
            used -= 1
            room[:, at], names[at] = room[:, used], names[used]
    return sequence, offset


class WordEncoder:
    """Token ids of texts under a word-level BPE tokenizer file, each distinct word encoded once per batch.

    The tokenizer must drop white space and never merge across it, so a text's
    ids are its words' ids one after another.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _token_ids(self, part: str) -> bytes:
        """Ids of one lower-case run of letters, digit or run of signs, as 32-bit integers."""
        found = self.known.get(part)
        if found is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SIGNS)
            found = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
            if len(self.known) < KNOWN_WORDS:
                self.known[part] = found
        return found

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids of each word)`` of distinct words, one after another.

        Words of Latin letters and ASCII signs are cut into parts here; others,
        and special tokens, go through the whole tokenizer.
        """
        plain = pc.and_(pc.match_substring_regex(words, LATIN), pc.invert(pc.match_substring(words, "<|")))
        parts = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), PARTS, "\\0 ")
        parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(parts))
        coded = parts.flatten().dictionary_encode()
        ids = [*map(self._token_ids, coded.dictionary.to_pylist())]
        rest = self.tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        ids += [array("I", x.ids).tobytes() for x in rest]
        is_plain = plain.to_numpy(zero_copy_only=False)
        count = np.ones(len(words), np.int64)
        count[is_plain] = np.diff(parts.offsets.to_numpy())
        codes = np.empty(int(count.sum()), np.int64)
        in_plain = np.repeat(is_plain, count)
        codes[in_plain] = coded.indices.to_numpy()
        codes[~in_plain] = np.arange(len(coded.dictionary), len(ids))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return gathered(np.frombuffer(b"".join(ids), np.uint32), sizes, codes, count)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids of each text)`` of all texts one after another; NULL is empty."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = lists.flatten().dictionary_encode()
        ids, sizes = self.word_ids(coded.dictionary)
        return gathered(ids, sizes, coded.indices.to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy()))


def gathered(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray, count: np.ndarray):
    """Replace each code by its run of ``values``; groups of ``count`` codes give ``(all values, values per group)``.

    ``values`` holds the runs of codes 0, 1, ... one after another, ``sizes`` their lengths.
    """
    n = sizes[codes]
    ends = np.cumsum(n)
    at = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - n), n) + np.arange(int(n.sum()))
    return values[at], np.diff(np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(count)))])


def token_pieces(docs: DataFrame, tokenizer: str | None = None, tokens: int = 2048, separator: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Token ids of ``docs(doc_id, text)``, each text closed by ``separator``, cut into pieces of at most ``tokens``.

    Returns ``(doc_id, piece, start, length, ids_crc32)`` and, with ``keep_ids``,
    the ids themselves. ``tokenizer`` is the path of a tokenizer file that every
    executor can read (default: ``word_bpe_49k.json`` in the folder
    ``TOKENIZER_DIR``). Only a text longer than ``tokens`` is cut. A NULL or
    empty text is the separator alone.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pieces(ids: pa.Array, texts: pa.Array, encoder: WordEncoder) -> pa.RecordBatch:
        tokens_of, counts = encoder.encode(texts)
        ends = np.cumsum(counts + 1)
        stream = np.full(int(ends[-1]), separator, "<u4")
        stream[np.delete(np.arange(len(stream)), ends - 1)] = tokens_of
        cuts = -(-(counts + 1) // tokens)
        doc = np.repeat(np.arange(len(counts)), cuts)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start = piece * tokens
        length = np.minimum(counts[doc] + 1 - start, tokens)
        at = (ends - counts - 1)[doc] + start
        raw = memoryview(stream.tobytes())
        crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
        columns = [ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                   pa.array(crc, pa.int64())]
        if keep_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(stream)), pa.int32()),
                                                    pa.array(stream.astype(np.int32))))
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        return pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    def run(batches):
        encoder = WordEncoder(path)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            cut = 0
            while cut < batch.num_rows:
                before = sizes[cut - 1] if cut else 0
                upto = max(cut + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
                yield pieces(batch.column(0).slice(cut, upto - cut), batch.column(1).slice(cut, upto - cut), encoder)
                cut = upto

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, PIECES + (", ids array<int>" if keep_ids else ""))


def pack(spark: SparkSession, pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (with a BIGINT ``length`` of at most ``capacity.tokens``) plus ``sequence_id`` and ``offset``.

    Pieces are packed in groups of about 20,000, drawn by a hash of their first five
    columns, each by one task, which wastes at most a few open sequences per group. Rows keep their other columns;
    columns named sequence_id or offset are replaced. An empty table gives an
    empty one.
    """
    pieces = write_shared(pieces.drop("sequence_id", "offset"), spark, "pieces")
    groups = max(1, -(-pieces.count() // PACKED_TOGETHER))
    inner = pieces.withColumn("packed_in", F.pmod(F.xxhash64(*pieces.columns[:5]), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        group = table.column("packed_in")[0].as_py()
        return (table.drop_columns(["packed_in"]).append_column("sequence_id", pa.array(sequence * groups + group))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return inner.groupBy("packed_in").applyInArrow(run, schema + ", sequence_id bigint, offset bigint")
