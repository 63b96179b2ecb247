"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments of about a thousand characters, at places where the
tokenizer always starts a new pre-token: white space after anything else. A
binary tree over the segments holds, per node, the characters and tokens below
it, so the root has the text's count. An edit is located by walking down the
tree; only the segments it touches, with the neighbours whose boundary it may
have moved, are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

import base64
import os
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 1024
# The pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern's \s sees it; Python's own \s also takes U+001C to U+001F.
BOUNDARY = re.compile(r"(?<=[^\s])[\t-\r \x85\xa0  -     　]")
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, stop: int, insert: string>>"


class Tree(NamedTuple):
    """Sums per node of a complete binary tree: node 1 is the root, node i has children 2i and 2i + 1."""

    chars: list[int]
    tokens: list[int]

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2


def segments(text: str, size: int = SEGMENT) -> list[str]:
    """``text`` cut at safe boundaries, each segment at least ``size`` characters long but the last."""
    out, start = [], 0
    while (cut := BOUNDARY.search(text, start + size)) is not None:
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def grow(parts: list[tuple[int, int]]) -> Tree:
    """The tree over ``(characters, tokens)`` of each segment."""
    n = 1 << max(0, len(parts) - 1).bit_length()
    chars, tokens = [0] * (2 * n), [0] * (2 * n)
    for i, (c, t) in enumerate(parts, n):
        chars[i], tokens[i] = c, t
    for i in range(n - 1, 0, -1):
        chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
    return Tree(chars, tokens)


def locate(tree: Tree, at: int) -> tuple[int, int]:
    """``(leaf, offset of its first character)`` of the segment that holds character ``at`` (the last one beyond the end)."""
    node, before = 1, 0
    at = min(at, tree.chars[1] - 1)
    while node < tree.leaves:
        node *= 2
        if at >= before + tree.chars[node]:
            before += tree.chars[node]
            node += 1
    return node - tree.leaves, before


def edit(text: str, tree: Tree, start: int, stop: int, insert: str, count, size: int = SEGMENT) -> tuple[str, Tree, int]:
    """Replace ``text[start:stop]``; returns the new text, its tree and the number of characters encoded again.

    ``count(segment)`` gives a segment's tokens. Offsets beyond the text mean its end.
    """
    start = min(max(start, 0), len(text))
    stop = min(max(stop, start), len(text))
    after = text[:start] + insert + text[stop:]
    if not text:
        parts = segments(after, size)
        return after, grow([(len(p), count(p)) for p in parts]), len(after)
    first, low = locate(tree, max(start - 1, 0))
    last, high = locate(tree, stop)
    high += tree.chars[tree.leaves + last]
    region = text[low:start] + insert + text[stop:high]
    fresh = [(len(p), count(p)) for p in segments(region, size)] if region else []
    slots = last - first + 1
    if len(fresh) > slots:
        old = list(zip(tree.chars[tree.leaves:], tree.tokens[tree.leaves:]))
        return after, grow([p for p in old[:first] + fresh + old[last + 1:] if p[0]] or [(0, 0)]), len(region)
    chars, tokens, n = list(tree.chars), list(tree.tokens), tree.leaves
    for i, (c, t) in enumerate(fresh + [(0, 0)] * (slots - len(fresh)), n + first):
        chars[i], tokens[i] = c, t
    a, b = (n + first) // 2, (n + last) // 2
    while a:
        for i in range(a, b + 1):
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
        a, b = a // 2, b // 2
    return after, Tree(chars, tokens), len(region)


def token_counter(path: str):
    """``count(text)`` under the byte-level BPE ranks at ``path``; special tokens' strings are ordinary text."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text)) if text else 0


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs(doc_id, text, ...)`` plus ``tree`` and ``tokens``, the count at its root.

    Store the result; :func:`apply_edits` continues from it. ``ranks`` is the path
    of a tiktoken rank file that every executor can read (default:
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``). A NULL text counts
    as empty. Columns named tree or tokens are replaced.
    """
    path, rows = _ranks(ranks), docs.drop("tree", "tokens")
    at = rows.columns.index("text")

    def run(batches):
        count = token_counter(path)
        for batch in batches:
            trees = [grow([(len(p), count(p)) for p in segments(t or "")]) for t in batch.column(at).to_pylist()]
            tree = pa.StructArray.from_arrays([pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                                               pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
                                              ["chars", "tokens"])
            yield pa.RecordBatch.from_arrays([*batch.columns, tree, pa.array([t.tokens[1] for t in trees], pa.int64())],
                                             [*batch.schema.names, "tree", "tokens"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, tree {TREE}, tokens bigint")


def apply_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to its text and count.

    ``counted`` holds ``(doc_id, text, tree, tokens, edits)``, with ``edits`` an
    array of ``(start, stop, insert)``: replace the characters from start up to
    stop. Offsets refer to the text as given, edits do not overlap, and a NULL
    insert deletes. Returns ``(doc_id, text, tree, tokens, tokens_before,
    encoded_chars)``; the first four can take further edits, and
    ``encoded_chars`` says how much was encoded again. No edits, or NULL, leave a
    row as it was.
    """
    path = _ranks(ranks)

    def run(batches):
        count = token_counter(path)
        for batch in batches:
            texts, trees, encoded = [], [], []
            for text, tree, edits in zip(*(batch.column(i).to_pylist() for i in (1, 2, 4))):
                tree, done = Tree(tree["chars"], tree["tokens"]), 0
                for e in sorted(edits or [], key=lambda e: (e["start"], e["stop"]), reverse=True):
                    text, tree, size = edit(text or "", tree, e["start"], e["stop"], e["insert"] or "", count)
                    done += size
                texts.append(text)
                trees.append(tree)
                encoded.append(done)
            tree = pa.StructArray.from_arrays([pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                                               pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
                                              ["chars", "tokens"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), tree, pa.array([t.tokens[1] for t in trees], pa.int64()),
                 batch.column(3), pa.array(encoded, pa.int64())],
                ["doc_id", "text", "tree", "tokens", "tokens_before", "encoded_chars"])

    rows = counted.select(F.col("doc_id").cast("bigint"), "text", "tree", "tokens", F.col("edits").cast(EDITS))
    return rows.mapInArrow(run, f"doc_id bigint, text string, tree {TREE}, tokens bigint, tokens_before bigint, "
                                "encoded_chars bigint")
