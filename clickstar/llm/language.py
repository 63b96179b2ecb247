"""Language of every word of a text by a linear-chain conditional random field.

A word's features are its first and last letters (affixes), the byte n-grams
inside it and its entry in a lexicon of frequent training words. Learned weights
turn them into a score per language, learned transitions join neighbouring
words, and the forward-backward algorithm gives each word's language
probabilities within its whole text. Texts that switch languages come out as
runs of words with one language each; a text's language is the one with the
largest expected number of words.

The model is fitted on a bounded sample of labelled rows and is a few megabytes
at most, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HASHED = 1 << 16
NOTHING = HASHED
BLOCK = 64
WORDS_AT_ONCE = 1 << 20
UNDETERMINED = "und"
RESULT = ("doc_id bigint, lang string, score double, "
          "segments array<struct<lang: string, first_word: int, words: int>>")


@dataclass(frozen=True)
class Model:
    """Languages, feature weights (features x languages), transition scores, and the sorted lexicon."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _feature(x: np.ndarray, salt: int) -> np.ndarray:
    return ((_mix(x, salt) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int32)


@dataclass(frozen=True)
class Features:
    """Feature ids of an array of words: two per byte (n-grams), four per word (affixes, lexicon entry).

    ``NOTHING`` stands where a word has no such feature; its weight stays zero.
    """

    grams: list[np.ndarray]
    starts: np.ndarray
    sizes: np.ndarray
    words: list[np.ndarray]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        inside = weights[self.grams[0]]
        for ids in self.grams[1:]:
            inside += weights[ids]
        out = np.add.reduceat(inside, self.starts, axis=0)
        for ids in self.words:
            out += weights[ids]
        return out

    def gathered(self, per_word: np.ndarray, size: int) -> np.ndarray:
        """``per_word`` (words x languages) summed over the words that have each feature."""
        out = np.zeros((size, per_word.shape[1]))
        for j in range(per_word.shape[1]):
            column = np.ascontiguousarray(per_word[:, j])
            spread = np.repeat(column, self.sizes)
            for ids in self.grams:
                out[:, j] += np.bincount(ids, spread, size)
            for ids in self.words:
                out[:, j] += np.bincount(ids, column, size)
        out[NOTHING] = 0
        return out


def _bytes_of(words: pa.Array):
    """``(bytes, start of each word, end of each word)`` of non-empty words."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    return data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]


def word_hashes(words: pa.Array) -> np.ndarray:
    data, starts, ends = _bytes_of(words)
    place = np.repeat(ends, ends - starts) - np.arange(len(data))
    return np.add.reduceat(_mix(data | (place.astype(np.uint64) << np.uint64(8)), 11), starts)


def word_features(words: pa.Array, lexicon: np.ndarray) -> Features:
    """Features of an array of non-empty lower-case words, with ``lexicon`` as sorted word hashes."""
    data, starts, ends = _bytes_of(words)
    left = np.repeat(ends, ends - starts) - np.arange(len(data))
    padded = np.concatenate((data, np.zeros(2, np.uint64)))
    two = data | (padded[1:-1] << np.uint64(8))
    three = two | (padded[2:] << np.uint64(16))
    known = np.full(len(starts), NOTHING, np.int32)
    if len(lexicon):
        hashes = word_hashes(words)
        at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        known = np.where(lexicon[at] == hashes, HASHED + 1 + at, NOTHING).astype(np.int32)
    return Features([np.where(left >= 2, _feature(two, 2), NOTHING), np.where(left >= 3, _feature(three, 3), NOTHING)],
                    starts, ends - starts,
                    [_feature(three[starts], 5), _feature(three[np.maximum(ends - 3, starts)], 7),
                     _feature(two[np.maximum(ends - 2, starts)], 9), known])


def _split(texts: pa.Array):
    """``(distinct words, code of each word, words in each text, which distinct words have letters)``."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    offsets = lists.offsets.to_numpy()
    flat = lists.flatten()
    filled = pc.not_equal(flat, "")
    keep = filled.to_numpy(zero_copy_only=False)
    kept = np.concatenate(([0], np.cumsum(keep)))
    counts = np.diff(kept[offsets - offsets[0]])
    coded = flat.filter(filled).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    distinct = coded.dictionary
    letters = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)
    return distinct, coded.indices.to_numpy().astype(np.int64), counts, letters


def _scores(words: pa.Array, letters: np.ndarray, model: Model) -> np.ndarray:
    """exp(score) per distinct word and language, at most 1; words without letters say nothing."""
    out = np.ones((len(words), len(model.languages)), np.float32)
    lettered = words.filter(pa.array(letters))
    if len(lettered):
        raw = word_features(lettered, model.lexicon).scores(model.weights)
        out[letters] = np.exp(np.maximum(raw - raw.max(axis=1, keepdims=True), -30))
    return out


def marginals(local: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's state probabilities given its whole chain, and the expected number of each transition.

    ``local`` holds exp(score) per word and state for all chains one after
    another, ``counts`` the words of each chain. Chains are cut into blocks whose
    transfer matrices carry the messages across, so the forward-backward result
    is exact while every step works on all blocks at once.
    """
    k = local.shape[1]
    step = np.exp(transitions - transitions.max()).astype(np.float64)
    blocks = -(-counts // BLOCK)
    n = int(blocks.sum())
    if not n:
        return np.zeros((0, k)), np.zeros((k, k))
    first = np.cumsum(blocks) - blocks
    chain = np.repeat(np.arange(len(counts)), blocks)
    within = np.arange(n) - first[chain]
    size = np.minimum(counts[chain] - within * BLOCK, BLOCK)
    long = int(size.max())
    start = (np.cumsum(counts) - counts)[chain] + within * BLOCK
    place = np.minimum(start + np.arange(long)[:, None], len(local) - 1)
    inside = np.arange(long)[:, None] < size
    at = local[place].astype(np.float64)
    forward, backward = np.ones((n, k)), np.ones((n, k))
    if blocks.max() > 1:
        transfer = np.tile(np.eye(k), (n, 1, 1))
        for t in range(long):
            transfer = (transfer.reshape(-1, k) @ step).reshape(n, k, k)
            transfer *= at[t][:, None, :]
            if t % 4 == 3:
                transfer /= transfer.max(axis=(1, 2), keepdims=True)
        # A chain's last block may be short. Nothing passes beyond it, and messages into it from behind start inside it.
        for b in range(1, int(blocks.max())):
            to = first[blocks > b] + b
            message = np.einsum("ni,nij->nj", forward[to - 1], transfer[to - 1])
            forward[to] = message / message.max(axis=1, keepdims=True)
        last = np.flatnonzero(within == blocks[chain] - 1)
        message = np.ones((len(last), k))
        for t in range(long - 1, -1, -1):
            message[size[last] <= t + 1] = 1
            message = (at[t][last] * message) @ step.T
            message /= message.max(axis=1, keepdims=True)
        into = np.ones((n, k))
        into[last] = message
        for b in range(1, int(blocks.max())):
            to = (first + blocks - 1)[blocks > b] - b
            backward[to] = into[to + 1]
            message = np.einsum("nij,nj->ni", transfer[to], backward[to])
            into[to] = message / message.max(axis=1, keepdims=True)
    ahead = np.empty((long, n, k))
    message = forward
    for t in range(long):
        message = (message @ step) * at[t]
        message /= message.max(axis=1, keepdims=True)
        ahead[t] = message
    joint, message = np.zeros((k, k)), backward
    for t in range(long - 1, -1, -1):
        message = np.where((size > t + 1)[:, None], message, backward)
        ahead[t] *= message
        here = at[t] * message
        before = ahead[t - 1] if t else forward
        back = here @ step.T
        on = (inside[t] & ((within > 0) | (t > 0)))[:, None]
        joint += (np.where(on, before, 0) / (before * back).sum(axis=1, keepdims=True)).T @ here
        message = back / back.max(axis=1, keepdims=True)
    ahead /= ahead.sum(axis=2, keepdims=True)
    out = np.empty((len(local), k))
    out[place[inside]] = ahead[inside]
    return out, joint * step


def fit(texts: list[str], labels: list[str], lexicon_words: int = 20_000, steps: int = 30, rate: float = 0.15,
        decay: float = 1e-4, chain_words: int = 32, seed: int = 7) -> Model:
    """Fit the field to labelled texts by gradient steps on its likelihood.

    Every word carries its text's label. The texts' lines are shuffled and
    joined into chains, so chains switch languages and the transitions are
    learned too. ``lexicon_words`` bounds the lexicon.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    lines = [(line, languages.index(label)) for text, label in zip(texts, labels) for line in text.split("\n")
             if line.strip()]
    lines = [lines[i] for i in rng.permutation(len(lines))]
    distinct, codes, counts, letters = _split(pa.array([x for x, _ in lines], pa.string()))
    truth = np.repeat(np.array([y for _, y in lines], np.int64), counts)
    lettered = letters[codes] if len(codes) else np.zeros(0, bool)
    codes, truth = (np.cumsum(letters) - 1)[codes[lettered]], truth[lettered]
    words = distinct.filter(pa.array(letters))
    k, n = len(languages), len(codes)
    if not n or k < 2:
        return Model(languages or [UNDETERMINED], np.zeros((HASHED + 1, max(k, 1)), np.float32),
                     np.zeros((max(k, 1),) * 2), np.zeros(0, np.uint64))
    often = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")[:lexicon_words]
    lexicon = np.unique(word_hashes(words)[often])
    features, size = word_features(words, lexicon), HASHED + 1 + len(lexicon)
    chains = np.full(-(-n // chain_words), chain_words)
    chains[-1] = n - chain_words * (len(chains) - 1)
    follows = np.ones(n, bool)
    follows[np.cumsum(chains) - chains] = False
    moves = np.bincount((truth[:-1] * k + truth[1:])[follows[1:]], minlength=k * k).reshape(k, k)
    between = np.log((moves + 1) / (moves + 1).sum(axis=1, keepdims=True))
    seen = np.bincount(codes * k + truth, minlength=len(words) * k).reshape(-1, k)
    weights, mean, spread = (np.zeros((size, k)) for _ in range(3))
    for t in range(1, steps + 1):
        raw = features.scores(weights)
        chance, moved = marginals(np.exp(np.maximum(raw - raw.max(axis=1, keepdims=True), -30))[codes], chains, between)
        expected = np.stack([np.bincount(codes, chance[:, j], len(words)) for j in range(k)], axis=1)
        slope = features.gathered((seen - expected) / n, size) - decay * weights / n
        mean, spread = 0.9 * mean + 0.1 * slope, 0.98 * spread + 0.02 * slope ** 2
        weights += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.98 ** t)) + 1e-7)
        between += (moves - moved) / (moves + moved + 1)
    return Model(languages, weights.astype(np.float32), between, lexicon)


def labelled_sample(labelled: DataFrame, per_language: int = 150) -> tuple[list[str], list[str]]:
    """Texts and labels of about ``per_language`` rows per language (never over twice that), the same on every run.

    ``labelled`` has doc_id, text and lang. Rows without text or label are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = rows.join(F.broadcast(sizes), "lang").where(place < F.lit(float(per_language)) / F.col("n"))
    found = picked.select("lang", "text", "doc_id").orderBy("doc_id").limit(2 * per_language * max(1, sizes.count())).collect()
    return [r["text"] for r in found], [r["lang"] for r in found]


def _label_batch(ids: pa.Array, texts: pa.Array, model: Model) -> pa.RecordBatch:
    distinct, codes, counts, letters = _split(texts)
    chance, _ = marginals(_scores(distinct, letters, model)[codes], counts, model.transitions)
    k, docs = len(model.languages), np.repeat(np.arange(len(counts)), counts)
    lettered = letters[codes] if len(codes) else np.zeros(0, bool)
    share = np.stack([np.bincount(docs[lettered], chance[lettered, j], len(counts)) for j in range(k)], axis=1)
    total = np.bincount(docs[lettered], minlength=len(counts))
    known = total > 0
    best = share.argmax(axis=1)
    score = np.where(known, share.max(axis=1) / np.maximum(total, 1), 0.0)
    names = np.array(model.languages + [UNDETERMINED], object)
    label = chance.argmax(axis=1) if len(codes) else np.zeros(0, np.int64)
    label, position = label[lettered], (np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts))[lettered]
    doc = docs[lettered]
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(label) != 0)))[:len(doc)])
    runs = np.diff(np.append(opens, len(doc)))
    per_doc = np.concatenate(([0], np.cumsum(np.bincount(doc[opens], minlength=len(counts)))))
    segments = pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(names[label[opens]], pa.string()), pa.array(position[opens], pa.int32()), pa.array(runs, pa.int32())],
        ["lang", "first_word", "words"]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(names[np.where(known, best, k)], pa.string()), pa.array(np.minimum(score, 1.0)), segments],
        ["doc_id", "lang", "score", "segments"])


def label_languages(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang, score, segments)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the language's expected share of the words that have letters.
    ``segments`` lists the runs of such words with one language: its name, the
    index of the first word and their number. A text that is NULL, empty or
    without letters has lang ``und``, score 0 and no segments. Repeated rows keep
    a row each; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            cut = 0
            while cut < batch.num_rows:
                before = sizes[cut - 1] if cut else 0
                upto = max(cut + 1, int(np.searchsorted(sizes, before + 6 * WORDS_AT_ONCE, "right")))
                part = batch.slice(cut, upto - cut)
                yield _label_batch(part.column(0), part.column(1), shared.value)
                cut = upto

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, RESULT)
