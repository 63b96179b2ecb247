"""Judging urls by rules through a cascade of Bloom filters.

A rule names a host, with all its subdomains, and the start of a path. The keys
under which a url could be listed (its host or a parent domain, with the
beginning of its path) form the corpus's key universe. The first filter of a
cascade holds the listed keys; the next holds the universe's keys that the first
one admits wrongly; the next the listed keys that the second admits wrongly, and
so on until none is left. Over that universe the cascade answers exactly, so
urls are judged by a few bit tests and never joined with the list.

A filter is an array of 64-bit words that every task reads as a constant. Its size
depends on the number of listed keys and a logarithm of the corpus. A list whose
filter would pass ``LARGEST_FILTER_BITS`` is split by the keys' hash into parts with a
cascade each, and urls are judged by one part after the other, so the answer stays
exact and no task holds more than one part's filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import write_shared

LARGEST_FILTER_BITS = 1 << 28
WORDS_TOGETHER = 4096


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Keys under which a url can be listed, longest first: each parent domain with each rule-long start of the path."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."))
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(
        F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.char_length(path)),
        lambda n: F.concat(parent, F.substr(path, F.lit(1), n)))))
    return F.array_sort(F.array_distinct(keys), lambda x, y: F.coalesce(
        F.nullif(F.char_length(y) - F.char_length(x), F.lit(0)), F.when(x < y, -1).when(x > y, 1).otherwise(0)))


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _admits(words: Column, key: Column, level: int, bits: int, hashes: int) -> Column:
    hit = F.lit(True)
    for place in _places(key, level, bits, hashes):
        word = F.get(words, F.shiftright(place, 6).cast("int"))
        hit &= F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1
    return hit


def _part_of(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts))


class Cascade:
    """Exact membership of a key universe in one part of a list: one filter per level, each a table of one row."""

    def __init__(self, name: str, part: int = 0, parts: int = 1):
        self.name, self.part, self.parts = name, part, parts
        self.filters, self.shapes = [], []

    def admits(self, key: Column, level: int) -> Column:
        return _admits(F.col(f"{self.name}_{level}"), key, level, *self.shapes[level])

    def attach(self, rows: DataFrame, levels: range | None = None) -> DataFrame:
        """``rows`` with the filters as columns, read once as scalar subqueries."""
        for level in levels or range(len(self.filters)):
            rows = rows.withColumn(f"{self.name}_{level}", self.filters[level].scalar())
        return rows

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed in this part, on rows that have the filters attached."""
        answer = F.lit(len(self.shapes) % 2 == 1)
        for level in reversed(range(len(self.shapes))):
            answer = F.when(self.admits(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer if self.parts == 1 else (_part_of(key, self.parts) == self.part) & answer


def _filter_words(keys: DataFrame, level: int, bits: int, hashes: int) -> DataFrame:
    """All words of a filter in order, as an array in one row; words are put in order block by block."""
    place = keys.select(F.explode(F.array(*_places(F.col("key"), level, bits, hashes))).alias("place"))
    ones = place.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, CAST(place & 63 AS INT))").alias("set"))
    zeros = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("set"))
    words = ones.unionByName(zeros).groupBy("word").agg(F.bit_or("set").alias("set"))
    blocks = words.groupBy(F.floor(F.col("word") / WORDS_TOGETHER).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("word", "set"))).getField("set").alias("words"))
    return blocks.agg(F.flatten(F.array_sort(F.collect_list(F.struct("block", "words"))).getField("words")).alias("words"))


def _shape(n: int, rate: float) -> tuple[int, int]:
    """Bits and hashes of a filter for ``n`` keys with a share ``rate`` of false hits."""
    hashes = max(1, round(-math.log2(rate)))
    return 64 * math.ceil(n * hashes / math.log(2) / 64), hashes


def build_cascade(spark: SparkSession, name: str, inside: DataFrame, outside: DataFrame, wrong: float = 0.01,
                  part: int = 0, parts: int = 1) -> Cascade:
    """A cascade that admits every key of ``inside(key)`` and none of ``outside(key)``; both hold distinct keys.

    ``wrong`` is the share of false hits a filter may have; the first filter's is
    lowered so that about as many keys get through wrongly as are listed.
    """
    n, others = inside.count(), outside.count()
    cascade, mine, theirs = Cascade(name, part, parts), inside, outside
    while n:
        level = len(cascade.shapes)
        bits, hashes = _shape(n, wrong if level else min(wrong, n / (n + others)))
        cascade.shapes.append((bits, hashes))
        cascade.filters.append(write_shared(_filter_words(mine, level, bits, hashes), spark, "filter"))
        passed = cascade.attach(theirs, range(level, level + 1)).where(cascade.admits(F.col("key"), level)).select("key")
        mine, theirs = write_shared(passed, spark, "wrong-hits"), mine
        n = mine.count()
    return cascade


def build_cascades(spark: SparkSession, name: str, listed: DataFrame, universe: DataFrame, wrong: float = 0.01,
                   largest: int = LARGEST_FILTER_BITS) -> list[Cascade]:
    """Cascades that together are exact for ``listed(key)`` on every key of ``universe(key)``; both hold distinct keys.

    Listed keys outside the universe need no answer and are left out. There is one
    cascade unless its first filter would have more than ``largest`` bits.
    """
    inside = write_shared(universe.join(listed, "key", "left_semi"), spark, "listed-keys")
    outside = universe.join(listed, "key", "left_anti")
    n, everything = inside.count(), universe.count()
    parts = math.ceil(_shape(n, min(wrong, n / everything))[0] / largest) if n else 1
    if parts == 1:
        return [build_cascade(spark, name, inside, outside, wrong)]
    outside = write_shared(outside, spark, "other-keys")
    share = lambda keys, part: keys.where(_part_of(F.col("key"), parts) == part)
    return [build_cascade(spark, name, share(inside, part), share(outside, part), wrong, part, parts) for part in range(parts)]


def first_listed(spark: SparkSession, rows: DataFrame, keys: Column, cascades: list[Cascade], name: str) -> DataFrame:
    """``rows`` plus a column ``name``: the first of ``keys`` that is listed, or NULL."""
    columns, place = rows.columns, f"{name}_place"
    found = rows.withColumn(place, F.lit(None).cast("bigint"))
    for i, cascade in enumerate(cascades):
        hit = F.get(F.filter(keys, lambda key: key.isNotNull() & cascade.contains(key)), F.lit(0))
        found = cascade.attach(found).withColumn(place, F.least(place, F.array_position(keys, hit))).select(*columns, place)
        if i + 1 < len(cascades):
            found = write_shared(found, spark, "judged-urls")
    return found.select(*columns, F.get(keys, (F.col(place) - 1).cast("int")).alias(name))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow",
               largest: int = LARGEST_FILTER_BITS) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules`` holds ``(host, path, verdict)`` with verdict allow or block. A rule
    fits its host and all subdomains if the url's path starts with the rule's;
    of several the longest wins. ``rule`` is its host and path, or NULL where no
    rule fits and the verdict is ``default``. A url that is NULL or has no
    ``://`` has an empty host and path. Repeated rows keep a row each. ``largest`` is
    the most bits that a filter may have; longer lists are judged part by part.
    """
    keyed = rules.select(F.concat("host", "path").alias("key"), F.char_length("path").alias("n"), "verdict")
    lengths = sorted(r[0] for r in keyed.select("n").distinct().collect())
    parts = pages.select(F.col("page_id").cast("bigint").alias("page_id"), url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = write_shared(parts.select(F.explode(keys).alias("key")).distinct(), spark, "url-keys")
    listed = build_cascades(spark, "listed", keyed.select("key").distinct(), universe, largest=largest)
    hits = universe.join(keyed.select("key").distinct(), "key", "left_semi")
    blocking = build_cascades(spark, "blocking", keyed.where("verdict = 'block'").select("key").distinct(), hits, largest=largest)
    ruled = first_listed(spark, parts, keys, listed, "rule")
    judged = first_listed(spark, ruled, F.array("rule"), blocking, "blocked")
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(F.col("blocked").isNotNull(), F.lit("block"))
    return judged.select(*ruled.columns, verdict.otherwise(F.lit("allow")).alias("verdict"))
