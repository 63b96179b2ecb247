"""Near-duplicate texts by SimHash fingerprints, found with the pigeonring filter.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles. Two texts are linked when their fingerprints differ in at most
``max_bits`` bits. To find the links, a fingerprint is laid out as a ring of
segments. If two fingerprints differ in at most t of the bits of m segments,
some chain of consecutive segments keeps within its share of the budget all
along: its first l segments differ in at most l * t / m bits, for every l. The
first segments of such a chain have a share below one bit, so they are equal:
they are the join key. The longer prefixes of the chain are checked on each
candidate before the distance over all bits.

Only distinct fingerprints are compared, and a bucket of the join that holds
more than ``crowded`` of them is linked through midpoints instead of pairs:
fingerprints at distance two or less share a fingerprint at most one bit away
from both. That is exact and linear in the size of the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.components import connected_components
from clickstar.session import write_shared

BITS = 64
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A
    text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1].tolist()
    ends = ends[k - 1:].tolist()
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    majority = set_bits * 2 > len(starts)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint BIGINT)``: each row's fingerprint, the unsigned value's bits in a signed integer."""
    def run(batches):
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                                  for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_chains(max_bits: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each start on the ring: ``(mask of the chain's first l segments, bits they may differ in)`` for l = 1..m."""
    cuts = [round(i * BITS / segments) for i in range(segments + 1)]
    masks = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(segments)]
    chains = []
    for start in range(segments):
        mask, chain = 0, []
        for length in range(1, segments + 1):
            mask |= masks[(start + length - 1) % segments]
            chain.append((mask, length * max_bits // segments))
        chains.append(chain)
    return chains


def _distance(x: Column, y: Column, mask: int = (1 << BITS) - 1) -> Column:
    return F.bit_count(x.bitwiseXOR(y).bitwiseAND(F.lit(_signed(mask))))


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, segments: int = 5, crowded: int = 2000) -> DataFrame:
    """``(x, y)``: links that connect all fingerprints of ``distinct`` within ``max_bits`` bits of each other.

    ``distinct`` has one column of different BIGINT fingerprints. Every returned
    link holds; outside crowded buckets every link is returned, in crowded ones
    enough to join the same components. That shortcut is made for ``max_bits``
    = 2; other distances compare all pairs of a bucket. More ``segments`` give
    longer join keys, which suits larger collections.
    """
    if segments <= max_bits:
        raise ValueError("the ring needs more segments than max_bits")
    value = distinct.columns[0]
    chains = ring_chains(max_bits, segments)
    equal = [[mask for mask, budget in chain if budget == 0][-1] for chain in chains]
    keyed = distinct.select(F.col(value).alias("x"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.col(value).bitwiseAND(F.lit(_signed(m))).alias("part"))
        for i, m in enumerate(equal)])).alias("k")).select("x", "k.start", "k.part")
    full = (keyed.groupBy("start", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded)
            .select("start", "part"))
    narrow = keyed.join(full, ["start", "part"], "left_anti") if max_bits == 2 else keyed
    within = F.lit(False)
    for i, chain in enumerate(chains):
        fits = F.col("start") == i
        for mask, budget in chain:
            if mask.bit_count() < BITS and budget:
                fits &= _distance(F.col("x"), F.col("y"), mask) <= budget
        within |= fits
    pairs = (narrow.join(narrow.withColumnRenamed("x", "y"), ["start", "part"])
             .where((F.col("x") < F.col("y")) & within & (_distance(F.col("x"), F.col("y")) <= max_bits))
             .select("x", "y"))
    if max_bits != 2:
        return pairs
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << b)).cast("bigint") for b in range(BITS)])
    near = (keyed.join(full, ["start", "part"], "left_semi")
            .select("start", "part", "x", F.explode(flips).alias("flip"))
            .withColumn("middle", F.col("x").bitwiseXOR(F.col("flip"))))
    low = near.groupBy("start", "part", "middle").agg(F.min("x").alias("y"))
    return pairs.unionByName(near.join(low, ["start", "part", "middle"]).where("x != y").select("x", "y"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    segments: int = 5, crowded: int = 2000) -> DataFrame:
    """``(doc_id, fingerprint BIGINT, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. NULL, empty and blank
    texts have fingerprint 0 and are linked like any other; repeated rows keep
    a row each; an empty table gives an empty one. Other columns are ignored.
    """
    prints = write_shared(fingerprints(docs, shingle_words), spark, "fingerprints")
    first = write_shared(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), spark, "distinct")
    groups = connected_components(spark, fingerprint_links(first.select("fingerprint"), max_bits, segments, crowded))
    grouped = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    root = F.coalesce("component", "fingerprint")
    smallest = grouped.groupBy(root.alias("root")).agg(F.min("first_id").alias("component_id"))
    named = grouped.select("fingerprint", root.alias("root")).join(smallest, "root").select("fingerprint",
                                                                                           "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
