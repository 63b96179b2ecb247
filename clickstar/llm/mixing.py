"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it. The rates have
to give each source its target number of words, and no rate exceeds a bound.
They should also leave each length class (short texts, articles, books) with as
many words as it has in the corpus, or a source of long documents would change
the lengths that a model sees. Of all such rates, entropy balancing picks those
closest to taking every document once, in relative entropy weighted by words.

The solution tilts the rates exponentially: a document's rate is
exp(dual variable of its source + dual variable of its length class). Newton's
method solves the convex dual. Each step is a Spark job that sums value,
gradient and Hessian over all sources, whose own dual variables have a closed
form; only the few numbers of the length classes reach the driver. The rates are
then rounded into whole copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.ranking import dense_positions
from clickstar.session import write_shared

WORD = r"[^\x20\x09-\x0D]+"
LENGTHS = (64, 512, 4096)
NEWTON_STEPS = 40
ROWS_ROUNDED_TOGETHER = 2000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def target_words(spark: SparkSession, sources: DataFrame, weights=(5, 2, 1), most: float = 3.0) -> DataFrame:
    """``sources(source, source_size)`` with the words each source should give, ``target``.

    Sources in code-point order (NULL last) take ``weights`` in turn and share
    the sum of all sizes by them. No target exceeds ``most`` times its source's
    size; what a source cannot give is shared again among the others by weight
    until no target is above its bound. Needs ``most`` of at least 1.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = dense_positions(spark, sources, [F.col("source").asc_nulls_last()], "place").select(
        "source", "source_size", turn.alias("weight"))
    ranked = write_shared(ranked, spark, "source-weights")
    bound = F.col("source_size") * most
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        capped = bound <= F.col("weight") * F.lit(level)
        given, open_weight, now_full = ranked.agg(
            F.coalesce(F.sum(F.when(capped, bound)), F.lit(0.0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)),
            F.count_if(capped)).first()
        if now_full == full or not open_weight:
            break
        level, full = (total - given) / open_weight, now_full
    return ranked.select("source", "source_size", F.least(bound, F.col("weight") * F.lit(level)).alias("target"))


def tilted_rates(words: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """``(rates, dual variables)`` of sources that meet their targets, given the length classes' dual variables.

    ``words`` has a row per source and a column per class, as have the rates
    ``min(most, exp(dual + tilt))``. The words that a source gives are the least,
    over all choices of classes held at the bound, of a line in exp(dual), so
    exp(dual) is the greatest root of these lines. Classes reach the bound in
    the order of their tilt. A source whose target is its bound has an infinite
    dual; one without a target has minus infinity.
    """
    held = tilt[None, :] >= np.append(tilt, np.inf)[:, None]
    line = np.where(held, 0.0, np.exp(tilt)) @ words.T
    left = target - most * (held @ words.T)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(line > 0, left / line, 0.0).max(axis=0)
        scale[target >= most * words.sum(axis=1) * (1 - 1e-12)] = np.inf
        scale[target <= 0] = 0.0
        return np.minimum(most, scale[:, None] * np.exp(tilt)), np.log(scale)


def dual_terms(words: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float) -> np.ndarray:
    """The sources' part of the dual at ``tilt``: value, gradient and Hessian, one after another."""
    rates, dual = tilted_rates(words, target, tilt, most)
    given = rates * words
    free = np.isfinite(dual)
    power = dual[free, None] + tilt
    value = (words[free] * np.where(rates[free] < most, rates[free], most * (1 + power - np.log(most)))).sum()
    value += most * (words[np.isposinf(dual)] @ tilt).sum() - (target[free] * dual[free]).sum()
    moving = np.where((rates < most) & free[:, None], given, 0.0)
    total = np.maximum(moving.sum(axis=1), 1e-300)
    hessian = np.diag(moving.sum(axis=0)) - (moving / total[:, None]).T @ moving
    return np.concatenate(([value], given.sum(axis=0), hessian.ravel()))


def length_tilts(sources: DataFrame, classes: int, most: float, slack: float = 0.01) -> np.ndarray:
    """Dual variables of the length classes, for ``sources(target, words)`` with the words per class as an array.

    Sources meet their targets exactly. A class may miss its own words by
    ``slack`` times all words for each unit of its dual variable, so there is a
    solution even where the two kinds of targets contradict each other.
    """
    wanted = np.array(sources.agg(*[F.coalesce(F.sum(F.col("words")[k]), F.lit(0.0)) for k in range(classes)]).first())
    give = slack * wanted.sum()
    if not give:
        return np.zeros(classes)

    def terms(tilt: np.ndarray):
        def run(batches):
            for batch in batches:
                words = batch.column(1).flatten().to_numpy().reshape(-1, classes)
                part = dual_terms(words, batch.column(0).to_numpy(), tilt, most)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(part)), pa.int32()), pa.array(part)], ["at", "part"])

        summed = sources.select("target", "words").mapInArrow(run, "at int, part double").groupBy("at").agg(F.sum("part"))
        found = np.array([v for _, v in sorted(map(tuple, summed.collect()))])
        gradient = found[1:1 + classes] - wanted + give * tilt
        hessian = found[1 + classes:].reshape(classes, classes) + give * np.eye(classes)
        return found[0] - wanted @ tilt + give / 2 * tilt @ tilt, gradient, hessian

    tilt = np.zeros(classes)
    value, gradient, hessian = terms(tilt)
    step = -np.linalg.solve(hessian, gradient)
    for _ in range(NEWTON_STEPS):
        if np.abs(gradient).max() <= 1e-6 * wanted.sum() or np.abs(step).max() < 1e-9:
            break
        at = terms(tilt + step)
        if at[0] > value + 0.1 * gradient @ step + 1e-12 * abs(value):
            step = step / 2
            continue
        tilt, (value, gradient, hessian) = tilt + step, at
        step = -np.linalg.solve(hessian, gradient)
    return np.round(tilt, 7)  # sums differ in their last digits with the order of rows; copies must not


def rounded_copies(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Whole copies of documents that should each be taken ``rates`` times; ``sizes`` in descending order.

    Every document gets the whole part of its rate, and one copy more whenever
    that brings the words taken so far nearer to the words owed. What a long
    document leaves open, the shorter ones after it make up for.
    """
    whole = np.floor(rates + 1e-9).astype(np.int64)
    part = np.where(rates - whole > 1e-9, rates - whole, 0.0)
    copies, owed = np.where(sizes > 0, whole, 0), 0.0
    for i in np.flatnonzero((part > 0) & (sizes > 0)).tolist():
        owed += part[i] * sizes[i]
        if 2 * owed >= sizes[i]:
            copies[i] += 1
            owed -= sizes[i]
    return copies


def _round_group(group: pa.Table) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("draw", "ascending")])
    copies = rounded_copies(group["size"].to_numpy(), group["rate"].to_numpy())
    return group.select(["doc_id", "source", "size", "source_size", "target"]).append_column(
        "copies", pa.array(copies, pa.int64()))


def mix_sources(spark: SparkSession, docs: DataFrame, weights=(5, 2, 1), most: float = 3.0, lengths=LENGTHS) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` for every row of ``docs(doc_id, text, source)``.

    ``size`` counts words, ``copies`` is how often the mix takes the document and
    ``taken`` the words that gives. ``lengths`` are the greatest sizes of all
    length classes but the last. A document's copies are the rate of its source
    and length class, rounded up or down so that the words taken come near the
    target. Rows are rounded in groups of about 2,000 of one source, drawn by a
    hash of doc_id and text, so a source of any size is rounded by many tasks and
    reruns agree.

    A NULL source is a source of its own. Documents without words give none.
    Repeated rows count each; an empty table gives an empty one.
    """
    size = word_count(F.col("text"))
    length = sum((F.when(F.col("size") > limit, 1).otherwise(0) for limit in lengths), F.lit(0))
    sized = write_shared(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string"), size.alias("size"),
        F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).alias("draw")), spark, "document-sizes")
    classes = len(lengths) + 1
    totals = write_shared(sized.withColumn("length", length).groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"),
        F.array(*[F.sum(F.when(F.col("length") == k, F.col("size")).otherwise(0)).cast("double") for k in range(classes)])
        .alias("words")), spark, "source-words")
    targets = target_words(spark, totals.select("source", "source_size"), weights, most)
    sources = write_shared(targets.join(totals.select(F.col("source").alias("of"), "rows", "words"),
                                        F.col("source").eqNullSafe(F.col("of"))).drop("source"), spark, "source-targets")
    tilt = length_tilts(sources, classes, most)

    def rate(batches):
        for batch in batches:
            words = batch.column("words").flatten().to_numpy().reshape(-1, classes)
            rates = tilted_rates(words, batch.column("target").to_numpy(), tilt, most)[0]
            yield batch.append_column("rates", pa.array(list(rates), pa.list_(pa.float64())))

    rates = write_shared(sources.mapInArrow(rate, ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in sources.schema.fields) + ", rates array<double>"), spark, "source-rates")
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.col("rates")[length].alias("rate"), "draw",
        F.pmod("draw", F.ceil(F.col("rows") / ROWS_ROUNDED_TOGETHER)).alias("part"))
    return joined.groupBy("source", "part").applyInArrow(
        _round_group, "doc_id bigint, source string, size bigint, source_size bigint, target double, copies bigint"
    ).withColumn("taken", F.col("copies") * F.col("size"))
