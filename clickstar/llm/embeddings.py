"""Near-duplicate vectors by random-hyperplane signs, exact cosines and connected components.

The signs of a vector's products with random hyperplanes form a bucket key, in
several independent tables. Vectors that share a bucket in some table are
compared by exact cosine in double precision. The number of tables follows from
the wanted recall at the threshold, the number of signs from the number of
vectors, so buckets keep their size as the collection grows.

Equal vectors are compared once and counted. A bucket with more than ``block``
vectors is split into blocks, and each pair of blocks is a task's work of its
own, so every bucket is compared completely.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.components import connected_components
from clickstar.session import write_shared

ROWS_AT_ONCE = 256


def table_plan(vectors: int, threshold: float, recall: float, bucket: int = 256) -> tuple[int, int]:
    """``(tables, signs per table)``: a pair at ``threshold`` shares a bucket with probability ``recall`` at least."""
    signs = min(60, max(4, round(math.log2(max(vectors, 1) / bucket)) if vectors else 4))
    same = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    hit = same ** signs
    tables = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
    return max(1, tables), signs


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _smallest_linked(close: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest id in its component."""
    root = ids.copy()
    while True:
        low = root.copy()
        for i in range(0, len(ids), ROWS_AT_ONCE):
            part = close[i:i + ROWS_AT_ONCE]
            low[i:i + ROWS_AT_ONCE] = np.minimum(low[i:i + ROWS_AT_ONCE],
                                                 np.where(part, root, np.iinfo(np.int64).max).min(axis=1))
        if (low == root).all():
            return root
        root = low


def _compare(threshold: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies = group.column("class_id").to_numpy(), group.column("copies").to_numpy()
        block, low, high = (group.column(c).to_numpy() for c in ("block", "low", "high"))
        table = group.column("table")[0].as_py()
        keys = _vectors(group.column("keys").chunk(0)).astype(np.int64) if table else None
        data = _vectors(group.column("embedding").chunk(0))
        norm = np.sqrt((data * data).sum(axis=1))
        within = low[0] == high[0]
        close = np.zeros((len(ids), len(ids)), bool)
        links = np.zeros(len(ids), np.int64)
        for i in range(0, len(ids), ROWS_AT_ONCE):
            rows = slice(i, i + ROWS_AT_ONCE)
            near = (data[rows] @ data.T) / (norm[rows, None] * norm) >= threshold
            near[np.arange(len(near)), np.arange(i, i + len(near))] = False
            if not within:
                near &= block[rows, None] != block
            close[rows] = near
            x, y = np.nonzero(near)
            if table and len(x):  # an earlier table has counted pairs that also met there
                new = np.ones(len(x), bool)
                for t in range(table):
                    new &= keys[x + i, t] != keys[y, t]
                x, y = x[new], y[new]
            links[rows] += np.bincount(x, copies[y], len(near)).astype(np.int64)
        linked = np.flatnonzero(close.any(axis=1))
        root = _smallest_linked(close[np.ix_(linked, linked)], ids[linked])
        return pa.table({"class_id": ids[linked], "links": links[linked], "root": root})

    return run


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95, recall: float = 0.9995,
                 block: int = 2048, seed: int = 5) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors at a cosine of ``threshold`` or more,
    ``component_id`` is the smallest vec_id reachable over such links and
    ``kept`` marks it. Vectors that are NULL, empty or zero, or hold a NULL or
    non-finite component, link with nothing; nor do vectors of different
    lengths. Repeated rows count as vectors of their own, also where a vec_id
    comes again with another vector: each row then has its own links. Rows
    without a vec_id link and count like any other, but name no component; alone
    or among themselves, their component_id and ``kept`` are NULL. An empty table
    gives an empty one.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("value", F.when(usable, F.struct(
        F.xxhash64("embedding"), F.xxhash64(F.lit(seed), F.reverse("embedding")))))
    named = write_shared(rows.select("vec_id", "value"), spark, "vector-names")
    classes = write_shared(named.where("value IS NOT NULL").groupBy("value").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("class_id", F.monotonically_increasing_id()), spark, "vector-classes")
    tables, signs = table_plan(classes.count(), threshold, recall)

    def sign(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(2)
            sizes = np.diff(column.offsets.to_numpy())
            keys = np.empty((len(column), tables), np.int64)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng((seed, int(size))).normal(size=(int(size), tables * signs))
                at = np.flatnonzero(sizes == size)
                side = _vectors(column.take(pa.array(at))) @ planes[size] > 0
                power = 1 << np.arange(signs, dtype=np.int64)
                keys[at] = (side.reshape(len(at), tables, signs) * power).sum(axis=2)
            offsets = pa.array(np.arange(len(column) + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                                             ["class_id", "copies", "embedding", "keys"])

    first = rows.join(classes, (rows["value"] == classes["value"]) & F.col("vec_id").eqNullSafe(F.col("first_id")))
    signed = write_shared(first.dropDuplicates(["class_id"]).select("class_id", "copies", "embedding").mapInArrow(
        sign, "class_id bigint, copies bigint, embedding array<double>, keys array<bigint>"), spark, "signed-vectors")
    placed = signed.select("*", F.posexplode("keys").alias("table", "bucket"), F.size("embedding").alias("width"))
    bucket = ["table", "bucket", "width"]
    full = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *bucket, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    spread = placed.join(full, bucket).withColumn("block", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = spread.select(*bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           "block", "class_id", "copies", "embedding", "keys")
    found = write_shared(groups.groupBy(*bucket, "low", "high").applyInArrow(
        _compare(threshold), "class_id bigint, links bigint, root bigint"), spark, "vector-links")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(spark, found.select("class_id", "root")).withColumnRenamed("node", "class_id")
    grouped = write_shared(classes.join(links, "class_id", "left").join(components, "class_id", "left").select(
        "value", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component")), spark, "vector-components")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = grouped.join(smallest, "component").select("value", "n_links", "component_id")
    joined = named.join(result, "value", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
