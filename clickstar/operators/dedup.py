"""Reduce a delivery feed to its current rows: one row per key, the latest delivery.

Facts arrive as deliveries: a row may come again later (a redelivery, maybe with
corrected values) or twice with the same load time (an exact copy). The current
row of a key is the delivery with the greatest load time; deliveries equal in
key and load time are identical, so no further tie rule is needed.

The reduction is an aggregation on the key with one ``max_by`` per column.
Catalyst prunes the aggregates a report does not use, so a report reads and
shuffles only the columns it needs. Rows are shuffled on the key first: few keys
come again within one input split, so aggregating there saves nothing, yet with
text columns it would sort the whole split in memory. A key holds a handful of
deliveries, so the shuffle has no hot group.

Jobs that store or return whole rows use :func:`latest_rows`, which picks a row
instead of aggregating each column: with text columns, an aggregation would sort
the rows all the same and then update every column for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: str = "loaded_at", joined: bool = False) -> DataFrame:
    """One row per ``key`` (a column or several): the values of its row with the greatest ``order``.

    ``joined`` rows come from a join on the key, whose shuffle, if it has one, is used again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.max_by(c, order).alias(c) for c in others] + [F.max(order).alias(order)]
    return (df if joined else df.repartition(*keys)).groupBy(*keys).agg(*aggs).select(*df.columns)


def latest_rows(df: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """The rows of :func:`latest_per_key`, faster when all columns are used."""
    newest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    ranked = df.repartition(key).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where("_rank = 1").select(*df.columns)


def upsert_latest(target: DataFrame, batch: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """Merge a batch of deliveries into a current table by ``key``; the latest delivery wins.

    A batch row with a new key is inserted; one with a stored key replaces the
    stored row when it is later, otherwise it is ignored. Only the keys the
    batch touches are regrouped: the rest of the target passes through an
    anti-join, which adaptive execution runs as a broadcast when the batch is
    small, so the target itself is not shuffled. Merging the same batch again
    changes nothing.
    """
    batch = batch.select(*target.columns)
    keys = batch.select(key).distinct()
    untouched = target.join(keys, key, "left_anti")
    touched = target.join(keys, key, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_rows(touched, key, order))
