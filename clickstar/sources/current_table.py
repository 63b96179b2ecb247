"""The stored current table of a fact, shared by loads, merges and streams.

A table is a folder of numbered parts, each written once: ``snapshot=<n>`` holds
all current rows after part n, partitioned by day; ``batch=<n>`` holds later
deliveries. Readers take the newest complete snapshot and the batches after it,
and keep the latest delivery per fact key. A part without Spark's success marker
does not exist for them. Nothing is deleted, so running readers are undisturbed.

A table is fed either by one stream, whose batch ids number the parts, or by
loads and merges, which take the next free number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickstar.operators.dedup import latest_rows
from clickstar.schema import FACT_KEY, LOAD_TIME, SCHEMAS

SNAPSHOT, BATCH = "snapshot=", "batch="


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, os.path.join(folder, "_SUCCESS"))
    return bool(fs.exists(p))


def part_numbers(spark: SparkSession, table: str, prefix: str, complete: bool = True) -> list[int]:
    """Numbers of the table's parts of one kind, in order; only complete ones unless told otherwise."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()
                  and (not complete or committed(spark, os.path.join(table, n))))


def read_batches(spark: SparkSession, table: str, schema, after: int = -1, before: int | None = None) -> DataFrame:
    """Rows of the complete batches numbered above ``after`` and below ``before``; empty if there are none."""
    paths = [os.path.join(table, f"{BATCH}{n}") for n in part_numbers(spark, table, BATCH)
             if n > after and (before is None or n < before)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _next_number(spark: SparkSession, table: str) -> int:
    return 1 + max([-1, *part_numbers(spark, table, SNAPSHOT, False), *part_numbers(spark, table, BATCH, False)])


def write_snapshot(rows: DataFrame, table: str, number: int | None = None) -> None:
    """Write all current rows as a new snapshot; earlier parts no longer count.

    Rows are rebalanced by day first so each day gets few, well-sized files;
    adaptive execution splits a hot day over several tasks.
    """
    number = _next_number(rows.sparkSession, table) if number is None else number
    rows.hint("rebalance", "datekey").write.mode("errorifexists").partitionBy("datekey").parquet(
        os.path.join(table, f"{SNAPSHOT}{number}"))


def add_deliveries(rows: DataFrame, table: str) -> None:
    """Add later deliveries to the table; adding the same ones again changes nothing that a reader sees."""
    rows.write.mode("errorifexists").parquet(
        os.path.join(table, f"{BATCH}{_next_number(rows.sparkSession, table)}"))


def read_table(spark: SparkSession, table: str, fact: str) -> DataFrame:
    """The current rows of ``fact`` stored at ``table``; a folder without numbered parts is read as plain Parquet."""
    schema, names = SCHEMAS[fact], SCHEMAS[fact].names
    snapshots = part_numbers(spark, table, SNAPSHOT)
    newest = snapshots[-1] if snapshots else -1
    later = [n for n in part_numbers(spark, table, BATCH) if n > newest]
    if not snapshots and not later:
        started = part_numbers(spark, table, SNAPSHOT, False) + part_numbers(spark, table, BATCH, False)
        return spark.createDataFrame([], schema) if started else spark.read.parquet(table)
    batches = read_batches(spark, table, schema, newest).select(*names)
    if not snapshots:
        return latest_rows(batches, FACT_KEY[fact], LOAD_TIME)
    rows = spark.read.schema(schema).parquet(os.path.join(table, f"{SNAPSHOT}{newest}")).select(*names)
    return latest_rows(rows.unionByName(batches), FACT_KEY[fact], LOAD_TIME) if later else rows


def compact_table(spark: SparkSession, table: str, fact: str) -> None:
    """Fold the complete batches into a new snapshot; a stream into the table goes on after it."""
    batches = part_numbers(spark, table, BATCH)
    if batches and batches[-1] not in part_numbers(spark, table, SNAPSHOT):
        write_snapshot(read_table(spark, table, fact), table, batches[-1])
