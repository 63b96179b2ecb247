"""Batch loading of delivery feeds into current fact tables.

The current table of a fact holds one row per fact key, copied from its
latest delivery, and is written as Parquet partitioned by day key (NULL day
keys land in Spark's default partition). Reports can then run on it directly
(``Star.from_parquet(..., current=True)``) without reducing deliveries again,
and date windows prune whole partitions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.dedup import latest_rows
from clickstar.schema import CLICKS, FACT_KEY, LOAD_TIME, SCHEMAS, VISITS
from clickstar.session import scratch_path
from clickstar.sources.conform import conform
from clickstar.sources.current_table import add_deliveries, read_table, write_snapshot
from clickstar.star import Star


def current_rows(deliveries: DataFrame, fact: str) -> DataFrame:
    """Check deliveries against the declared schema and keep the latest per fact key."""
    return latest_rows(conform(deliveries, SCHEMAS[fact], fact), FACT_KEY[fact], LOAD_TIME)


def _ingest(spark, source, fact: str, output: str | None) -> DataFrame:
    star = Star.of(spark, source)
    path = output or scratch_path(spark, f"current_{fact}")
    write_snapshot(current_rows(star.table(fact), fact), path)
    return read_table(spark, path, fact)


def ingest_link_clicks(spark, source, output: str | None = None) -> DataFrame:
    """Load raw click deliveries into a current click table at ``output`` and return it.

    A rerun adds a new snapshot, which replaces the earlier ones for readers.
    """
    return _ingest(spark, source, CLICKS, output)


def ingest_page_visits(spark, source, output: str | None = None) -> DataFrame:
    """Load raw page-visit deliveries into a current visit table at ``output`` and return it; reruns as for clicks."""
    return _ingest(spark, source, VISITS, output)


def build_current_star(spark, source, output: str) -> Star:
    """Write a serving copy of the star into the new folder ``output`` and return it.

    Facts become current tables partitioned by day key; dimensions are copied
    as they are. Reports over the returned star skip the latest-delivery
    reduction, and their calendar windows prune day partitions at the scan.
    """
    star = Star.of(spark, source)
    for fact in (CLICKS, VISITS):
        write_snapshot(current_rows(star.table(fact), fact), os.path.join(output, f"{fact}.parquet"))
    for name in SCHEMAS:
        if name not in (CLICKS, VISITS):
            star.table(name).write.mode("errorifexists").parquet(os.path.join(output, f"{name}.parquet"))
    return Star.from_parquet(spark, output, current=True)


DEFAULT_CUTOFF = "2024-04-01 00:00:00"


def utc_instant(value) -> dt.datetime:
    """An aware UTC datetime from an ISO string or datetime (naive values are read as UTC)."""
    t = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def merge_click_deliveries(spark, source, cutoff: str = DEFAULT_CUTOFF, output: str | None = None) -> DataFrame:
    """Store the current clicks of deliveries before ``cutoff`` (UTC) at ``output``, then merge the later ones into it.

    The result equals the current table built from all deliveries at once.
    """
    raw = Star.of(spark, source).table(CLICKS)
    boundary = F.lit(utc_instant(cutoff))
    path = output or scratch_path(spark, "merged_clicks")
    write_snapshot(current_rows(raw.where(F.col(LOAD_TIME) < boundary), CLICKS), path)
    add_deliveries(raw.where(F.col(LOAD_TIME) >= boundary), path)
    return read_table(spark, path, CLICKS)


INGEST_LINK_CLICKS_SQL = ("SELECT * FROM factlinkclicks "
                          "QUALIFY row_number() OVER (PARTITION BY clickfactkey ORDER BY loaded_at DESC) = 1")
INGEST_PAGE_VISITS_SQL = ("SELECT * FROM factpagevisits "
                          "QUALIFY row_number() OVER (PARTITION BY pagevisitfactkey ORDER BY loaded_at DESC) = 1")

# Upserting the later deliveries into the earlier current table gives the one-shot current table.
MERGE_CLICK_DELIVERIES_SQL = INGEST_LINK_CLICKS_SQL
