"""A stored daily click aggregate, kept up to date load by load.

The job keeps two tables in one folder: the current clicks, partitioned by day,
and the aggregate of clicks per day and member of five dimensions. A later load
changes the aggregate on two kinds of days: those its clicks fall on, and those
that corrected clicks leave. Only these days are read again and rebuilt. Each
refresh adds a part to the aggregate that lists the days it covers; readers take a
day's rows from the newest part that covers it, so rows without clicks vanish and
running readers are undisturbed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money
from clickstar.operators.aggregate import by_groupings, click_measures
from clickstar.plans.ingest import DEFAULT_CUTOFF, current_rows, utc_instant
from clickstar.plans.oracle_sql import CURRENT_CLICKS_SQL
from clickstar.schema import CLICKS, FACT_KEY, LOAD_TIME
from clickstar.session import scratch_path
from clickstar.sources.current_table import add_deliveries, part_numbers, read_table, write_snapshot
from clickstar.star import Star

DIMENSIONS = ("campaignkey", "retailerkey", "locationkey", "devicekey", "link_type_name")
PART = "part="


def click_aggregate(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """``(datekey, dimension, member, clicks, atc_clicks, value_sum)`` of current clicks, in one pass over them.

    Clicks are added up per day and key with grouping sets; link types are looked
    up afterwards, for one row per day and link. A NULL or unknown member is NULL.
    """
    keys = ["campaignkey", "retailerkey", "locationkey", "devicekey", "linkkey"]
    sets = by_groupings(clicks, {k: ("datekey", k) for k in keys}, click_measures())
    rows = sets.select("datekey", "grouping", F.coalesce(*keys).alias("key"), "clicks", "atc_clicks", "value_sum")
    # All dimensions pass the lookup together, so the clicks are read and added up only once.
    by_link = F.col("grouping") == "linkkey"
    named = rows.join(links.select("linkkey", "link_type_name"), by_link & (F.col("key") == F.col("linkkey")), "left").select(
        "datekey", F.when(by_link, "link_type_name").otherwise(F.col("grouping")).alias("dimension"),
        F.when(by_link, F.col("link_type_name")).otherwise(F.col("key").cast("string")).alias("member"), "clicks", "atc_clicks", "value_sum")
    return named.groupBy("datekey", "dimension", "member").agg(*[F.sum(c).alias(c) for c in ("clicks", "atc_clicks", "value_sum")])


def _paths(folder: str) -> tuple[str, str]:
    return os.path.join(folder, "clicks"), os.path.join(folder, "aggregate")


def _write_part(rows: DataFrame, days: DataFrame, table: str) -> None:
    """Add a part that replaces the rows of ``days``; it counts once its list of days is complete."""
    number = 1 + max([-1, *part_numbers(days.sparkSession, table, PART, False)])
    rows.write.mode("errorifexists").parquet(os.path.join(f"{table}-rows", f"{PART}{number}"))
    days.select("datekey").write.mode("errorifexists").parquet(os.path.join(table, f"{PART}{number}"))


def _on_days(rows: DataFrame, days: list[int | None]) -> DataFrame:
    """``rows`` of the given days. The list prunes partitions of a table stored by day."""
    known = F.col("datekey").isin([d for d in days if d is not None])
    return rows.where(known | F.col("datekey").isNull() if None in days else known)


def _latest_values(clicks: DataFrame) -> DataFrame:
    """The aggregated columns of each click's latest delivery.

    They are kept as one value, so Spark sorts the rows of a task, which can spill, and holds no table of all its clicks.
    """
    values = F.struct("datekey", "campaignkey", "retailerkey", "locationkey", "devicekey", "linkkey", "is_atc_click", "click_value")
    key = FACT_KEY[CLICKS]
    return clicks.repartition(key).groupBy(key).agg(F.max_by(values, LOAD_TIME).alias("latest")).select("latest.*")


def store_click_aggregate(spark: SparkSession, deliveries: DataFrame, links: DataFrame, folder: str) -> None:
    """Start the stored tables in the new folder ``folder`` from all click deliveries so far."""
    clicks, aggregate = _paths(folder)
    write_snapshot(current_rows(deliveries, CLICKS), clicks)
    stored = read_table(spark, clicks, CLICKS)
    _write_part(click_aggregate(stored, links), stored.select("datekey").distinct(), aggregate)


def touched_days(stored: DataFrame, deliveries: DataFrame) -> list[int | None]:
    """Days that ``deliveries`` fall on or whose stored clicks they correct; one per day partition at most."""
    left = stored.join(deliveries.select(FACT_KEY[CLICKS]).distinct(), FACT_KEY[CLICKS], "left_semi")
    days = left.select("datekey").unionByName(deliveries.select("datekey")).distinct()
    return [r["datekey"] for r in days.collect()]


def add_to_click_aggregate(spark: SparkSession, deliveries: DataFrame, links: DataFrame, folder: str) -> list[int | None]:
    """Bring the tables in ``folder`` up to date with a later load; returns the days that were rebuilt.

    The load is added to the stored clicks last. If the job stops before that, a
    rerun finds the same days again. Adding a load twice changes no result.
    """
    clicks, aggregate = _paths(folder)
    stored = read_table(spark, clicks, CLICKS)
    days = touched_days(stored, deliveries)
    if days:
        # Clicks stored on other days are not in this load, so they are not read.
        now = _latest_values(_on_days(stored, days).unionByName(deliveries.select(*stored.columns)))
        _write_part(click_aggregate(now, links), spark.createDataFrame([(d,) for d in days], "datekey int"), aggregate)
        add_deliveries(deliveries, clicks)
    return days


def read_click_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The stored aggregate: each day's rows from the newest part that covers it."""
    table = _paths(folder)[1]
    parts = part_numbers(spark, table, PART)
    read = lambda at, n: spark.read.parquet(os.path.join(at, f"{PART}{n}")).withColumn("part", F.lit(n))
    rows, days = read(f"{table}-rows", parts[0]), read(table, parts[0])
    for n in parts[1:]:
        rows, days = rows.unionByName(read(f"{table}-rows", n)), days.unionByName(read(table, n))
    newest = days.groupBy(F.col("datekey").alias("day")).agg(F.max("part").alias("newest"))
    kept = rows.join(newest, F.col("datekey").eqNullSafe(F.col("day")) & (F.col("part") == F.col("newest")), "left_semi")
    return kept.select("datekey", "dimension", "member", "clicks", "atc_clicks", as_money("value_sum").alias("total_link_value"))


def refresh_click_aggregate(spark, source, cutoff: str = DEFAULT_CUTOFF, output: str | None = None) -> DataFrame:
    """Store the daily click aggregate of the deliveries before ``cutoff`` (UTC), then refresh it with the later ones.

    Returns the whole aggregate: clicks, add-to-cart clicks and value per day and
    member of each dimension. It equals one built from all deliveries at once.
    """
    star = Star.of(spark, source)
    raw, before = star.table(CLICKS), F.lit(utc_instant(cutoff))
    folder = output or scratch_path(spark, "click_aggregate")
    store_click_aggregate(spark, raw.where(F.col(LOAD_TIME) < before), star.dimlink, folder)
    add_to_click_aggregate(spark, raw.where(F.col(LOAD_TIME) >= before), star.dimlink, folder)
    return read_click_aggregate(spark, folder)


REFRESH_CLICK_AGGREGATE_SQL = f"WITH c AS ({CURRENT_CLICKS_SQL}), m AS (" + " UNION ALL ".join(
    f"SELECT datekey, '{d}' AS dimension, {d}::VARCHAR AS member, is_atc_click, click_value FROM c LEFT JOIN dimlink USING (linkkey)"
    for d in DIMENSIONS) + """)
SELECT datekey, dimension, member, count(*) AS clicks, count(CASE WHEN is_atc_click THEN 1 END) AS atc_clicks,
  coalesce(sum(click_value)::DOUBLE, 0.0) AS total_link_value FROM m GROUP BY 1, 2, 3"""
