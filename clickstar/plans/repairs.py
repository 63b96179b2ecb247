"""Recover lost foreign keys of clicks from the other clicks on the same link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import n_rows
from clickstar.operators.aggregate import by_groupings
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.schema import FACT_KEY, CLICKS
from clickstar.session import scratch_path, write_shared
from clickstar.sources.current_table import write_snapshot
from clickstar.star import Star

DIMENSIONS = {"campaignkey": "dimcampaign", "pagekey": "dimpage", "productkey": "dimproduct", "retailerkey": "dimretailer"}
MIN_PERCENT = 90


def usual_keys(clicks: DataFrame, star: Star, min_percent: float) -> DataFrame:
    """``(linkkey, <column>_usual, <column>_support)``: keys that nearly all of a link's matching clicks carry.

    One pass counts clicks per link and key, so a link with many clicks is a few rows afterwards.
    """
    counts = by_groupings(clicks.where("linkkey IS NOT NULL"), {c: ("linkkey", c) for c in DIMENSIONS}, [n_rows().alias("n")])
    found = None
    for column, dimension in DIMENSIONS.items():
        own = counts.where(F.col("grouping") == column).select("linkkey", column, "n").join(
            star.table(dimension).select(column), column, "left_semi")
        best = own.groupBy("linkkey").agg(F.max_by(column, "n").alias("key"), F.max("n").alias("support"), F.sum("n").alias("all"))
        best = best.where(F.col("support") * 100.0 >= F.col("all") * float(min_percent)).select(
            "linkkey", F.struct("key", "support").alias(f"{column}_usual"))
        found = best if found is None else found.join(best, "linkkey", "full")
    return found


def repair_unmatched_clicks(spark, source, min_percent: float = MIN_PERCENT, output: str | None = None) -> DataFrame:
    """Write the current clicks with repaired keys as a table at ``output`` and return one row per replaced key.

    A NULL or unmatched campaign, page, product or retailer key is replaced if at
    least ``min_percent`` percent of the link's clicks with a matching key carry the
    same one. Matching keys never change, nor do clicks without a link.
    """
    if not 50 < min_percent <= 100:
        raise ValueError("min_percent must be above 50 and at most 100")
    star = Star.of(spark, source)
    clicks = write_shared(star.clicks, spark, "clicks-to-repair")
    rows = clicks.join(usual_keys(clicks, star, min_percent), "linkkey", "left")
    for column, dimension in DIMENSIONS.items():
        known = star.table(dimension).select(column, F.lit(True).alias(f"{column}_known"))
        rows = rows.join(known, column, "left")
    lost = {c: F.col(f"{c}_known").isNull() & F.col(f"{c}_usual").isNotNull() for c in DIMENSIONS}
    repaired = {c: F.when(lost[c], F.col(f"{c}_usual.key")).otherwise(F.col(c)) for c in DIMENSIONS}
    write_snapshot(rows.withColumns(repaired).select(*clicks.columns), output or scratch_path(spark, "repaired_clicks"))
    changes = F.array(*[F.when(lost[c], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_key"), F.col(f"{c}_usual.key").alias("new_key"),
                                                 F.col(f"{c}_usual.support").alias("support"))) for c in DIMENSIONS])
    return rows.select(FACT_KEY[CLICKS], F.explode(F.array_compact(changes)).alias("x")).select(FACT_KEY[CLICKS], "x.*")


REPAIR_UNMATCHED_CLICKS_SQL = WITH_CURRENT.rstrip() + "".join(f""",
{c}_n AS (SELECT linkkey, {c} AS k, count(*) AS n FROM c JOIN {d} USING ({c}) WHERE linkkey IS NOT NULL GROUP BY 1, 2),
{c}_u AS (SELECT linkkey, arg_max(k, n) AS new_key, max(n) AS support FROM {c}_n GROUP BY 1 HAVING max(n) * 100.0 >= sum(n) * {MIN_PERCENT})"""
    for c, d in DIMENSIONS.items()) + "\n" + " UNION ALL ".join(
    f"SELECT clickfactkey, '{c}' AS column_name, {c} AS old_key, new_key, support FROM c JOIN {c}_u USING (linkkey) "
    f"WHERE {c} IS NULL OR {c} NOT IN (SELECT {c} FROM {d})" for c, d in DIMENSIONS.items())
