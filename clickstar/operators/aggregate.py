"""Report builders: single-value KPIs, ratios, daily trends, breakdowns and leaderboards.

Every builder aggregates a fact by its foreign key *before* attaching labels,
so a hot member (one link may hold a tenth of all clicks) is absorbed by the
map-side partial aggregation and the label join sees one row per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, atc_clicks, n_rows, percent


def kpi(fact: DataFrame, measure: Column) -> DataFrame:
    """One row, ``value``: a global aggregate (0 for counts over no rows)."""
    return fact.agg(measure.alias("value"))


def count_kpi(fact: DataFrame) -> DataFrame:
    return kpi(fact, n_rows())


def atc_kpi(fact: DataFrame) -> DataFrame:
    return kpi(fact, atc_clicks())


def value_kpi(fact: DataFrame) -> DataFrame:
    """Exact decimal sum of ``click_value`` as DOUBLE; 0.0 with no value."""
    return kpi(fact, as_money(F.sum("click_value")))


def rate_kpi(numerator: DataFrame, denominator: DataFrame) -> DataFrame:
    """One row: ``100.0 * rows(numerator) / rows(denominator)``, 0.0 when the latter is 0.

    Both sides are reduced to one row each and stacked, so no join is needed.
    """
    num = numerator.agg(n_rows().alias("num")).select("num", F.lit(0).cast("bigint").alias("den"))
    den = denominator.agg(n_rows().alias("den")).select(F.lit(0).cast("bigint").alias("num"), "den")
    return num.unionByName(den).agg(percent(F.sum("num"), F.sum("den")).alias("value"))


def daily(fact: DataFrame, days: DataFrame) -> DataFrame:
    """``(date, value)``: facts per calendar date over the given calendar rows, date ascending.

    Days without facts are absent. Facts are first counted per day key, then
    matched to the calendar (NULL and unknown keys drop out).
    """
    per_key = fact.groupBy("datekey").agg(n_rows().alias("n"))
    return (
        per_key.join(days.select("datekey", "fulldate"), "datekey")
        .groupBy("fulldate")
        .agg(F.sum("n").alias("value"))
        .select(F.col("fulldate").alias("date"), "value")
        .orderBy("date")
    )


def breakdown(fact: DataFrame, dim: DataFrame, key: str, label: str,
              drop_null: bool = True, drop_empty: bool = False) -> DataFrame:
    """``(category, value)``: facts per label of their member, largest first.

    Labels group exactly as stored; members sharing a label merge. Facts with a
    NULL or unmatched key drop out.
    """
    per_key = fact.groupBy(key).agg(n_rows().alias("n"))
    rows = per_key.join(dim.select(key, label), key)
    if drop_null:
        rows = rows.where(F.col(label).isNotNull())
    if drop_empty:
        rows = rows.where(F.col(label) != F.lit(""))
    return (
        rows.groupBy(label)
        .agg(F.sum("n").alias("value"))
        .select(F.col(label).alias("category"), "value")
        .orderBy(F.col("value").desc(), F.col("category").asc_nulls_last())
    )


def click_measures(prefix: str = "") -> list[Column]:
    """Per-member click measures: clicks, ATC clicks and the exact value sum (decimal)."""
    return [
        n_rows().alias(f"{prefix}clicks"),
        atc_clicks().alias(f"{prefix}atc_clicks"),
        F.sum("click_value").alias(f"{prefix}value_sum"),
    ]


def member_totals(fact: DataFrame, key: str) -> DataFrame:
    """``(key, clicks, atc_clicks, value_sum)`` per member, the partial aggregate of every leaderboard."""
    return fact.groupBy(key).agg(*click_measures())


def by_groupings(fact: DataFrame, groupings: dict[str, tuple[str, ...]], measures: list[Column]) -> DataFrame:
    """``measures`` under several groupings from one pass over ``fact``.

    ``grouping`` names each row's grouping; keys that it does not use are NULL.
    """
    keys = [*dict.fromkeys(k for used in groupings.values() for k in used)]
    # The level of a row has a bit for each key, the last key's being the lowest, that is 1 where the key is not used.
    levels = {name: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in used) for name, used in groupings.items()}
    rows = fact.groupingSets([[*used] for used in groupings.values()], *keys).agg(F.grouping_id(*keys).alias("_level"), *measures)
    name = F.coalesce(*[F.when(F.col("_level") == n, F.lit(k)) for k, n in levels.items()])
    return rows.withColumn("grouping", name).drop("_level")
