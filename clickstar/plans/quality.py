"""Data-quality jobs over the star: dangling keys, calendar gaps, redeliveries, lateness and label hygiene.

Each check reduces facts to small per-value aggregates before comparing them
with dimensions, so it reads every fact row once and shuffles little.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import date_of_key, n_rows
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.schema import CLICKS, FACT_KEY, FOREIGN_KEYS, LOAD_TIME, SCHEMAS, VISITS
from clickstar.session import scratch_path, write_shared
from clickstar.star import Star


def _dimension_keys(star: Star, fact: str) -> DataFrame:
    """``(key_column, key_value)`` for every row of every dimension a fact points to."""
    frames = []
    for col, dim in FOREIGN_KEYS[fact]:
        dim_key = SCHEMAS[dim].fields[0].name
        frames.append(star.table(dim).select(F.lit(col).alias("key_column"),
                                             F.col(dim_key).cast("bigint").alias("key_value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stacked_keys(df: DataFrame, fact: str, extra: list[str] | None = None) -> DataFrame:
    """One row per (fact row, foreign key): ``(<extra>, key_column, key_value)``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("bigint").alias("key_value"))
                                for c, _ in FOREIGN_KEYS[fact]])).alias("k")
    return df.select(*(extra or []), pairs).select(*(extra or []), "k.key_column", "k.key_value")


def _key_counts(star: Star, fact: str) -> DataFrame:
    """Per (key_column, key_value): rows using it and whether a dimension row matches."""
    per_value = _stacked_keys(star.current(fact), fact).groupBy("key_column", "key_value").agg(n_rows().alias("n"))
    known = _dimension_keys(star, fact).distinct().withColumn("known", F.lit(True))
    return per_value.join(known, ["key_column", "key_value"], "left")


def orphan_fact_keys(spark, source) -> DataFrame:
    """Per fact and foreign-key column: NULL keys, rows with dangling keys and distinct dangling values."""
    star = Star.of(spark, source)
    parts = []
    for fact in (CLICKS, VISITS):
        counts = _key_counts(star, fact)
        dangling = F.col("key_value").isNotNull() & F.col("known").isNull()
        parts.append(counts.groupBy("key_column").agg(
            F.sum(F.when(F.col("key_value").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(dangling, F.col("n")).otherwise(0)).alias("orphan_keys"),
            F.count_if(dangling).alias("orphan_values"),
        ).withColumn("fact_table", F.lit(fact)))
    found = parts[0].unionByName(parts[1])
    # Every (fact, column) pair is reported, with zeros when the fact is empty.
    pairs = spark.createDataFrame([(f, c, i) for f in (CLICKS, VISITS) for i, (c, _) in enumerate(FOREIGN_KEYS[f])],
                                  "fact_table string, key_column string, ord int")
    return (pairs.join(found, ["fact_table", "key_column"], "left")
            .select("fact_table", "key_column",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("null_keys", "orphan_keys", "orphan_values")], "ord")
            .orderBy("fact_table", "ord").drop("ord"))


def split_unmatched_clicks(spark, source) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` current clicks.

    A click is quarantined when its day key is NULL or not on the calendar, or
    any non-NULL foreign key matches no dimension row; ``problems`` lists the
    failing columns, sorted and distinct. Dangling values are found on the
    distinct key values first; only clicks carrying one of them are regrouped.
    """
    star = Star.of(spark, source)
    clicks = write_shared(star.clicks, spark, "clicks_to_check")
    stacked = _stacked_keys(clicks, CLICKS, ["clickfactkey"])
    values = stacked.where(F.col("key_value").isNotNull()).select("key_column", "key_value").distinct()
    dangling = values.join(_dimension_keys(star, CLICKS), ["key_column", "key_value"], "left_anti")
    no_day = (F.col("key_column") == "datekey") & F.col("key_value").isNull()
    bad = stacked.join(dangling, ["key_column", "key_value"], "left_semi").unionByName(stacked.where(no_day))
    problems = write_shared(bad.groupBy("clickfactkey").agg(F.array_sort(F.collect_set("key_column")).alias("problems")),
                            spark, "click_problems")
    return (clicks.join(problems, "clickfactkey", "left_anti"),
            clicks.join(problems, "clickfactkey").select(*clicks.columns, "problems"))


def quarantine_unmatched_clicks(spark, source, output: str | None = None) -> DataFrame:
    """Write clean clicks to ``<output>/clean`` and quarantined ones to ``<output>/quarantined``.

    Returns ``(clickfactkey, problems)`` of the quarantined table as written.
    """
    path = output or scratch_path(spark, "quarantine")
    clean, quarantined = split_unmatched_clicks(spark, source)
    clean.write.mode("errorifexists").parquet(os.path.join(path, "clean"))
    quarantined.write.mode("errorifexists").parquet(os.path.join(path, "quarantined"))
    return spark.read.parquet(os.path.join(path, "quarantined")).select("clickfactkey", "problems")


def calendar_gaps(spark, source) -> DataFrame:
    """Non-NULL day keys used by current facts but missing from the calendar, with fact counts."""
    star = Star.of(spark, source)
    zero = F.lit(0).cast("bigint")
    c = star.clicks.groupBy("datekey").agg(n_rows().alias("clicks")).select("datekey", "clicks", zero.alias("visits"))
    v = star.visits.groupBy("datekey").agg(n_rows().alias("visits")).select("datekey", zero.alias("clicks"), "visits")
    used = c.unionByName(v).where(F.col("datekey").isNotNull()).groupBy("datekey").agg(
        F.sum("clicks").alias("clicks"), F.sum("visits").alias("visits"))
    return used.join(star.dimdate.select("datekey"), "datekey", "left_anti").orderBy("datekey")


def _delivery_profile(df: DataFrame, fact: str) -> DataFrame:
    key = FACT_KEY[fact]
    content = [c for c in df.columns if c not in (key, LOAD_TIME)]
    # Identical rows first collapse into one row with a multiplicity.
    rows = df.groupBy(*df.columns).agg(n_rows().alias("copies"))
    body = F.struct(*content)
    per_key = rows.groupBy(key).agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min(body).alias("lo"), F.max(body).alias("hi"))
    return per_key.agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("deliveries") >= 2).alias("redelivered_keys"),
        F.coalesce(F.sum(F.col("deliveries") - F.col("distinct_rows")), F.lit(0)).cast("bigint").alias("exact_copies"),
        F.count_if(~F.col("lo").eqNullSafe(F.col("hi"))).alias("corrected_keys"),
    ).select(F.lit(fact).alias("fact_table"), "*")


def duplicate_deliveries(spark, source) -> DataFrame:
    """Per fact feed: deliveries, distinct keys, redelivered keys, exact copies and corrected keys."""
    star = Star.of(spark, source)
    return _delivery_profile(star.table(CLICKS), CLICKS).unionByName(
        _delivery_profile(star.table(VISITS), VISITS))


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def late_arrival_profile(spark, source) -> DataFrame:
    """Raw deliveries per fact and whole days between the fact's day and the UTC load day."""
    star = Star.of(spark, source)
    parts = []
    for fact in (CLICKS, VISITS):
        df = star.table(fact)
        lag = F.datediff(utc_date(LOAD_TIME), date_of_key("datekey")).cast("int")
        parts.append(df.select(F.lit(fact).alias("fact_table"), lag.alias("lag_days"))
                     .groupBy("fact_table", "lag_days").agg(n_rows().alias("deliveries")))
    return parts[0].unionByName(parts[1]).orderBy("fact_table", F.col("lag_days").asc_nulls_last())


# Natural-key columns checked for versions: (dimension, column, surrogate key).
NATURAL_KEYS = [
    ("dimlink", "link_natural_key", "linkkey"),
    ("dimcampaign", "campaign_natural_key", "campaignkey"),
    ("dimpage", "page_natural_key", "pagekey"),
    ("dimproduct", "product_id", "productkey"),
    ("dimretailer", "retailer_name", "retailerkey"),
]


def natural_key_versions(spark, source) -> DataFrame:
    """Natural keys and names held by two or more surrogate keys, per dimension, with the keys sorted."""
    star = Star.of(spark, source)
    parts = []
    for dim, col, key in NATURAL_KEYS:
        parts.append(star.table(dim).where(F.col(col).isNotNull())
                     .groupBy(F.col(col).alias("natural_key"))
                     .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_list(key)).alias("keys"))
                     .where(F.col("versions") >= 2)
                     .select(F.lit(dim).alias("dimension"), "natural_key", "versions", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("dimension", "natural_key")


# Labelled columns checked for case and white-space variants: (table, column).
LABEL_COLUMNS = [
    ("dimlink", "link_type_name"),
    ("dimlocation", "country_name"),
    ("dimlocation", "state_name"),
    ("dimdevice", "device_type"),
    ("dimdevice", "browser"),
    ("dimretailer", "retailer_name"),
    (CLICKS, "utm_source"),
    (CLICKS, "utm_medium"),
]


def label_variants(spark, source) -> DataFrame:
    """Labels equal after trimming spaces and lower-casing, with their distinct raw forms sorted.

    Raw labels are made distinct per column first (a map-side aggregation), so
    even the fact columns reduce to their small label sets before folding.
    """
    star = Star.of(spark, source)
    parts = []
    for table, col in LABEL_COLUMNS:
        labels = star.table(table).where(F.col(col).isNotNull()).select(F.col(col).alias("raw")).distinct()
        parts.append(labels.groupBy(F.lower(F.trim(F.col("raw"))).alias("folded"))
                     .agg(F.array_sort(F.collect_list("raw")).alias("variants"))
                     .where(F.size("variants") >= 2)
                     .select(F.lit(f"{table}.{col}").alias("column_name"), "folded", "variants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("column_name", "folded")


ORPHAN_FACT_KEYS_SQL = WITH_CURRENT + """, k AS (
  SELECT 'factlinkclicks' AS fact_table, col AS key_column, val AS key_value, o FROM (
    SELECT 1 AS o, 'datekey' AS col, datekey::BIGINT AS val FROM c UNION ALL SELECT 2, 'linkkey', linkkey FROM c UNION ALL
    SELECT 3, 'campaignkey', campaignkey FROM c UNION ALL SELECT 4, 'pagekey', pagekey FROM c UNION ALL
    SELECT 5, 'productkey', productkey FROM c UNION ALL SELECT 6, 'retailerkey', retailerkey FROM c UNION ALL
    SELECT 7, 'locationkey', locationkey FROM c UNION ALL SELECT 8, 'devicekey', devicekey FROM c)
  UNION ALL
  SELECT 'factpagevisits', col, val, o FROM (
    SELECT 1 AS o, 'datekey' AS col, datekey::BIGINT AS val FROM v UNION ALL SELECT 2, 'pagekey', pagekey FROM v UNION ALL
    SELECT 3, 'campaignkey', campaignkey FROM v)),
d AS (
  SELECT 'datekey' AS key_column, datekey::BIGINT AS key_value FROM dimdate UNION ALL
  SELECT 'linkkey', linkkey FROM dimlink UNION ALL SELECT 'campaignkey', campaignkey FROM dimcampaign UNION ALL
  SELECT 'pagekey', pagekey FROM dimpage UNION ALL SELECT 'productkey', productkey FROM dimproduct UNION ALL
  SELECT 'retailerkey', retailerkey FROM dimretailer UNION ALL SELECT 'locationkey', locationkey FROM dimlocation UNION ALL
  SELECT 'devicekey', devicekey FROM dimdevice)
SELECT fact_table, key_column,
  count(CASE WHEN key_value IS NULL THEN 1 END) AS null_keys,
  count(CASE WHEN key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.key_column = k.key_column
        AND d.key_value = k.key_value) THEN 1 END) AS orphan_keys,
  count(DISTINCT CASE WHEN key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.key_column = k.key_column
        AND d.key_value = k.key_value) THEN key_value END) AS orphan_values
FROM k GROUP BY fact_table, key_column, o ORDER BY fact_table, o"""

CALENDAR_GAPS_SQL = WITH_CURRENT + """, u AS (
  SELECT datekey, 1 AS cl, 0 AS vi FROM c UNION ALL SELECT datekey, 0, 1 FROM v)
SELECT datekey, sum(cl)::BIGINT AS clicks, sum(vi)::BIGINT AS visits FROM u
WHERE datekey IS NOT NULL AND datekey NOT IN (SELECT datekey FROM dimdate) GROUP BY 1 ORDER BY 1"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'factlinkclicks' AS fact_table, (SELECT count(*) FROM factlinkclicks) AS deliveries,
  (SELECT count(DISTINCT clickfactkey) FROM factlinkclicks) AS distinct_keys,
  (SELECT count(*) FROM (SELECT clickfactkey FROM factlinkclicks GROUP BY 1 HAVING count(*) >= 2)) AS redelivered_keys,
  (SELECT count(*) FROM factlinkclicks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM factlinkclicks)) AS exact_copies,
  (SELECT count(*) FROM (SELECT clickfactkey FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM factlinkclicks)
     GROUP BY 1 HAVING count(*) >= 2)) AS corrected_keys
UNION ALL
SELECT 'factpagevisits', (SELECT count(*) FROM factpagevisits),
  (SELECT count(DISTINCT pagevisitfactkey) FROM factpagevisits),
  (SELECT count(*) FROM (SELECT pagevisitfactkey FROM factpagevisits GROUP BY 1 HAVING count(*) >= 2)),
  (SELECT count(*) FROM factpagevisits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM factpagevisits)),
  (SELECT count(*) FROM (SELECT pagevisitfactkey FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM factpagevisits)
     GROUP BY 1 HAVING count(*) >= 2))"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT fact_table, lag_days, count(*) AS deliveries FROM (
  SELECT 'factlinkclicks' AS fact_table,
    (CAST(timezone('UTC', loaded_at) AS DATE) - strptime(datekey::VARCHAR, '%Y%m%d')::DATE)::INT AS lag_days
  FROM factlinkclicks UNION ALL
  SELECT 'factpagevisits', (CAST(timezone('UTC', loaded_at) AS DATE) - strptime(datekey::VARCHAR, '%Y%m%d')::DATE)::INT
  FROM factpagevisits) GROUP BY 1, 2"""

NATURAL_KEY_VERSIONS_SQL = """
SELECT * FROM (
  SELECT 'dimlink' AS dimension, link_natural_key AS natural_key, count(*) AS versions, list_sort(list(linkkey)) AS keys
  FROM dimlink WHERE link_natural_key IS NOT NULL GROUP BY 2 UNION ALL
  SELECT 'dimcampaign', campaign_natural_key, count(*), list_sort(list(campaignkey)) FROM dimcampaign
  WHERE campaign_natural_key IS NOT NULL GROUP BY 2 UNION ALL
  SELECT 'dimpage', page_natural_key, count(*), list_sort(list(pagekey)) FROM dimpage
  WHERE page_natural_key IS NOT NULL GROUP BY 2 UNION ALL
  SELECT 'dimproduct', product_id, count(*), list_sort(list(productkey)) FROM dimproduct
  WHERE product_id IS NOT NULL GROUP BY 2 UNION ALL
  SELECT 'dimretailer', retailer_name, count(*), list_sort(list(retailerkey)) FROM dimretailer
  WHERE retailer_name IS NOT NULL GROUP BY 2) WHERE versions >= 2"""
