"""What daily click series show: lasting shifts in a link's clicks, and days that break a campaign's weekly rhythm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.measures import n_rows
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.schema import ENTITIES
from clickstar.session import write_shared
from clickstar.star import Star

SHORTEST_PERIOD = 7
SERIES_TOGETHER = 500
# Sums of squares of larger daily counts could exceed 64 bits.
LARGEST_COUNT = 10**7
TREND_DAYS, SHORTEST_SERIES, OUTLIER_FACTOR = 17, 28, 5


def entity_days(star: Star, entity: str) -> DataFrame:
    """``(name, date, clicks)``: clicks per calendar day of every ``entity`` natural key, all its versions together."""
    e = ENTITIES[entity]
    per_key = star.clicks.groupBy(e.key, "datekey").agg(n_rows().alias("clicks"))
    named = per_key.join(star.table(e.dimension).select(e.key, F.col(e.lookup).alias("name")).where("name IS NOT NULL"), e.key)
    return named.join(star.dimdate.select("datekey", F.col("fulldate").alias("date")), "datekey").groupBy("name", "date").agg(
        F.sum("clicks").alias("clicks"))


def best_periods(counts: np.ndarray, shortest: int = SHORTEST_PERIOD) -> tuple[np.ndarray, ...]:
    """The best split of each row of daily ``counts`` into periods: ``(row, start, end, level, clicks)`` per period.

    A period costs the sum of squared differences from its level, the best whole
    number; each period after the first costs a tenth of the unsplit series more. On
    ties fewer periods win, then the earliest start of the last one, and so on. The
    best split of every beginning of the series is found from those of shorter ones.
    All numbers are whole and counted in tenths, so ties are exact.
    """
    rows, n = counts.shape
    first = np.zeros((rows, 1), counts.dtype)
    total, squares = (np.concatenate((first, x.cumsum(axis=1)), axis=1) for x in (counts, counts * counts))

    def level_and_cost(start, end):
        days, clicks = end - start, total[:, end] - total[:, start]
        level = -((days - 2 * clicks) // (2 * days))
        return level, 10 * (squares[:, end] - squares[:, start] - 2 * level * clicks + days * level * level)

    zero = np.zeros(1, np.int64)
    extra = level_and_cost(zero, np.array([n]))[1] // 10
    cost, periods, last = (np.zeros((rows, n + 1), kind) for kind in (counts.dtype, np.int64, np.int64))
    for end in [*range(shortest, n), n]:
        starts = np.concatenate((zero, np.arange(shortest, end - shortest + 1)))
        costs = level_and_cost(starts, np.full(len(starts), end))[1] + cost[:, starts] + extra * (starts > 0)
        ties = np.where(costs == costs.min(axis=1, keepdims=True), periods[:, starts], n)
        best = ties.argmin(axis=1)
        cost[:, end], periods[:, end], last[:, end] = costs[np.arange(rows), best], ties.min(axis=1) + 1, starts[best]
    found, row, end = [], np.arange(rows), np.full(rows, n)
    while len(row):
        start = last[row, end]
        clicks, days = total[row, end] - total[row, start], end - start
        found.append((row, start, end, -((days - 2 * clicks) // (2 * days)), clicks))
        row, end = row[start > 0], start[start > 0]
    return tuple(np.concatenate(x) for x in zip(*found))


def link_click_shifts(spark, source) -> DataFrame:
    """Periods of steady daily clicks of every link natural key, with the level of each.

    Days run from the first to the last calendar day with a click on any link; days
    without clicks count as 0. Links are worked on a few hundred at a time, so a link
    with many clicks is no more work than another.
    """
    star = Star.of(spark, source)
    series = write_shared(entity_days(star, "link"), spark, "link-days")
    bounds = series.agg(F.min("date"), F.max("date"), F.count_distinct("name")).first()
    if not bounds[2]:
        return spark.createDataFrame([], "link_natural_key string, start_date date, end_date date, level bigint, clicks bigint")
    # The calendar is as short as the time the warehouse covers.
    days = [r[0] for r in star.dimdate.where(F.col("fulldate").between(*bounds[:2])).select("fulldate").distinct().sort("fulldate").collect()]

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        names, row = np.unique(rows["name"].to_numpy(str), return_inverse=True)
        counts = np.zeros((len(names), len(days)), np.int64)
        counts[row, np.searchsorted(np.array(days, "M8[D]"), rows["date"].to_numpy("M8[D]"))] = rows["clicks"]
        large = counts.max(axis=1) > LARGEST_COUNT
        found = []
        for part in (counts[~large], counts[large].astype(object)):
            if len(part):
                at, start, end, level, clicks = best_periods(part)
                found.append(pd.DataFrame({
                    "link_natural_key": names[large == (part.dtype == object)][at], "start_date": [days[i] for i in start],
                    "end_date": [days[i - 1] for i in end], "level": level.astype(np.int64), "clicks": clicks.astype(np.int64)}))
        return pd.concat(found)

    groups = -(-bounds[2] // SERIES_TOGETHER)
    return series.groupBy(F.pmod(F.xxhash64("name"), F.lit(groups)).alias("together")).applyInPandas(
        split, "link_natural_key string, start_date date, end_date date, level bigint, clicks bigint")


def campaign_weekly_outliers(spark, source) -> DataFrame:
    """Every campaign's daily clicks split into trend, weekday effect and deviation, with outliers flagged.

    Medians keep outliers from bending the trend that they are measured against. A
    campaign of fewer than 28 days has no such parts and no outliers.
    """
    star = Star.of(spark, source)
    found = write_shared(entity_days(star, "campaign"), spark, "campaign-days")
    spans = found.groupBy("name").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    # Calendar days meet campaigns by month, so that each campaign is paired with the months it covers only.
    month = lambda c: F.trunc(c, "month")
    covered = spans.withColumn("month", F.explode(F.expr("sequence(trunc(first, 'month'), last, interval 1 month)")))
    calendar = star.dimdate.select(F.col("fulldate").alias("date")).distinct().withColumn("month", month("date"))
    days = covered.join(calendar, "month").where("date BETWEEN first AND last").select("name", "date")
    series = days.join(found, ["name", "date"], "left").withColumn("clicks", F.coalesce("clicks", F.lit(0)))
    whole = Window.partitionBy("name")
    near = whole.orderBy(F.unix_date("date")).rangeBetween(-TREND_DAYS, TREND_DAYS)
    middle = lambda c: F.percentile(c, F.lit(0.5))
    rows = (series.withColumn("long", F.count(F.lit(1)).over(whole) >= SHORTEST_SERIES)
            .withColumn("trend", middle("clicks").over(near))
            .withColumn("weekday_effect", middle(F.col("clicks") - F.col("trend")).over(Window.partitionBy("name", F.dayofweek("date"))))
            .withColumn("deviation", F.col("clicks") - F.col("trend") - F.col("weekday_effect")))
    usual = F.greatest(middle(F.abs("deviation")).over(whole), F.lit(1.0))
    outlier = F.col("long") & (F.abs("deviation") > OUTLIER_FACTOR * usual)
    parts = [F.when(F.col("long"), F.col(c)).alias(c) for c in ("trend", "weekday_effect", "deviation")]
    return rows.withColumn("is_outlier", outlier).select(F.col("name").alias("campaign_natural_key"), "date", "clicks", *parts, "is_outlier")


CAMPAIGN_WEEKLY_OUTLIERS_SQL = WITH_CURRENT + f""", d AS (SELECT campaign_natural_key AS k, fulldate AS date, count(*) AS n
  FROM c JOIN dimcampaign USING (campaignkey) JOIN dimdate USING (datekey) WHERE campaign_natural_key IS NOT NULL GROUP BY 1, 2),
s AS (SELECT k, date, coalesce(n, 0) AS clicks FROM (SELECT k, min(date) AS a, max(date) AS b FROM d GROUP BY 1)
  JOIN (SELECT DISTINCT fulldate AS date FROM dimdate) ON date BETWEEN a AND b LEFT JOIN d USING (k, date)),
t AS (SELECT *, median(clicks) OVER (PARTITION BY k ORDER BY date RANGE BETWEEN INTERVAL {TREND_DAYS} DAY PRECEDING
  AND INTERVAL {TREND_DAYS} DAY FOLLOWING) AS trend, count(*) OVER (PARTITION BY k) >= {SHORTEST_SERIES} AS long FROM s),
w AS (SELECT *, median(clicks - trend) OVER (PARTITION BY k, dayofweek(date)) AS effect FROM t),
x AS (SELECT *, clicks - trend - effect AS deviation FROM w),
m AS (SELECT *, greatest(median(abs(deviation)) OVER (PARTITION BY k), 1) AS usual FROM x)
SELECT k AS campaign_natural_key, date, clicks, CASE WHEN long THEN trend END AS trend, CASE WHEN long THEN effect END AS weekday_effect,
  CASE WHEN long THEN deviation END AS deviation, long AND abs(deviation) > {OUTLIER_FACTOR} * usual AS is_outlier FROM m"""
