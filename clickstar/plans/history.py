"""Daily KPIs as they stood on past dates.

A delivery is what is known of its click or visit from the day after it was loaded
until the next delivery of the same key. So it changes the KPIs twice at most: it
counts from one date on, and no longer from another. These changes are added up per
day and date, and running totals over them give the KPIs on any date. No delivery
is repeated per date asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, percent, to_date

from clickstar.schema import CLICKS, FACT_KEY, LOAD_TIME, VISITS
from clickstar.star import Star

FIRST, LAST = dt.date(2024, 1, 2), dt.date(2024, 8, 31)
EPOCH = dt.date(1970, 1, 1)
MEASURES = ["clicks", "atc_clicks", "visits", "value_sum"]


def kpi_changes(deliveries: DataFrame, key: str, measures: list[Column]) -> DataFrame:
    """``(datekey, at, measures)``: how much the measures change on a day's facts for reports from date ``at`` on.

    ``at`` counts days since 1970 in UTC. Of deliveries with equal keys and load
    times only one ever counts.
    """
    known_from = lambda t: F.floor(F.unix_micros(t) / F.lit(86_400_000_000)) + 1
    following = F.lead(LOAD_TIME).over(Window.partitionBy(key).orderBy(LOAD_TIME))
    rows = deliveries.select("datekey", known_from(F.col(LOAD_TIME)).alias("since"), known_from(following).alias("until"), *measures)
    rows = rows.where("until IS NULL OR since < until")
    names = [c for c in rows.columns if c not in ("datekey", "since", "until")]
    begins = rows.select("datekey", F.col("since").alias("at"), *names)
    ends = rows.where("until IS NOT NULL").select("datekey", F.col("until").alias("at"), *[(-F.col(c)).alias(c) for c in names])
    return begins.unionByName(ends).groupBy("datekey", "at").agg(*[F.sum(c).alias(c) for c in names])


def daily_kpis_as_known(spark, source, as_of_dates=None) -> DataFrame:
    """The daily KPIs of every calendar day, as reports on each of ``as_of_dates`` would have shown them.

    A report on a date knows the deliveries loaded before that date's midnight (UTC).
    Repeated dates count once; by default, all dates from 2024-01-02 to 2024-08-31.
    """
    dates = as_of_dates if as_of_dates is not None else [FIRST + dt.timedelta(i) for i in range((LAST - FIRST).days + 1)]
    dates = sorted({to_date(d) for d in dates})
    star = Star.of(spark, source)
    one = F.lit(1).cast("bigint")
    clicks = kpi_changes(star.table(CLICKS), FACT_KEY[CLICKS], [
        one.alias("clicks"), F.when(F.col("is_atc_click"), 1).otherwise(0).cast("bigint").alias("atc_clicks"),
        F.coalesce("click_value", F.lit(0).cast("decimal(18,2)")).alias("value_sum")])
    visits = kpi_changes(star.table(VISITS), FACT_KEY[VISITS], [one.alias("visits")])
    changes = clicks.unionByName(visits, allowMissingColumns=True).join(star.dimdate.select("datekey", "fulldate"), "datekey")
    # Each change shows first on the first date asked for that is not before it.
    asked = F.array(*[F.lit((d - EPOCH).days) for d in dates]).cast("array<bigint>")
    place = F.size(F.filter(asked, lambda d: d < F.col("at")))
    steps = changes.groupBy(F.col("fulldate").alias("date"), place.alias("place")).agg(*[F.sum(c).alias(c) for c in MEASURES])
    per_day = Window.partitionBy("date").orderBy("place")
    totals = steps.where(F.col("place") < len(dates)).select(
        "date", "place", F.lead("place", 1, len(dates)).over(per_day).alias("next"),
        *[F.coalesce(F.sum(c).over(per_day), F.lit(0)).alias(c) for c in MEASURES])
    shown = totals.where("clicks > 0 OR visits > 0").withColumn("place", F.explode(F.sequence("place", F.col("next") - 1)))
    as_of = F.date_from_unix_date(F.get(asked, F.col("place")).cast("int"))
    return shown.select(as_of.alias("as_of"), "date", "clicks", "atc_clicks", "visits", as_money("value_sum").alias("total_link_value"),
                        percent("clicks", "visits").alias("ctr"), percent("atc_clicks", "clicks").alias("conversion_rate"))


_KNOWN = ("SELECT a.as_of, f.* FROM a JOIN {table} f ON f.loaded_at < a.as_of "
          "QUALIFY row_number() OVER (PARTITION BY a.as_of, f.{key} ORDER BY f.loaded_at DESC) = 1")
DAILY_KPIS_AS_KNOWN_SQL = f"""WITH a AS (SELECT unnest(generate_series(DATE '{FIRST}', DATE '{LAST}', INTERVAL 1 DAY))::TIMESTAMPTZ AS as_of),
c AS ({_KNOWN.format(table=CLICKS, key=FACT_KEY[CLICKS])}), v AS ({_KNOWN.format(table=VISITS, key=FACT_KEY[VISITS])}),
f AS (SELECT as_of, datekey, 1 AS click, 0 AS visit, is_atc_click, click_value FROM c UNION ALL SELECT as_of, datekey, 0, 1, FALSE, NULL FROM v)
SELECT as_of::DATE AS as_of, fulldate AS date, sum(click)::BIGINT AS clicks, count(CASE WHEN is_atc_click THEN 1 END) AS atc_clicks,
  sum(visit)::BIGINT AS visits, coalesce(sum(click_value)::DOUBLE, 0.0) AS total_link_value,
  coalesce(100.0 * sum(click)::DOUBLE / nullif(sum(visit), 0), 0.0) AS ctr,
  coalesce(100.0 * count(CASE WHEN is_atc_click THEN 1 END)::DOUBLE / nullif(sum(click), 0), 0.0) AS conversion_rate
FROM f JOIN dimdate USING (datekey) GROUP BY 1, 2"""
