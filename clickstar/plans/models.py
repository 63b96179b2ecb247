"""Learned reports: add-to-cart propensity of a click, and a daily click forecast per campaign.

Both train and score with Spark (MLlib and DataFrame aggregates), so the work is
spread over the cluster like any other report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import date_of_key, n_rows
from clickstar.star import Star

# Click attributes the propensity model may learn from.
PROPENSITY_FEATURES = ["link_type_name", "device_type", "browser", "country_name", "utm_source", "utm_medium",
                       "weekday"]
SPLIT_DATEKEY = 20240601
MISSING = "<missing>"
EMPTY = "<empty>"


def click_features(star: Star) -> DataFrame:
    """Current clicks with the model's categorical features (NULL or unmatched become a marker)."""
    clicks = star.clicks.select("clickfactkey", "datekey", "linkkey", "devicekey", "locationkey", "utm_source",
                                "utm_medium", "is_atc_click")
    rows = (clicks.join(star.dimlink.select("linkkey", "link_type_name"), "linkkey", "left")
            .join(star.dimdevice.select("devicekey", "device_type", "browser"), "devicekey", "left")
            .join(star.dimlocation.select("locationkey", "country_name"), "locationkey", "left")
            .withColumn("weekday", F.dayofweek(date_of_key("datekey")).cast("string")))
    def category(c):
        return F.when(F.col(c).isNull(), F.lit(MISSING)).when(F.col(c) == "", F.lit(EMPTY)).otherwise(F.col(c))

    return rows.select("clickfactkey", "datekey", "is_atc_click",
                       *[category(c).alias(c) for c in PROPENSITY_FEATURES])


def propensity_pipeline() -> Pipeline:
    """One-hot encoded categorical features into an L2-regularised logistic regression."""
    indexed = [f"{c}_ix" for c in PROPENSITY_FEATURES]
    encoded = [f"{c}_oh" for c in PROPENSITY_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=PROPENSITY_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def atc_propensity(spark, source, split_datekey: int = SPLIT_DATEKEY) -> DataFrame:
    """Train on labelled clicks before ``split_datekey`` and score the labelled clicks from it on.

    Returns ``(clickfactkey, p_atc)`` for the held-out clicks.
    """
    feats = click_features(Star.of(spark, source)).where(F.col("is_atc_click").isNotNull())
    feats = feats.withColumn("label", F.col("is_atc_click").cast("double"))
    train = feats.where(F.col("datekey") < split_datekey)
    test = feats.where(F.col("datekey") >= split_datekey)
    model = propensity_pipeline().fit(train)
    return model.transform(test).select("clickfactkey",
                                        vector_to_array("probability")[1].alias("p_atc"))


def daily_clicks_forecast(spark, source, horizon_days: int = 28, half_life_days: float = 28.0, as_of=None) -> DataFrame:
    """Forecast each campaign natural key's daily clicks for the ``horizon_days`` after ``as_of``.

    A weekday's forecast is its weighted mean over the campaign's whole history,
    a day's weight halving every ``half_life_days``. It is scaled by the trend:
    the level of the last two weeks against the weighted level, both shrunk
    towards each other as if another two weeks had run at the weighted level.
    Days without clicks of a campaign count as 0 from its first day on, if any
    campaign had clicks then. Days are read from the day key, so gaps in the
    calendar lose nothing. ``as_of`` defaults to the last day with clicks.
    """
    star = Star.of(spark, source)
    names = star.dimcampaign.select("campaignkey", "campaign_natural_key")
    per_day = (star.clicks.groupBy("campaignkey", "datekey").agg(n_rows().alias("n")).join(names, "campaignkey")
               .withColumn("day", date_of_key("datekey")).where(F.col("day").isNotNull())
               .groupBy("campaign_natural_key", "day").agg(F.sum("n").alias("n")))
    if as_of is not None:
        per_day = per_day.where(F.col("day") <= F.lit(dt.date.fromisoformat(str(as_of))))
    days = per_day.select("day").distinct()
    last = F.lit(dt.date.fromisoformat(str(as_of))) if as_of is not None else F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    first = per_day.groupBy("campaign_natural_key").agg(F.min("day").alias("first_day"))
    # Every day from a campaign's first one on, if there were clicks of any campaign.
    seen = first.withColumn("day", F.explode(F.sequence("first_day", last))).join(days, "day", "left_semi").select(
        F.col("campaign_natural_key").alias("name"), F.col("day").alias("on"))
    hist = seen.join(per_day, F.col("name").eqNullSafe(F.col("campaign_natural_key")) & (F.col("on") == F.col("day")),
                     "left").select("name", "on", F.coalesce("n", F.lit(0)).alias("n"))
    age = F.datediff(last, F.col("on"))
    weight, recent = F.pow(F.lit(0.5), age / F.lit(float(half_life_days))), age < 14
    by_weekday = hist.groupBy("name", F.dayofweek("on").alias("dow")).agg(
        (F.sum(weight * F.col("n")) / F.sum(weight)).alias("mean"), F.sum(weight).alias("w"),
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("recent_clicks"), F.count_if(recent).alias("recent_days"))
    level = F.sum(F.col("mean") * F.col("w")) / F.sum("w")
    trend = F.coalesce(F.try_divide(F.sum("recent_clicks") + 14 * level, (F.sum("recent_days") + 14) * level), F.lit(0.0))
    per_name = by_weekday.groupBy("name").agg(
        trend.alias("trend"), level.alias("level"),
        F.map_from_entries(F.collect_list(F.struct("dow", "mean"))).alias("means"))
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("date")
    return per_name.select("name", "trend", "level", "means", ahead).select(
        F.col("name").alias("campaign_natural_key"), "date",
        (F.coalesce(F.col("means")[F.dayofweek("date")], F.col("level")) * F.col("trend")).alias("forecast_clicks"))
