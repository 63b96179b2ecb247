"""Learned reports judged on held-out data."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickstar.plans import campaigns, models
from clickstar.star import Star


def test_propensity_auc_on_held_out_clicks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = models.atc_propensity(spark, folder)
    labels = Star.of(spark, folder).clicks.where("is_atc_click IS NOT NULL AND datekey >= 20240601").select(
        "clickfactkey", F.col("is_atc_click").cast("double").alias("label"))
    joined = scored.join(labels, "clickfactkey")
    assert joined.count() == labels.count() == scored.count()
    assert scored.where("p_atc < 0 OR p_atc > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_atc", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    as_of = dt.date(2024, 6, 2)
    fc = models.daily_clicks_forecast(spark, folder, horizon_days=28, as_of=as_of.isoformat())
    actual = campaigns.campaign_daily_clicks(spark, folder)
    window = (F.col("date") > F.lit(as_of)) & (F.col("date") <= F.lit(as_of + dt.timedelta(days=28)))
    truth = fc.select("campaign_natural_key", "date").join(actual.where(window), ["campaign_natural_key", "date"],
                                                           "left").fillna(0, ["value"])
    joined = fc.join(truth, ["campaign_natural_key", "date"])
    flat = actual.where(F.col("date") <= F.lit(as_of)).groupBy("campaign_natural_key").agg(
        (F.sum("value") / F.countDistinct("date")).alias("flat"))
    errs = joined.join(flat, "campaign_natural_key").agg(
        F.avg(F.abs(F.col("forecast_clicks") - F.col("value"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("value"))).alias("flat")).first()
    assert fc.count() == joined.count() > 0
    assert errs.model < errs.flat
