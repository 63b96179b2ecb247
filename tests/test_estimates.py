"""Estimates from the stored sample are unbiased, near the exact totals, and exact if all clicks fit."""

import os

import pytest
from pyspark.sql import functions as F

from clickstar.plans import estimates
from clickstar.star import Star


def exact_totals(star):
    clicks, out = star.clicks.where("click_value > 0"), {}
    for label, (dimension, key) in estimates.DIMENSIONS.items():
        sums = clicks.join(star.table(dimension), key, "left").groupBy(label).agg(F.sum("click_value").cast("double").alias("n"))
        out.update({(label, r[0]): r[1] for r in sums.collect()})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_near_and_intervals_hold(spark, data_dir, folder):
    star = Star.from_parquet(spark, os.path.join(data_dir, folder))
    want, size = exact_totals(star), 1000
    got = {(r["dimension"], r["label"]): r for r in estimates.sampled_value_estimates(spark, star, sample_size=size).collect()}
    total = sum(n for (d, _), n in want.items() if d == "country_name")
    unit, held = total / size, []
    for key, exact in want.items():
        guess = got[key]["estimate"] if key in got else 0.0
        assert abs(guess - exact) <= 5 * ((exact * unit) ** 0.5 + unit)
        if exact >= total / 100:
            held.append(got[key]["low"] <= exact <= got[key]["high"])
    assert sum(held) >= 0.9 * len(held) > 0
    sums = {d: sum(r["estimate"] for (k, _), r in got.items() if k == d) for d in estimates.DIMENSIONS}
    assert max(sums.values()) - min(sums.values()) < 1e-6 * total


def test_all_clicks_in_the_sample_give_exact_totals(spark, data_dir):
    star = Star.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    got = estimates.sampled_value_estimates(spark, star, sample_size=10**6).collect()
    want = exact_totals(star)
    assert len(got) == len(want)
    for r in got:
        assert r["low"] == r["high"] == r["estimate"] == pytest.approx(want[r["dimension"], r["label"]])


def made_up_clicks(spark, first, last):
    return spark.range(first, last).select(F.col("id").alias("clickfactkey"), (F.pow(F.col("id") % 13 + 1, F.lit(3)) / 7).cast("decimal(18,2)").alias("click_value"))


def test_merged_loads_equal_one_sample(spark):
    parts = [estimates.value_sample(spark, made_up_clicks(spark, a, b), 50, seed=3) for a, b in ((0, 700), (700, 2000))]
    whole = estimates.value_sample(spark, made_up_clicks(spark, 0, 2000), 50, seed=3)
    assert sorted(estimates.merged_samples(*parts, 50).collect()) == sorted(whole.collect())
    assert whole.count() == 50


def test_no_bias_over_seeds(spark):
    clicks = made_up_clicks(spark, 0, 300)
    exact = float(clicks.where("clickfactkey % 3 = 0").agg(F.sum("click_value")).first()[0])
    guesses = []
    for seed in range(25):
        sample = estimates.value_sample(spark, clicks, 40, seed).where("clickfactkey % 3 = 0")
        guesses.append(sample.agg(F.sum(F.greatest(F.col("click_value").cast("double"), "left_out"))).first()[0])
    mean = sum(guesses) / len(guesses)
    spread = (sum((g - mean) ** 2 for g in guesses) / (len(guesses) - 1)) ** 0.5
    assert abs(mean - exact) < 4 * spread / len(guesses) ** 0.5


def test_no_clicks(spark):
    assert estimates.value_sample(spark, made_up_clicks(spark, 0, 0), 5).count() == 0
