"""Click value per label, estimated from one small stored sample.

Each click draws a random number from its key and gets the priority value / number;
the clicks with the highest priorities are the sample. A sampled click stands for its
value or for the highest priority left out, whichever is more, which makes every sum
unbiased. A key always draws the same number, so samples of separate loads merge into
the very sample that all loads together would have given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.schema import CLICKS, FACT_KEY
from clickstar.session import scratch_path, write_shared
from clickstar.star import Star

SAMPLE_SIZE = 10_000
# Standard deviations to either side of a 99% interval.
WIDTH = 2.576
DIMENSIONS = {"link_type_name": ("dimlink", "linkkey"), "campaign_natural_key": ("dimcampaign", "campaignkey"),
              "country_name": ("dimlocation", "locationkey"), "retailer_name": ("dimretailer", "retailerkey")}


def with_priority(clicks: DataFrame, seed: int) -> DataFrame:
    """Clicks of a value above 0 plus ``priority``; ``left_out`` is the highest priority missing from a sample."""
    number = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), FACT_KEY[CLICKS]), 11).cast("double") + 0.5) / float(1 << 53)
    return clicks.where("click_value > 0").withColumns({"priority": F.col("click_value").cast("double") / number,
                                                        "left_out": F.lit(0.0)})


def _highest(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of highest priority, each with the highest priority below them."""
    top = rows.orderBy(F.col("priority").desc(), FACT_KEY[CLICKS]).limit(size + 1)
    kept = write_shared(top, rows.sparkSession, "highest-priorities")
    last = kept.agg(F.count(F.lit(1)), F.min("priority"), F.max("left_out")).first()
    left_out = max(last[2] or 0.0, last[1] if last[0] > size else 0.0)
    return kept.where(F.col("priority") > left_out).withColumn("left_out", F.lit(left_out))


def value_sample(spark: SparkSession, clicks: DataFrame, size: int = SAMPLE_SIZE, seed: int = 1) -> DataFrame:
    """At most ``size`` of the current ``clicks``, larger values likelier.

    About total / priority clicks reach a priority, so a first limit leaves little
    more than the sample to be sorted; it is lowered in case too few reach it.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    rows = write_shared(with_priority(clicks, seed), spark, "priorities")
    n, total = rows.agg(F.count(F.lit(1)), F.sum("click_value").cast("double")).first()
    limit = (total or 0.0) / (2 * size)
    while n > size and rows.where(F.col("priority") > limit).count() <= size:
        limit /= 4
    return _highest(rows.where(F.col("priority") > limit) if n > size else rows, size)


def merged_samples(first: DataFrame, second: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """One sample of ``size`` from two samples of different clicks, drawn with one seed and at least that size."""
    return _highest(first.unionByName(second), size)


def label_estimates(sample: DataFrame, star: Star) -> DataFrame:
    """Estimated click value per dimension and label of a sample, with a 99% interval.

    The estimate cannot be below the value seen in the sample. NULL labels and
    unknown members share one row per dimension.
    """
    value, out = F.col("click_value").cast("double"), F.col("left_out")
    rows = None
    for label, (dimension, key) in DIMENSIONS.items():
        own = sample.join(star.table(dimension).select(key, label), key, "left").select(
            F.lit(label).alias("dimension"), F.col(label).alias("label"), value.alias("value"), "left_out")
        rows = own if rows is None else rows.unionByName(own)
    error = F.greatest(out * (out - F.col("value")), F.lit(0.0))
    sums = rows.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).alias("sampled_clicks"), F.sum(F.greatest("value", out)).alias("estimate"), F.sum("value").alias("seen"),
        (WIDTH * F.sqrt(F.sum(error)) + F.max(F.when(error > 0, out).otherwise(0.0))).alias("margin"))
    return sums.select("dimension", "label", "sampled_clicks", "estimate", F.greatest("seen", F.col("estimate") - F.col("margin")).alias("low"),
                       (F.col("estimate") + F.col("margin")).alias("high"))


def sampled_value_estimates(spark, source, sample_size: int = SAMPLE_SIZE, seed: int = 1, output: str | None = None) -> DataFrame:
    """Store a sample of the current clicks at ``output`` and estimate the click value per label from it alone."""
    star = Star.of(spark, source)
    path = output or scratch_path(spark, "value_sample")
    clicks = star.clicks.select(FACT_KEY[CLICKS], *[key for _, key in DIMENSIONS.values()], "click_value")
    value_sample(spark, clicks, sample_size, seed).write.mode("errorifexists").parquet(path)
    return label_estimates(spark.read.parquet(path), star)
