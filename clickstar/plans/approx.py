"""Approximate reports built on mergeable sketches.

Sketches are built per foreign key (so a hot member is absorbed by the
map-side partial aggregation) and merged per label afterwards; none of these
reports gathers a group's raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import n_rows
from clickstar.star import Star

# log2 of the HyperLogLog bucket count: 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group's count.
QUANTILE_ACCURACY = 10000


def approx_distinct_utm_terms(spark, source) -> DataFrame:
    """Estimated distinct non-NULL UTM terms per campaign natural key (HLL sketches merged across versions)."""
    star = Star.of(spark, source)
    # Sketches skip '' but not its hash; a NULL term stays NULL and is not counted.
    term = F.when(F.col("utm_term").isNotNull(), F.xxhash64("utm_term"))
    per_key = star.clicks.groupBy("campaignkey").agg(F.hll_sketch_agg(term, HLL_LG_K).alias("sketch"))
    return (per_key.join(star.dimcampaign.select("campaignkey", "campaign_natural_key"), "campaignkey")
            .groupBy("campaign_natural_key").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("campaign_natural_key", F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct_terms"))
            .orderBy(F.col("campaign_natural_key").asc_nulls_last()))


def approx_time_on_page_quantiles(spark, source) -> DataFrame:
    """Per page: measured visits and approximate median and 90th percentile time on page."""
    star = Star.of(spark, source)
    measured = star.visits.where(F.col("pagekey").isNotNull() & F.col("time_on_page").isNotNull())
    q = F.percentile_approx("time_on_page", [0.5, 0.9], QUANTILE_ACCURACY)
    return (measured.groupBy("pagekey").agg(n_rows().alias("visits_measured"), q.alias("q"))
            .select("pagekey", "visits_measured", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
            .orderBy("pagekey"))


def approx_click_value_quantiles(spark, source) -> DataFrame:
    """Per retailer key: ATC clicks with a value, and approximate median and 95th percentile value."""
    star = Star.of(spark, source)
    atc = star.clicks.where(F.col("is_atc_click").eqNullSafe(True) & F.col("click_value").isNotNull()
                            & F.col("retailerkey").isNotNull())
    q = F.percentile_approx(F.col("click_value").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return (atc.groupBy("retailerkey").agg(n_rows().alias("atc_clicks"), q.alias("q"))
            .select("retailerkey", "atc_clicks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
            .orderBy("retailerkey"))


def approx_top_links(spark, source, share: float = 0.01) -> DataFrame:
    """Heavy-hitter links: those with at least ``share`` of all clicks, with their click counts.

    Counts per link come from a partially aggregated group-by, so they are exact;
    the total is a one-row aggregate joined back as a broadcast.
    """
    star = Star.of(spark, source)
    per_link = star.clicks.groupBy("linkkey").agg(n_rows().alias("clicks"))
    total = per_link.agg(F.sum("clicks").alias("n")).withColumn("_one", F.lit(1))
    return (per_link.where(F.col("linkkey").isNotNull()).withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .where(F.col("clicks") >= F.col("n") * F.lit(share))
            .select("linkkey", "clicks").orderBy(F.col("clicks").desc(), "linkkey"))
