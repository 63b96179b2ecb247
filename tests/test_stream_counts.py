"""Count changes of a micro-batch come from the versions that it stored, not from a second run over the batch."""

import os
import uuid

from pyspark.sql import functions as F

from clickstar.sources.current_table import read_batches
from clickstar.streaming import counts


def test_changes_match_the_stored_versions(spark, scratch):
    versions, deltas = os.path.join(scratch, "versions"), os.path.join(scratch, "changes")
    # Made-up links that differ each time the batch is computed.
    any_link = F.udf(lambda _: uuid.uuid4().int >> 66, "long").asNondeterministic()
    for number in range(2):
        batch = spark.range(20).select(F.col("id").alias("clickfactkey"), any_link("id").alias("linkkey"), F.lit(20240101).alias("datekey"),
                                       F.lit(True).alias("is_atc_click"), F.timestamp_seconds(F.lit(number)).alias("loaded_at"))
        counts.apply_click_batch(batch, number, versions, deltas)
    stored = read_batches(spark, versions, counts.VERSION_SCHEMA)
    changes = read_batches(spark, deltas, counts.DELTA_SCHEMA).groupBy("linkkey").agg(F.sum("clicks").alias("n")).where("n <> 0")
    assert {tuple(r) for r in changes.collect()} == {(r["linkkey"], 1) for r in stored.where("second(loaded_at) = 1").collect()}
