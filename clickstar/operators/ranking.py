"""Dense 1..n positions over a whole ranking without funnelling it through one task.

A global ``row_number()`` with no partition runs in a single task. Instead the
rows are range-partitioned and sorted; each row's index within its partition
comes from ``monotonically_increasing_id`` (the partition index sits in its
upper bits), and a partition's offset is the number of rows in the partitions
before it. The per-partition counts have one row per partition, so joining
them back is a broadcast of bounded size. The tagged rows are written once to
the session's checkpoint folder, so the counting pass and the final pass see
the very same tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.session import write_shared

_ROW_BITS = 33


def dense_positions(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a leading BIGINT column ``name``: 1..n in ``order`` (no gaps, no ties)."""
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    tagged = write_shared(tagged, spark, "ranking")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    ranked_rows = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local + F.lit(1)).cast("bigint").alias(name), *df.columns)
    return ranked_rows.orderBy(name)
