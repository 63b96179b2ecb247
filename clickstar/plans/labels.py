"""One standard spelling per label, so that reports need not split the same thing over several rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickstar.functions.measures import n_rows
from clickstar.operators.aggregate import by_groupings
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.session import scratch_path
from clickstar.star import Star

# Labelled columns: those of a dimension, with the dimension and its key, and those of the clicks themselves.
MEMBER_LABELS = {"link_type_name": ("dimlink", "linkkey"), "country_name": ("dimlocation", "locationkey"),
                 "state_name": ("dimlocation", "locationkey"), "device_type": ("dimdevice", "devicekey"),
                 "browser": ("dimdevice", "devicekey"), "retailer_name": ("dimretailer", "retailerkey")}
CLICK_LABELS = ("utm_source", "utm_medium")


@F.pandas_udf(StringType())
def folded(labels: pd.Series) -> pd.Series:
    """Labels in composed Unicode form (NFC), without outer spaces, in lower case. Spark has no function for the first step."""
    return labels.map(lambda x: unicodedata.normalize("NFC", x).strip(" ").lower(), na_action="ignore")


def label_clicks(star: Star) -> DataFrame:
    """``(column_name, label, clicks)`` for every distinct label, idle ones included.

    One pass adds up the clicks per key and per tag value; labels are attached to these sums.
    """
    keys = [*dict.fromkeys(key for _, key in MEMBER_LABELS.values()), *CLICK_LABELS]
    sums = by_groupings(star.clicks, {k: (k,) for k in keys}, [n_rows().alias("clicks")])
    rows = None
    for column in [*MEMBER_LABELS, *CLICK_LABELS]:
        dimension, key = MEMBER_LABELS.get(column, (None, column))
        own = sums.where(F.col("grouping") == key).select(key, "clicks")
        if dimension:
            own = star.table(dimension).select(key, column).join(own, key, "left")
        own = own.select(F.lit(column).alias("column_name"), F.col(column).alias("label"), "clicks")
        rows = own if rows is None else rows.unionByName(own)
    return rows.where("label IS NOT NULL").groupBy("column_name", "label").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))


def standard_labels(labels: DataFrame) -> DataFrame:
    """``labels(column_name, label, clicks)`` plus ``standard_label``.

    Labels of a column that are equal once :func:`folded` belong together; the one
    with the most clicks becomes the standard, on a tie the first in code point order.
    """
    rows = labels.withColumn("form", folded("label"))
    best = rows.groupBy("column_name", "form").agg(F.min(F.struct(-F.col("clicks"), F.col("label"))).alias("best"))
    return rows.join(best, ["column_name", "form"]).select("column_name", "label", "clicks", F.col("best.label").alias("standard_label"))


def conform_labels(spark, source, output: str | None = None) -> DataFrame:
    """Write the mapping from every stored label to its standard spelling as a table, and return it."""
    path = output or scratch_path(spark, "standard_labels")
    standard_labels(label_clicks(Star.of(spark, source))).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def with_standard_label(rows: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` replaced by its standard spelling; labels that the mapping lacks stay."""
    known = mapping.where(F.col("column_name") == column).select(F.col("label").alias("_label"), "standard_label")
    joined = rows.join(known, F.col(column) == F.col("_label"), "left")
    return joined.withColumn(column, F.coalesce("standard_label", column)).select(*rows.columns)


CONFORM_LABELS_SQL = WITH_CURRENT + ", m AS (" + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {c} AS label, count(clickfactkey) AS clicks FROM {d} LEFT JOIN c USING ({k}) GROUP BY 2"
     for c, (d, k) in MEMBER_LABELS.items()] +
    [f"SELECT '{c}', {c}, count(*) FROM c GROUP BY 2" for c in CLICK_LABELS]) + """)
SELECT column_name, label, clicks, first_value(label) OVER (PARTITION BY column_name, lower(trim(nfc_normalize(label), ' '))
  ORDER BY clicks DESC, label) AS standard_label FROM m WHERE label IS NOT NULL"""
