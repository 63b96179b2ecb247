"""JSON delivery of reports: one JSON object per row, NULL fields written as explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(report: DataFrame, path: str) -> None:
    """Write ``report`` as JSON lines into a new folder ``path``, keeping NULL fields."""
    report.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_json(spark, path: str, schema) -> DataFrame:
    """Read JSON written by :func:`write_json` with the report's schema."""
    return spark.read.schema(schema).json(path)
