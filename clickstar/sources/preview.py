"""Table preview: the first rows of a table by its surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.schema import SCHEMAS
from clickstar.star import Star

MAX_PREVIEW = 100


def source_preview(spark, source, table: str = "dimlink", n: int = MAX_PREVIEW) -> DataFrame:
    """All columns, as stored, of the ``n`` rows with the smallest first-column key (a top-k, not a sort)."""
    if n is None or not 1 <= int(n) <= MAX_PREVIEW:
        raise ValueError(f"n must be between 1 and {MAX_PREVIEW}")
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}")
    df = Star.of(spark, source).table(table)
    return df.orderBy(F.col(df.columns[0]).asc_nulls_last()).limit(int(n))


SOURCE_PREVIEW_SQL = "SELECT * FROM dimlink ORDER BY linkkey LIMIT 100"
