"""Check a table against its declared schema and put its columns in declared order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in order; raise if one is missing or typed differently.

    Integer keys stored narrower than declared are widened; nothing else is cast,
    so a feed that changed a column's meaning is rejected instead of coerced.
    """
    current = df.schema
    if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    have = {f.name: f.dataType for f in current.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        got = have[field.name]
        if got == field.dataType:
            cols.append(df[field.name])
        elif _widens(got, field.dataType):
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(f"{name}.{field.name}: {got.simpleString()} is not {field.dataType.simpleString()}")
    return df.select(*cols)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _widens(got: T.DataType, want: T.DataType) -> bool:
    if isinstance(got, _INTEGRAL) and isinstance(want, _INTEGRAL):
        return _INTEGRAL.index(type(got)) <= _INTEGRAL.index(type(want))
    if isinstance(got, T.DecimalType) and isinstance(want, T.DecimalType):
        return got.scale == want.scale and got.precision <= want.precision
    return False
