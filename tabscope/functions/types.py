"""Logical column types and missing-value expressions.

A profile speaks of *logical* types (integer, float, boolean, datetime, string,
array, nested_object) rather than physical Spark types.  Missing means null,
and additionally NaN for float and double columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

NUMERIC_LOGICAL = ("integer", "float")
CATEGORICAL_LOGICAL = ("string", "categorical")


def physical_logical_type(dt: T.DataType) -> str:
    """Logical type implied by the Spark type alone (strings stay 'string')."""
    if isinstance(dt, INTEGER_TYPES):
        return "integer"
    if isinstance(dt, FLOAT_TYPES):
        return "float"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, DATETIME_TYPES):
        return "datetime"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    if isinstance(dt, T.ArrayType):
        return "array"
    if isinstance(dt, (T.StructType, T.MapType)):
        return "nested_object"
    return dt.simpleString()


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer or float, booleans excluded."""
    return isinstance(dt, INTEGER_TYPES + FLOAT_TYPES)


def is_nan_capable(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def quote(name: str) -> str:
    """Back-tick a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_missing(name: str, dt: T.DataType) -> Column:
    """True where the cell is null, or NaN in a float/double column."""
    c = col(name)
    if is_nan_capable(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_numeric(name: str, dt: T.DataType) -> Column:
    """The column as double with NaN mapped to null."""
    c = col(name)
    if is_nan_capable(dt):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def fields(df: DataFrame) -> list[T.StructField]:
    return list(df.schema.fields)


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def timestamp_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, DATETIME_TYPES)]
