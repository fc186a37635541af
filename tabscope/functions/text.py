"""Text rendering helpers: compact float text and CSV fields."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def format_g10(value: float | None) -> str | None:
    """``%.10g`` text of a float; None for null or NaN."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return "%.10g" % value


@F.pandas_udf(T.StringType())
def format_g10_udf(values: pd.Series) -> pd.Series:
    """Arrow-batched ``%.10g`` of a double column (null / NaN stay null)."""
    return values.map(lambda v: None if pd.isna(v) else "%.10g" % v)


def csv_field(c: Column, dt: T.DataType, quoted: bool = True) -> Column:
    """A CSV field: integers plain, doubles ``%.10g``, text quoted only when it
    holds a comma, a double quote or a line break (quotes doubled); null and
    NaN give an empty field."""
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.coalesce(format_g10_udf(c.cast("double")), F.lit(""))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.coalesce(c.cast("string"), F.lit(""))
    text = c.cast("string")
    if not quoted:
        return text
    needs = text.rlike('[,"\r\n]')
    return F.coalesce(
        F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))
        .otherwise(text), F.lit(""))


@F.pandas_udf(T.StringType())
def format_fixed1_udf(values: pd.Series) -> pd.Series:
    """Fixed-point text with one decimal, rounded as Python formats floats."""
    return values.map(lambda v: None if pd.isna(v) else format(float(v), ".1f"))
