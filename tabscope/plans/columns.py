"""Column-level profile jobs over the raw data sets.

Each function takes ``(spark, base_dir)``, reads the tables it needs from the
folder and returns a DataFrame; nothing is collected except per-column
metadata (one row per column).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.dates import date_parses
from tabscope.functions.types import col
from tabscope.operators import columns as ops
from tabscope.plans import job
from tabscope.sources.tables import PAYMENTS, raw_tables, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@job
def _per_table(spark: SparkSession, base_dir: str, fn) -> DataFrame:
    return _union([fn(df).select(F.lit(name).alias("table_name"), "*")
                   for name, df in raw_tables(spark, base_dir).items()])


@job
def column_stats_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric statistics of every integer and float column of card_payments."""
    return ops.numeric_column_stats(read_table(spark, base_dir, PAYMENTS))


@job
def column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logical type of every column of both raw data sets."""
    return ops.column_types_frame(spark, raw_tables(spark, base_dir))


@job
def missing_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of card_payments with missing values, ranked for a chart."""
    return ops.missing_by_column(read_table(spark, base_dir, PAYMENTS))


@job
def value_counts_small_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value counts of integer columns with at most 20 distinct values."""
    return _per_table(spark, base_dir, ops.small_int_value_counts)


@job
def top_values_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent values of each text column of card_payments."""
    df = read_table(spark, base_dir, PAYMENTS)
    return ops.top_values(ops.text_value_counts(df), 5)


@job
def string_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct count, mode and Shannon entropy of each text column."""
    return _per_table(spark, base_dir, ops.string_entropy).drop("_pos")


@job
def time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest, latest and whole-day span of each timestamp column."""
    return _per_table(spark, base_dir, ops.time_ranges)


@job
def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row duplicates of each raw data set."""
    return _per_table(spark, base_dir, ops.duplicate_summary)


@job
def memory_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated bytes per column and per table by a fixed width rule."""
    return _per_table(spark, base_dir, ops.memory_size)


@job
def nested_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Array and object columns of card_payments with missing counts and a note."""
    return ops.nested_column_summary(read_table(spark, base_dir, PAYMENTS))


@job
def type_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of columns of each logical type in both raw data sets."""
    t = column_types(spark, base_dir)
    lt = F.col("logical_type")
    return t.groupBy("table_name").agg(
        F.count_if(lt.isin("integer", "float")).cast("int").alias("numeric_columns"),
        F.count_if(lt.isin("string", "categorical")).cast("int").alias("categorical_columns"),
        F.count_if(lt == "datetime").cast("int").alias("datetime_columns"),
        F.count_if(~lt.isin("integer", "float", "string", "categorical", "datetime")).cast("int")
        .alias("other_columns"),
        F.count(F.lit(1)).cast("int").alias("total_columns"))


@job
def column_search(spark: SparkSession, base_dir: str, fragment: str = "ID",
                  logical_type: str = "integer") -> DataFrame:
    """Columns whose lower-cased name contains ``fragment`` and whose logical type matches."""
    t = column_types(spark, base_dir)
    return (t.where(F.lower(F.col("column_name")).contains(fragment.lower())
                    & (F.col("logical_type") == logical_type))
            .select("table_name", "column_name"))


@job
def eligible_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of card_payments a user may choose as prediction target.

    Datetime columns (also promoted date-like text) are not eligible, nor text
    columns with as many distinct values as rows.
    """
    df = read_table(spark, base_dir, PAYMENTS)
    metas = ops.column_types(df)
    strings = [m.name for m in metas if m.logical_type == "string"]
    uniq = (ops.text_value_counts(df, strings).groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_count")))
    rows = df.count()
    base = spark.createDataFrame([(m.name, m.position, m.logical_type) for m in metas],
                                 "column_name string, position int, logical_type string")
    j = base.join(uniq, "column_name", "left")
    eligible = ~((F.col("logical_type") == "datetime")
                 | ((F.col("logical_type") == "string")
                    & (F.coalesce(F.col("distinct_count"), F.lit(0)) >= F.lit(rows))))
    return j.select("column_name", "logical_type", eligible.alias("eligible"))


@job
def date_string_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all rows of each text column that parse as a date."""
    frames = []
    for name, df in raw_tables(spark, base_dir).items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(date_parses(col(f.name))).alias(f"d{i}") for i, f in enumerate(fields)])
        share = [F.struct(F.lit(f.name).alias("column_name"),
                          F.when(F.col("_rows") > 0, F.col(f"d{i}") / F.col("_rows")).otherwise(0.0)
                          .alias("_share")) for i, f in enumerate(fields)]
        frames.append(wide.select(F.inline(F.array(*share))).select(
            F.lit(name).alias("table_name"), "column_name", F.round("_share", 4).alias("parsed_share"),
            (F.col("_share") > 0.8).alias("is_date")))
    return _union(frames)


@job
def quick_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct counts and quartiles of card_payments numeric columns, one scan."""
    return ops.approx_numeric_stats(read_table(spark, base_dir, PAYMENTS))

