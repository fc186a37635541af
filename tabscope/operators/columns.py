"""Per-column profile operators.

Everything here is a few distributed passes over the table:

* one scan aggregate (row count, missing cells, moments, date probes),
* one value-count table per value family (numeric values as double, other
  scalar values as text), map-side combined, from which distinct counts,
  frequency ranks, modes, entropies and exact quantiles are derived.

Only results with one row per column (or per column and rank) leave these
functions, and they stay Spark DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.dates import date_parses
from tabscope.functions.stats import pct, sample_kurtosis, sample_skewness
from tabscope.functions.types import (
    DATETIME_TYPES,
    clean_numeric,
    col,
    is_missing,
    is_numeric_type,
    physical_logical_type,
)
from tabscope.operators.quantiles import exact_quantiles, quantiles_wide, value_counts

# Doubles hold all integers below this one.
WHOLE_DOUBLES = 1 << 53
QUANTILE_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_NAMES = ("p5", "p25", "p50", "p75", "p95")

ARRAY_NOTE = "Nested array column — consider exploding or aggregating before profiling."
OBJECT_NOTE = "Nested object column — consider json_normalize before profiling."


@dataclass(frozen=True)
class ColumnMeta:
    name: str
    position: int
    spark_type: str
    logical_type: str
    data_type: T.DataType


def _inline(rows: Sequence[Column]) -> Column:
    return F.inline(F.array(*rows))


# --- logical types ---------------------------------------------------------------

def date_probe(df: DataFrame) -> DataFrame:
    """One row: per string column, non-null count and count of date-like values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, T.StringType):
            c = col(f.name)
            aggs.append(F.count(c).alias(f"nn_{i}"))
            aggs.append(F.count_if(date_parses(c)).alias(f"dt_{i}"))
    return df.agg(*aggs)


def scan_summary(df: DataFrame) -> dict:
    """One scan: row count, missing cells per column, and per text column its
    non-null and date-like counts."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}"))
        if isinstance(f.dataType, T.StringType):
            c = col(f.name)
            aggs.append(F.count(c).alias(f"nn_{i}"))
            aggs.append(F.count_if(date_parses(c)).alias(f"dt_{i}"))
    return df.agg(*aggs).first().asDict()


def column_types(df: DataFrame, probe: dict | None = None) -> list[ColumnMeta]:
    """Logical type of each column; text columns are promoted to datetime when
    at least 3 non-null values exist and more than 80 % of them are dates."""
    probe = probe if probe is not None else date_probe(df).first()
    out = []
    for i, f in enumerate(df.schema.fields):
        logical = physical_logical_type(f.dataType)
        if logical == "string":
            nn, dt = probe[f"nn_{i}"], probe[f"dt_{i}"]
            if nn >= 3 and dt > 0.8 * nn:
                logical = "datetime"
        out.append(ColumnMeta(f.name, i, f.dataType.simpleString(), logical, f.dataType))
    return out


def column_types_frame(spark, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(t, m.name, m.position, m.spark_type, m.logical_type)
            for t, df in tables.items() for m in column_types(df)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, spark_type string, logical_type string")


# --- missing values ----------------------------------------------------------------

def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, position, missing_count, rows`` for every column, one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                    for i, f in enumerate(fields)])
    return wide.select(F.col("_rows").alias("rows"), _inline([
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"m{i}").alias("missing_count"))
        for i, f in enumerate(fields)])).select("column_name", "position", "missing_count", "rows")


def missing_by_column(df: DataFrame) -> DataFrame:
    m = missing_counts(df).where(F.col("missing_count") > 0)
    m = m.withColumn("missing_pct", pct(F.col("missing_count"), F.col("rows")))
    w = Window.orderBy(F.desc("missing_count"), F.asc("position"))
    return m.select(
        "column_name", "missing_count", "missing_pct",
        F.when(F.col("missing_pct") > 50, "high").when(F.col("missing_pct") > 20, "medium")
        .otherwise("low").alias("band"),
        F.row_number().over(w).cast("int").alias("rank"))


def missing_share(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and their share of all cells."""
    fields = df.schema.fields
    cells = sum((is_missing(f.name, f.dataType).cast("long") for f in fields), F.lit(0).cast("long"))
    n_cols = len(fields)
    return df.agg(F.count(F.lit(1)).alias("num_rows"), F.sum(cells).alias("missing_cells")).select(
        "num_rows", F.lit(n_cols).cast("int").alias("num_columns"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        F.when(F.col("num_rows") * n_cols > 0,
               F.round(F.col("missing_cells") * 100.0 / (F.col("num_rows") * n_cols), 2))
        .otherwise(0.0).alias("missing_cells_pct"))


# --- value-count tables ------------------------------------------------------------

def numeric_long(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``column_name, value, exact`` for non-missing numeric cells.

    ``value`` is a double (-0.0 as 0.0); ``exact`` tells numbers apart that a double
    can't: a hash of large integers and of decimals, else 0.
    """
    fields = [f for f in df.schema.fields if is_numeric_type(f.dataType)
              and (names is None or f.name in names)]
    structs = []
    for f in fields:
        x = clean_numeric(f.name, f.dataType)
        exact = F.lit(0).cast("long")
        if isinstance(f.dataType, (T.LongType, T.DecimalType)):
            whole = isinstance(f.dataType, T.LongType)
            exact = F.when(F.abs(x) < (WHOLE_DOUBLES if whole else 0), exact).otherwise(F.xxhash64(col(f.name)))
        structs.append(F.struct(F.lit(f.name).alias("column_name"), F.when(x == 0, F.lit(0.0)).otherwise(x).alias("value"),
                                exact.alias("exact")))
    if not structs:
        return df.sparkSession.createDataFrame([], "column_name string, value double, exact long")
    return df.select(_inline(structs)).where(F.col("value").isNotNull())


def text_long(df: DataFrame, names: Sequence[str] | None = None,
              kinds: tuple = (T.StringType,)) -> DataFrame:
    """``column_name, value`` for non-null cells of the given kinds, as exact text."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, kinds)
              and (names is None or f.name in names)]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    structs = [F.struct(F.lit(f.name).alias("column_name"), col(f.name).cast("string").alias("value"))
               for f in fields]
    return df.select(_inline(structs)).where(F.col("value").isNotNull())


def numeric_value_counts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    return value_counts(numeric_long(df, names), ["column_name", "exact"], "value")


def text_value_counts(df: DataFrame, names: Sequence[str] | None = None,
                      kinds: tuple = (T.StringType,)) -> DataFrame:
    return value_counts(text_long(df, names, kinds), ["column_name"], "value")


SCALAR_TEXT_KINDS = (T.StringType, T.BooleanType) + DATETIME_TYPES


def distinct_counts(df: DataFrame, num_vc: DataFrame | None = None, text_vc: DataFrame | None = None) -> DataFrame:
    """``column_name, unique_count`` of non-missing values for every scalar column."""
    num_vc = num_vc if num_vc is not None else numeric_value_counts(df)
    text_vc = text_vc if text_vc is not None else text_value_counts(df, kinds=SCALAR_TEXT_KINDS)
    num = num_vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_count"))
    other = text_vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_count"))
    return num.unionByName(other)


# --- numeric statistics --------------------------------------------------------------

def numeric_moments(df: DataFrame) -> DataFrame:
    """One row per numeric column with counts, extremes and moments (one scan)."""
    fields = [f for f in df.schema.fields if is_numeric_type(f.dataType)]
    # Clean each value once in a projection; the aggregates read plain columns.
    cleaned = df.select(*[clean_numeric(f.name, f.dataType).alias(f"x{i}") for i, f in enumerate(fields)])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        x = F.col(f"x{i}")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.skewness(x).alias(f"sk{i}"), F.kurtosis(x).alias(f"ku{i}"),
                 F.count_if(x == 0).alias(f"z{i}"), F.count_if(x < 0).alias(f"neg{i}")]
    wide = cleaned.agg(*aggs)
    pos = {f.name: i for i, f in enumerate(df.schema.fields)}
    rows = []
    for i, f in enumerate(fields):
        n = F.col(f"n{i}")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(pos[f.name]).alias("position"),
            n.alias("n"), (F.col("_rows") - n).alias("missing_count"),
            F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
            F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std_raw"),
            sample_skewness(F.col(f"sk{i}"), n).alias("skew_raw"),
            sample_kurtosis(F.col(f"ku{i}"), n).alias("kurt_raw"),
            F.col(f"z{i}").alias("zeros_count"), F.col(f"neg{i}").alias("negative_count")))
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "rows long, column_name string, position int, n long, missing_count long, min double, "
                "max double, mean double, std_raw double, skew_raw double, kurt_raw double, "
                "zeros_count long, negative_count long")
    return wide.select(F.col("_rows").alias("rows"), _inline(rows))


def numeric_column_stats(df: DataFrame, vc: DataFrame | None = None, with_quantiles: bool = True) -> DataFrame:
    """Full numeric statistics, one row per integer or float column (quantile
    columns null when ``with_quantiles`` is off)."""
    moments = numeric_moments(df)
    vc = vc if vc is not None else numeric_value_counts(df)
    uniques = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_count"))
    if with_quantiles:
        quants = quantiles_wide(exact_quantiles(vc, ["column_name"], "value", QUANTILE_PROBS),
                                ["column_name"], QUANTILE_PROBS, QUANTILE_NAMES)
    else:
        quants = moments.select("column_name", *[F.lit(None).cast("double").alias(q) for q in QUANTILE_NAMES])
    j = moments.join(uniques, "column_name", "left").join(quants, "column_name", "left")
    std = F.round(F.col("std_raw"), 4)
    return j.select(
        "column_name", F.col("missing_count").cast("long").alias("missing_count"),
        pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
        F.col("min").cast("double").alias("min"), F.col("max").cast("double").alias("max"),
        F.col("mean").cast("double").alias("mean"), std.alias("std"),
        *[F.round(F.col(q), 4).alias(q) for q in QUANTILE_NAMES],
        F.round(F.col("skew_raw"), 4).alias("skewness"), F.round(F.col("kurt_raw"), 4).alias("kurtosis"),
        F.when(std.isNull() | (F.col("mean") == 0) | F.col("mean").isNull(), F.lit(0.0))
        .otherwise(F.abs(std / F.col("mean"))).alias("cv"),
        F.round(F.round(F.col("p75"), 4) - F.round(F.col("p25"), 4), 4).alias("iqr"),
        F.col("zeros_count").cast("long").alias("zeros_count"),
        F.col("negative_count").cast("long").alias("negative_count"),
        F.col("position"),
    ).orderBy("position").drop("position")


def approx_numeric_stats(df: DataFrame, rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """Quick profile: HyperLogLog++ distinct counts and Greenwald-Khanna quartiles
    (each returned quartile is a real value within rank error 1/accuracy), one scan."""
    fields = [f for f in df.schema.fields if is_numeric_type(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        x = clean_numeric(f.name, f.dataType)
        aggs += [F.count(x).alias(f"n{i}"), F.approx_count_distinct(x, rsd).alias(f"d{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     (F.col("_rows") - F.col(f"n{i}")).cast("long").alias("missing_count"),
                     F.col(f"d{i}").cast("long").alias("approx_distinct"),
                     F.col(f"q{i}")[0].cast("double").alias("p25"),
                     F.col(f"q{i}")[1].cast("double").alias("p50"),
                     F.col(f"q{i}")[2].cast("double").alias("p75"))
            for i, f in enumerate(fields)]
    return wide.select(_inline(rows))


# --- frequency based ------------------------------------------------------------------

def top_values(vc: DataFrame, k: int) -> DataFrame:
    """Top ``k`` values per column by count desc, value asc (code-point order)."""
    from tabscope.operators.evaluate import top_k_per_group

    totals = vc.groupBy("column_name").agg(F.sum("cnt").alias("_nn"))
    top = top_k_per_group(vc, ["column_name"], [F.desc("cnt"), F.asc("value")], k)
    return top.join(totals, "column_name").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value",
        F.col("cnt").cast("long").alias("count"),
        F.round(F.col("cnt") * 100.0 / F.col("_nn"), 2).alias("pct"))


def entropy_by_column(vc: DataFrame) -> DataFrame:
    """``column_name, distinct_count, entropy`` (natural log, unrounded)."""
    totals = vc.groupBy("column_name").agg(F.sum("cnt").alias("_nn"))
    p = F.col("cnt") / F.col("_nn")
    return (vc.join(totals, "column_name")
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_count"), (-F.sum(p * F.log(p))).alias("entropy")))


def string_entropy(df: DataFrame) -> DataFrame:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    vc = text_value_counts(df, names)
    ent = entropy_by_column(vc)
    mode = top_values(vc, 1).select("column_name", F.col("value").alias("mode"),
                                    F.col("count").alias("mode_count"))
    base = df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)],
                                           "column_name string, _pos int")
    return (base.join(ent, "column_name", "left").join(mode, "column_name", "left")
            .select("column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                    "mode", F.col("mode_count").cast("long").alias("mode_count"),
                    F.coalesce(F.round("entropy", 4), F.lit(0.0)).alias("entropy"), "_pos"))


def small_int_value_counts(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """Full value counts of int/bigint columns with at most ``max_distinct`` values."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value string, count long, pct double, sort_order int")
    structs = [F.struct(F.lit(n).alias("column_name"), col(n).cast("long").alias("value")) for n in names]
    vc = value_counts(df.select(_inline(structs)), ["column_name"], "value")
    w_all = Window.partitionBy("column_name")
    vc = (vc.withColumn("_d", F.count(F.lit(1)).over(w_all))
          .withColumn("_nn", F.sum("cnt").over(w_all))
          .where(F.col("_d") <= max_distinct))
    return vc.select(
        "column_name", F.col("value").cast("string").alias("value"), F.col("cnt").cast("long").alias("count"),
        F.round(F.col("cnt") * 100.0 / F.col("_nn"), 2).alias("pct"),
        F.row_number().over(Window.partitionBy("column_name").orderBy("value")).cast("int").alias("sort_order"))


# --- time ---------------------------------------------------------------------------

def time_ranges(df: DataFrame) -> DataFrame:
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min_ts timestamp, max_ts timestamp, span_days long, null_count long")
    aggs = []
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count_if(c.isNull()).alias(f"nul{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        span = F.floor((F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(86400 * 1_000_000)).cast("long")
        rows.append(F.struct(F.lit(f.name).alias("column_name"), lo.alias("min_ts"), hi.alias("max_ts"),
                             span.alias("span_days"), F.col(f"nul{i}").cast("long").alias("null_count")))
    return wide.select(_inline(rows))


# --- duplicates and size ------------------------------------------------------------

def row_fingerprint_columns(df: DataFrame) -> list[Column]:
    """Columns whose equality is whole-row equality with NaN = NaN and 0.0 = -0.0.

    Spark's grouping already treats null = null and NaN = NaN; -0.0 is
    normalised explicitly for float columns.
    """
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    return out


def duplicate_summary(df: DataFrame) -> DataFrame:
    """``rows, distinct_rows, duplicate_rows, duplicate_pct`` in one shuffle.

    Rows are grouped on all columns with a count, so each distinct row is
    combined map-side; a row repeated a million times is one group.
    """
    groups = df.select(*row_fingerprint_columns(df)).groupBy(*[col(f.name) for f in df.schema.fields]) \
        .agg(F.count(F.lit(1)).alias("_c"))
    agg = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
                     F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return agg.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                      pct(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias("duplicate_pct"))


def _cell_bytes(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.BooleanType) or isinstance(dt, T.ByteType):
        w = F.lit(1)
    elif isinstance(dt, T.ShortType):
        w = F.lit(2)
    elif isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        w = F.lit(4)
    elif isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        w = F.lit(8)
    elif isinstance(dt, T.DecimalType):
        w = F.lit(16)
    elif isinstance(dt, (T.StringType, T.BinaryType)):
        w = F.octet_length(c)
    elif isinstance(dt, T.ArrayType):
        et = dt.elementType
        w = F.aggregate(c, F.lit(0).cast("long"),
                        lambda acc, e: acc + F.coalesce(_cell_bytes(e, et).cast("long"), F.lit(0)))
    elif isinstance(dt, T.StructType):
        parts = [F.coalesce(_cell_bytes(c.getField(sf.name), sf.dataType).cast("long"), F.lit(0))
                 for sf in dt.fields]
        w = sum(parts, F.lit(0).cast("long"))
    elif isinstance(dt, T.MapType):
        w = _cell_bytes(F.map_keys(c), T.ArrayType(dt.keyType)) + \
            _cell_bytes(F.map_values(c), T.ArrayType(dt.valueType))
    else:
        w = F.lit(0)
    return F.when(c.isNotNull(), w.cast("long")).otherwise(F.lit(0).cast("long"))


def memory_size(df: DataFrame) -> DataFrame:
    """Estimated bytes per column and the table total (column_name null)."""
    fields = df.schema.fields
    wide = df.agg(*[F.sum(_cell_bytes(col(f.name), f.dataType)).alias(f"b{i}") for i, f in enumerate(fields)])
    per_col = wide.select(_inline([
        F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("long").alias("bytes"))
        for i, f in enumerate(fields)]))
    total = per_col.agg(F.lit(None).cast("string").alias("column_name"),
                        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
    return per_col.unionByName(total)


def nested_column_summary(df: DataFrame) -> DataFrame:
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, logical_type string, missing_count long, missing_pct double, "
                "unique_count long, note string")
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(col(f.name).isNull()).alias(f"m{i}") for i, f in enumerate(fields)])
    rows = []
    for i, f in enumerate(fields):
        is_arr = isinstance(f.dataType, T.ArrayType)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit("array" if is_arr else "nested_object").alias("logical_type"),
            F.col(f"m{i}").cast("long").alias("missing_count"),
            pct(F.col(f"m{i}"), F.col("_rows")).alias("missing_pct"),
            F.lit(0).cast("long").alias("unique_count"),
            F.lit(ARRAY_NOTE if is_arr else OBJECT_NOTE).alias("note")))
    return wide.select(_inline(rows))
