"""Data quality of every group of rows, as if each group were a table of its own.

All groups are profiled by the same three aggregates, whatever their number: one of
the plain statistics, one of distinct rows, and one of distinct texts.  Each combines
rows before its shuffle or spreads a group by content, so one large group does not
hold up the others.  The rules are those of whole tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.stats import sample_skewness
from tabscope.functions.types import clean_numeric, col, is_missing, is_numeric_type
from tabscope.operators import rules
from tabscope.operators.columns import ColumnMeta, row_fingerprint_columns

NESTED = (T.ArrayType, T.StructType, T.MapType)
SCORES = "num_rows long, missing_cells_pct double, duplicate_rows_pct double, warnings int, overall double, grade string"


def _plain_statistics(df: DataFrame, group: str) -> DataFrame:
    """Per group: rows and, by column position, missing cells, whether there is one value, deviation and skewness."""
    cells, stats = [col(group).alias("group")], [F.count("*").alias("rows")]
    for i, f in enumerate(df.schema.fields):
        missing, value = is_missing(f.name, f.dataType), col(f.name)
        cells.append(missing.alias(f"missing{i}"))
        stats.append(F.count_if(F.col(f"missing{i}")).alias(f"missing{i}"))
        if is_numeric_type(f.dataType):
            cells.append(clean_numeric(f.name, f.dataType).alias(f"number{i}"))
            stats += [F.round(F.stddev_samp(f"number{i}"), 4).alias(f"std{i}"),
                      F.round(sample_skewness(F.skewness(f"number{i}"), F.count(f"number{i}")), 4).alias(f"skewness{i}")]
            value = F.when(value == 0, F.lit(0).cast(f.dataType)).otherwise(value)
        if not isinstance(f.dataType, NESTED):
            # Hashes keep the aggregate in fixed memory; one value has one hash.
            cells.append(F.when(~missing, F.xxhash64(value)).alias(f"hash{i}"))
            stats.append((F.min(f"hash{i}") == F.max(f"hash{i}")).alias(f"single{i}"))
    return df.select(*cells).groupBy("group").agg(*stats)


def _distinct_rows(df: DataFrame, group: str) -> DataFrame:
    rows = df.select(*row_fingerprint_columns(df)).distinct()
    return rows.groupBy(col(group).alias("group")).agg(F.count("*").alias("distinct_rows"))


def _distinct_texts(df: DataFrame, group: str, names: Sequence[str]) -> DataFrame:
    """Per group a map from text columns to their numbers of distinct values."""
    cells = F.inline(F.array(*[F.struct(F.lit(n).alias("name"), col(n).alias("text")) for n in names]))
    distinct = df.select(col(group).alias("group"), cells).where("text is not null").distinct()
    counts = distinct.groupBy("group", "name").agg(F.count("*").alias("n"))
    # An entry for each text column.
    return counts.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("name", "n"))).alias("texts"))


def _judge(metas: list[ColumnMeta]):
    """Apply the rules of whole tables to the statistics of each group."""
    def record(row, meta: ColumnMeta) -> dict:
        i = meta.position
        single, missing = getattr(row, f"single{i}", None), getattr(row, f"missing{i}")
        # Where texts aren't counted, 2 stands for any number above 1.
        unique = 0 if single is None else 1 if single else (getattr(row, "texts", None) or {}).get(meta.name, 2)
        found = {key: getattr(row, f"{key}{i}", None) for key in ("std", "skewness")}
        return {"name": meta.name, "type": meta.logical_type, "unique_count": unique,
                "missing_pct": round(100.0 * missing / row.rows, 2),
                **{key: None if value is None or pd.isna(value) else value for key, value in found.items()}}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                columns = [record(row, meta) for meta in metas]
                missing = 100.0 * sum(getattr(row, f"missing{m.position}") for m in metas) / (row.rows * len(metas))
                repeated = 100.0 * (row.rows - row.distinct_rows) / row.rows
                warned = len(rules.warned_columns(columns, row.rows))
                overall = rules.weighted_score(rules.quality_parts(columns, row.rows, missing, repeated, warned))
                out.append((row.rows, missing, repeated, warned, overall, rules.grade(round(overall, 1))))
            scores = pd.DataFrame(out, columns=[part.split()[0] for part in SCORES.split(", ")])
            scores.insert(0, "group", batch["group"].to_numpy())
            yield scores
    return run


def group_quality(df: DataFrame, group: str, metas: list[ColumnMeta]) -> DataFrame:
    """Quality of the rows of each value of ``group``; ``metas`` are the column types of the whole table.

    Percentages and score are not rounded.  Rows without a group form one of their own.
    """
    texts = [m.name for m in metas if m.logical_type == "string"]
    joined = _plain_statistics(df, group)
    parts = [_distinct_rows(df, group)] + ([_distinct_texts(df, group, texts)] if texts else [])
    for part in parts:
        name = part.columns[1]
        joined = (joined.join(part.withColumnRenamed("group", "other"), F.col("group").eqNullSafe(F.col("other")), "left")
                  .select(*joined.columns, name))
    kind = df.schema[group].dataType.simpleString()
    keyed = joined.withColumn("group", F.col("group").cast("string"))
    return (keyed.mapInPandas(_judge(metas), f"group string, {SCORES}")
            .select(F.col("group").cast(kind).alias(group), *[part.split()[0] for part in SCORES.split(", ")]))
