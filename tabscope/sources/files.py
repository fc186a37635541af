"""Reading data files of any supported format from storage paths.

Formats Spark reads natively (CSV and its compressed forms, TSV, text with a
guessed separator, whitespace-separated text, Parquet, ORC, JSON, JSON lines,
XML) go straight to ``spark.read`` so they split across tasks and get filter
and column pushdown.  Formats that need a Python codec (Arrow IPC, NumPy,
SQLite, Stata, SAS, zipped CSV) are read with ``binaryFile`` and parsed inside
tasks, one file per task, many files in parallel.  Directories and globs work
in both cases; the format comes from the name unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.types import quote
from tabscope.sources import uploads as up

NATIVE_CSV = ("csv", "csv.gz", "csv.bz2")
TASK_PARSED = ("feather", "arrow", "ipc", "npy", "npz", "dta", "sas7bdat", "xpt", "db", "sqlite", "sqlite3",
               "csv.zip", "parquet.gz", "json.gz")


def format_from_path(path: str) -> str | None:
    name = os.path.basename(path.rstrip("/")).lower()
    for suffix in up.COMPOUND_SUFFIXES:
        if name.endswith("." + suffix):
            return suffix
    return name.rsplit(".", 1)[1] if "." in name else None


def _guess_separator(spark: SparkSession, path: str) -> str:
    """The separator that most lines of the text hold as often as the first line does; more fields win a tie."""
    lines = spark.read.text(path).where("value != ''")
    header = lines.first()
    held = {sep: header["value"].count(sep) for sep in up.SEPARATORS} if header else {}
    held = {sep: times for sep, times in held.items() if times}
    if not held:
        return ","
    fits = lines.agg(*[F.count_if(F.regexp_count("value", F.lit(f"[{sep}]")) == times) for sep, times in held.items()]).first()
    return max(zip(fits, held.values(), held))[2]


def with_number_types(df: DataFrame) -> DataFrame:
    """Text columns as ``bigint`` or ``double`` where every cell with a value reads as one; missing cells become null."""
    columns = [F.col(quote(c)) for c in df.columns]
    present = [F.when(~up.is_missing(c), c) for c in columns]
    reads = df.agg(*[F.bool_and(F.when(c.isNotNull(), c.try_cast(kind).isNotNull())) for c in present
                     for kind in ("bigint", "double")]).first()
    kinds = ["bigint" if whole else "double" if number else "string" for whole, number in zip(reads[::2], reads[1::2])]
    return df.select(*[c.try_cast(kind).alias(name) for c, kind, name in zip(present, kinds, df.columns)])


def read_any(spark: SparkSession, path: str, fmt: str | None = None, row_tag: str = "row") -> DataFrame:
    """A DataFrame of the file(s) at ``path``; unknown formats raise with the list
    of readable ones, and pickled files are refused."""
    fmt = (fmt or format_from_path(path) or "").lower()
    if fmt in up.PICKLED:
        raise ValueError("pickled files are refused: loading them would run code from the file")
    reader = spark.read
    if fmt in NATIVE_CSV:
        return reader.options(header=True, inferSchema=True).csv(path)
    if fmt == "tsv":
        return reader.options(header=True, inferSchema=True, sep="\t").csv(path)
    if fmt == "txt":
        return reader.options(header=True, inferSchema=True, sep=_guess_separator(spark, path)).csv(path)
    if fmt == "dat":
        lines = reader.text(path).where(F.trim("value") != "")
        header = lines.first()["value"].split()
        parts = F.split(F.trim("value"), r"\s+")
        # Every file of a folder starts with the header line; drop those lines.
        body = lines.where(parts != F.array(*[F.lit(h) for h in header]))
        return with_number_types(body.select(*[F.get(parts, F.lit(i)).alias(h) for i, h in enumerate(header)]))
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "orc":
        return reader.orc(path)
    if fmt == "json":
        return flatten_structs(reader.option("multiLine", True).json(path))
    if fmt in ("jsonl", "ndjson"):
        return flatten_structs(reader.json(path))
    if fmt == "xml":
        return reader.format("xml").option("rowTag", row_tag).load(path)
    if fmt in TASK_PARSED:
        return _read_in_tasks(spark, path, fmt)
    raise ValueError(f"unsupported format {fmt!r}; readable: "
                     f"{', '.join(sorted(set(up.LOADABLE)))}")


def _read_in_tasks(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Parse files with a Python codec inside tasks; cells come back as text in
    long form and are pivoted to one column per source column."""
    files = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file_id"), F.lit(fmt).alias("format"), F.lit(None).cast("string").alias("reason"),
        F.col("content"))
    parsed = files.mapInArrow(up._parse_partition, up.PARSED_SCHEMA)
    heads = parsed.where(F.col("row_idx").isNull())
    if heads.where(~F.col("loaded")).limit(1).collect():
        raise ValueError(f"could not parse {path} as {fmt}")
    # Files of one folder share their columns; where their types differ, text holds them all.
    columns = (heads.select(F.posexplode("columns").alias("position", "column"))
               .groupBy("position", "column.name").agg(F.collect_set("column.type").alias("types")).orderBy("position").collect())
    if len({c["position"] for c in columns}) < len(columns):
        raise ValueError(f"the files at {path} have different columns")
    cells = [(F.col("cells")[c["position"]], c) for c in columns]
    return parsed.where(F.col("row_idx").isNotNull()).select(
        *[F.when(~up.is_missing(cell), cell).try_cast(c["types"][0] if len(c["types"]) == 1 else "string").alias(c["name"])
          for cell, c in cells])


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Replace struct columns by one column per leaf (``a.b.c``), at any depth;
    list columns become their JSON text, like a flattened JSON document."""
    def leaves(prefix: str, expr, dt):
        from pyspark.sql import types as T
        if isinstance(dt, T.StructType):
            out = []
            for f in dt.fields:
                out += leaves(f"{prefix}{sep}{f.name}", expr.getField(f.name), f.dataType)
            return out
        if isinstance(dt, (T.ArrayType, T.MapType)):
            return [F.to_json(expr).alias(prefix)]
        return [expr.alias(prefix)]

    cols = []
    for f in df.schema.fields:
        cols += leaves(f.name, F.col(quote(f.name)), f.dataType)
    return df.select(*cols)
