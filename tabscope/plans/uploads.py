"""Upload jobs: parse every uploaded file and profile the inner tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.plans import job
from tabscope.session import dataset_key, workspace
from tabscope.sources import uploads as up
from tabscope.sources.tables import read_table


def write_tables(spark: SparkSession, base_dir: str) -> str:
    """Parse all uploads once and write them; returns the folder.

    The rows of each loaded file lie in a folder of their own, ``table=<file_id>``;
    ``table=files`` has one row per upload with its shape and column types.
    ``uploaded_table`` turns both into one file's table.  Refused and unreadable
    files go to a quarantine table with their reason.
    """
    root = workspace(spark, "uploads", dataset_key(base_dir))
    parsed = up.parse_uploads(read_table(spark, base_dir, "upload_files"))
    (parsed.withColumn("table", F.when(F.col("row_idx").isNull(), "files").otherwise(F.col("file_id").cast("string")))
     .write.mode("overwrite").partitionBy("table").parquet(root + "/tables"))
    read_files(spark, root).where(~F.col("loaded")).write.mode("overwrite").parquet(root + "/quarantine")
    return root


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Format, load status and shape of every upload written below ``root``."""
    return up.file_summary(spark.read.schema(up.PARSED_SCHEMA).parquet(root + "/tables/table=files"))


@job
def ingest_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: format from its name, whether it loaded, why not, and its shape."""
    return read_files(spark, write_tables(spark, base_dir))


@job
def upload_inner_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded file and column: rows, missing cells and distinct values."""
    return up.inner_profile(spark.read.schema(up.PARSED_SCHEMA).parquet(write_tables(spark, base_dir) + "/tables"))
