"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENTS = "card_payments"
LISTINGS = "home_listings"
RAW_TABLES = (PAYMENTS, LISTINGS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``base_dir`` (a folder of ``<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The two uploaded data sets that the profiling jobs work on."""
    return {name: read_table(spark, base_dir, name) for name in RAW_TABLES}
