"""From raw documents to a shuffled training corpus, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  All but the last keep
the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabscope.llm.decontamination import drop_contaminated
from tabscope.llm.language import keep_known_languages, train_language_model
from tabscope.llm.mixing import mix_documents
from tabscope.llm.near_duplicates import keep_one_per_class
from tabscope.llm.sharding import shard_documents
from tabscope.session import ship_package, workspace
from tabscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    ship_package(spark)
    return keep_known_languages(docs, train_language_model(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    ship_package(spark)
    return keep_one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    ship_package(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and slot in a reproducible shuffle."""
    ship_package(spark)
    return shard_documents(docs, text_col="text").select("doc.*", "shard", "slot")


STAGES = [
    ("known language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
