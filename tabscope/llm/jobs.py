"""Named jobs over a folder of Parquet tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

Jobs whose real output is text return its length and digest, so that results
stay small; the operators behind them return the texts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.cross_entropy import score_documents
from tabscope.llm.decontamination import benchmark_matches
from tabscope.llm.labelled_pages import training_pages
from tabscope.llm.language import identify_language, train_language_model
from tabscope.llm.main_text import extract_main_text, train_block_model
from tabscope.llm.merkle import compare_with_next
from tabscope.llm.mixing import plan_copies
from tabscope.llm.near_duplicates import near_duplicate_classes
from tabscope.llm.quality import score_quality, train_quality_models
from tabscope.llm.repeated_passages import remove_repeated_passages
from tabscope.llm.phrases import collocations
from tabscope.llm.sharding import shard_documents
from tabscope.llm.token_files import read_token_files, with_starts, write_token_files
from tabscope.operators.joins import lookup_join
from tabscope.session import ship_package, workspace
from tabscope.sources.tables import read_table

DOCUMENTS = "documents"


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality and toxicity of every document; ``keep`` marks good documents without insults."""
    ship_package(spark)
    docs = read_table(spark, base_dir, DOCUMENTS)
    models = train_quality_models(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, models).withColumn("keep", F.expr("quality >= 0.5 and toxic < 0.5"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item, the place and the edits."""
    ship_package(spark)
    return benchmark_matches(read_table(spark, base_dir, DOCUMENTS), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    ship_package(spark)
    pages = read_table(spark, base_dir, "pages")
    return (extract_main_text(pages, train_block_model(training_pages(pages)))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, held out by id, is never learned from."""
    ship_package(spark)
    docs = read_table(spark, base_dir, DOCUMENTS)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where("doc_id is not null").where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def target_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-entropy difference of every document between good documents and the whole corpus."""
    ship_package(spark)
    docs = read_table(spark, base_dir, DOCUMENTS)
    good = (read_table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
            .withColumn("good", F.lit(True)))
    return score_documents(lookup_join(docs.select("doc_id", "text"), good, ["doc_id"], "left"), "good")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier document holds."""
    ship_package(spark)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (remove_repeated_passages(read_table(spark, base_dir, DOCUMENTS))
            .select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, and how they react to an edit and to another text."""
    ship_package(spark)
    return (compare_with_next(read_table(spark, base_dir, DOCUMENTS))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint", "near_edited", "near_next"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document under a reproducible shuffle; row counts differ by one at most."""
    ship_package(spark)
    docs = read_table(spark, base_dir, DOCUMENTS).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"))
    return shard_documents(docs).select("doc.*", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of weighted sources takes of each document."""
    return plan_copies(read_table(spark, base_dir, DOCUMENTS)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near copies of each document, named by its smallest id."""
    ship_package(spark)
    return near_duplicate_classes(read_table(spark, base_dir, DOCUMENTS))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    ship_package(spark)
    return collocations(read_table(spark, base_dir, DOCUMENTS))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and report place, length and checksum of each as read back."""
    ship_package(spark)
    path = workspace(spark, "tokens", uuid.uuid4().hex)
    write_token_files(read_table(spark, base_dir, DOCUMENTS), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[lo:hi].tobytes()) for lo, hi in zip(ends[:-1], ends[1:])]
            yield pa.record_batch({**{c: batch.column(c) for c in ("id", "file", "row")}, "n_tokens": tokens.value_lengths().cast(pa.int64()),
                                   "ids_crc32": pa.array(sums, pa.int64())})

    written = read_token_files(spark, path)
    rows = written.mapInArrow(checksums, "id long, file string, row long, n_tokens long, ids_crc32 long")
    return with_starts(rows, written).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
