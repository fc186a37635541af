"""Documents as token ids in Parquet files that can be read by column, row group and page.

Rows stand in ascending order of their ids, over all files.  Token ids are written
with a dictionary (their number is bounded by the vocabulary), ids and lengths as
differences; row groups and pages have set sizes, and Parquet's page index lets a
reader fetch a few documents, or the lengths alone, without the other tokens.

A missing text counts as empty; it holds the end mark alone.  Rows without an id
come first, rows with equal ids follow each other in the order of their texts'
hashes.  Other columns are not written, whatever their names.
"""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabscope.llm.words import run_starts
from tabscope.operators.joins import lookup_join

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Text encoded at a time.
STEP_BYTES = 4 << 20
# Distinct parts of texts that an encoder remembers, about 150 bytes each.
KNOWN_PARTS = 5 << 17

_BYTES = np.arange(256)
_BLANK, _MARK = np.isin(_BYTES, [32, 10]), np.isin(_BYTES, list(b".,;:!?"))
_PLAIN = np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_SOLID = ((_BYTES > 32) & (_BYTES < 127)) | (_BYTES > 127)
# Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTED))}
# First bytes of characters that include white space beyond ASCII.
_LEADS = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def _byte_letters(word: str) -> str:
    """A word as byte-level vocabularies write it."""
    if word.isascii():
        return word.replace(" ", chr(BYTE_LETTERS[32]))
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places before a single blank or line feed between other characters, and before marks that follow a plain letter.

    Byte-level tokenizers split there whatever surrounds it, so the parts of a
    text between these places have the same tokens alone as within it.
    """
    if len(data) < 3:
        return np.empty(0, dtype=np.int64)
    at = np.flatnonzero(_BLANK[data[1:-1]]) + 1
    after = data[at + 1]
    ok = _SOLID[data[at - 1]] & _SOLID[after] & ~_LEADS[after]
    ok &= ~_LEADS[data[np.maximum(at - 2, 0)]] & ~_LEADS[data[np.maximum(at - 3, 0)]]
    return np.concatenate([at[ok], np.flatnonzero(_MARK[data[1:]] & _PLAIN[data[:-1]]) + 1])


class TextEncoder:
    """Encodes whole texts, each closed by ``end_id``, and remembers the parts that it has met.

    Most parts of a corpus are words seen before, so each costs a lookup instead of
    a run of merges.  Beyond ``max_parts`` parts the memory starts anew; results
    don't depend on it.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int = 0, max_parts: int = KNOWN_PARTS):
        self.tokenizer, self.end_id, self.max_parts = tokenizer, end_id, max_parts
        self._forget()

    def _forget(self) -> None:
        # Part 0 is the end mark.
        self.known, self.ids, self.ends = {None: 0}, array("i", [self.end_id]), array("q", [0, 1])

    def _numbers(self, parts: list[str]) -> np.ndarray:
        if len(self.known) > self.max_parts:
            self._forget()
        known, words, other = self.known, [], []
        for part in parts:
            if part not in known:
                (words if part.removeprefix(" ").isalpha() else other).append(part)
        # A word is one piece for the merges, whatever the splitting rule; that takes half the time.
        merge = self.tokenizer.model.tokenize
        coded = [[token.id for token in merge(_byte_letters(word))] for word in words]
        coded += [found.ids for found in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        known.update(zip(words + other, range(len(known), len(known) + len(coded))))
        self.ids.extend(itertools.chain.from_iterable(coded))
        self.ends.extend(itertools.islice(itertools.accumulate(map(len, coded), initial=self.ends[-1]), 1, None))
        return np.fromiter(map(known.__getitem__, parts), dtype=np.int64, count=len(parts))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text."""
        raw = pc.fill_null(texts, "").cast(pa.large_binary())
        ends = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        bounds = np.sort(np.concatenate([_cuts(data), ends]), kind="stable")
        bounds = bounds[run_starts(bounds)]
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        which = self._numbers(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        firsts = np.searchsorted(bounds, ends)
        which = np.insert(which, firsts[1:], 0)
        starts = np.array(self.ends)
        counts = np.diff(starts)[which]
        stops = np.cumsum(counts)
        at = np.repeat(starts[which] - (stops - counts), counts) + np.arange(counts.sum())
        offsets = np.append(0, stops)[firsts + np.arange(len(firsts))]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.array(self.ids)[at]))


def steps(texts: pa.StringArray, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``step_bytes`` of text; a longer text is a range of its own."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(size):
        done = size[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(size, done + step_bytes, side="right")))
        yield lo, hi
        lo = hi


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", row_group_bytes: int = ROW_GROUP_BYTES,
                      page_bytes: int = PAGE_BYTES) -> None:
    """Write ``id``, ``n_tokens`` and ``tokens`` of all documents to the new folder ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.encode_special_tokens = True  # a text that spells an end mark does not end there
        encoder = TextEncoder(tokenizer, end_id)
        for batch in batches:
            for lo, hi in steps(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                tokens = encoder.encode(part.column("text"))
                yield pa.record_batch({"id": part.column("id"), "n_tokens": tokens.value_lengths(), "tokens": tokens})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, "id long, n_tokens int, tokens array<int>")
     .write.option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#tokens.list.element", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with the ``file`` and ``row`` that hold them; only the selected columns are read."""
    return spark.read.parquet(path).select("id", "n_tokens", "tokens", F.col("_metadata.file_name").alias("file"),
                                           F.col("_metadata.row_index").alias("row"))


def with_starts(rows: DataFrame, written: DataFrame | None = None) -> DataFrame:
    """Add ``start``, the number of tokens of all documents before each row.

    ``rows`` needs ``file``, ``row`` and ``n_tokens`` of all written rows.  Sums run
    within files; one total per file leads from each file to the next.  The totals
    come from ``written``, the rows as they were read, where ``rows`` cost more work.
    """
    files = (written or rows).groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = files.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return (lookup_join(rows.withColumn("inside", inside), before, ["file"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside"))
