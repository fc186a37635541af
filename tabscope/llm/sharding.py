"""A reproducible shuffle of documents into shards of equal length.

Rows are numbered in the order of their ids.  A Feistel network permutes the
numbers; a result beyond the last row is permuted again until it falls inside
(cycle walking), so the permutation is exact for any row count.  The permuted
number modulo the shard count is the shard, the quotient the slot: any row's
place can be computed, and read back, from its number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.llm.ordering import id_ranges
from tabscope.llm.words import mix

ROUNDS = 6


def _feistel(values: np.ndarray, half: int, keys: np.ndarray, back: bool) -> np.ndarray:
    low_bits, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = values >> shift, values & low_bits
    for key in keys[::-1] if back else keys:
        if back:
            left, right = right ^ (mix(left ^ key) & low_bits), left
        else:
            left, right = right, left ^ (mix(right ^ key) & low_bits)
    return (left << shift) | right


def permute(numbers: np.ndarray, count: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Shuffled places of row ``numbers`` among ``count`` rows; ``back`` turns places into numbers."""
    half = max(1, ((max(count, 2) - 1).bit_length() + 1) // 2)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(1 << 16))
    out = _feistel(np.asarray(numbers, dtype=np.uint64), half, keys, back)
    while (outside := out >= count).any():
        out[outside] = _feistel(out[outside], half, keys, back)
    return out.astype(np.int64)


def _place(starts: dict[int, int], count: int, shards: int, seed: int):
    """Number the sorted rows of each range from its start, and compute shard and slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = None, 0
        for batch in batches:
            ranges = batch.column("range").to_numpy()
            numbers = np.empty(len(ranges), dtype=np.int64)
            for lo, hi in _runs(ranges):
                if ranges[lo] != current:
                    current, at = ranges[lo], starts[int(ranges[lo])]
                numbers[lo:hi] = np.arange(at, at + hi - lo)
                at += hi - lo
            places = permute(numbers, count, seed)
            yield pa.record_batch({"doc": batch.column("doc"), "shard": pa.array((places % shards).astype(np.int32)),
                                   "slot": pa.array(places // shards)})
    return run


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [(lo, hi) for lo, hi in zip(cuts[:-1], cuts[1:]) if hi > lo]


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0, id_col: str = "doc_id",
                    text_col: str | None = None) -> DataFrame:
    """All rows as a struct ``doc``, with their ``shard`` and ``slot``.

    Shard sizes differ by one row at most and slots run from 0 without a gap.  Rows
    with equal ids are numbered by the hash of their contents, so the same table in
    any order gives the same shards; fully equal rows may swap places.  Rows without
    an id come first.  ``text_col`` names a long column, for sizing the tasks.
    """
    size = F.lit(64) + (F.coalesce(F.octet_length(text_col), F.lit(0)) if text_col else F.lit(0))
    key, number, ranges = id_ranges(docs, id_col, size)
    every = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*every).alias("doc"), key.alias("key"), F.xxhash64(*every).alias("tie"), number.alias("range"))
    counts = {r["range"]: r["n"] for r in docs.select(number.alias("range")).groupBy("range").agg(F.count("*").alias("n")).collect()}
    starts, total = {}, 0
    for i in sorted(counts):
        starts[i], total = total, total + counts[i]
    schema = T.StructType([rows.schema["doc"], T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return (rows.repartition(ranges, "range").sortWithinPartitions("range", "key", "tie").select("doc", "range")
            .mapInArrow(_place(starts, total, shards, seed), schema))
