"""Comparing keys between blocks of documents with one compact exchange.

Documents are dealt into blocks of bounded size.  A block sends each distinct
key once, packed into arrays by key range, whatever number of its documents
hold it; so a key that a third of all documents share costs one entry a block.
The task of a key range answers each block with the keys that matter to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def text_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks that hold about ``block_bytes`` of text each."""
    total = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    return int(total // block_bytes) + 1


def by_range(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted 64-bit ``keys``, one for each of ``buckets`` equal key ranges."""
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        if hi > lo:
            yield i, slice(lo, hi)


def unpack(column: pa.ChunkedArray | pa.Array, dtype: type) -> list[np.ndarray]:
    """The packed arrays of a binary column."""
    return [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]


def joined(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, dtype=dtype)
