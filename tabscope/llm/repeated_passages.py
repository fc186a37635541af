"""Removing passages that earlier documents already hold.

A window is ``WINDOW`` consecutive words.  A word goes when some window over it
also starts in a document with a smaller id; windows are judged on the texts as
given.  Two equal windows, wherever they start, share a 7-word anchor that lies
at a cover position of both texts: the positions {0, 1, 3} modulo 7 form a
difference cover, so some shift below 7 brings any two starts onto it.

1. Each block of documents sends the distinct hashes of its anchors (three in
   seven positions) and learns which of them other blocks hold too.
2. Only around shared anchors, matches are extended to whole windows, whose
   hashes go out with the smallest document id of the block.
3. Each block learns which of its windows an earlier document holds, and marks
   the covered words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.blocks import by_range, joined, text_blocks, unpack
from tabscope.llm.words import distinct, run_starts, window_hashes, word_hashes

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
NO_ID = np.iinfo(np.int64).max


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _texts(table: pa.Table):
    for chunk in table["text"].chunks:
        for value in chunk:
            yield value.as_py() or ""


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions of a text and the anchor hashes there."""
    hashes = window_hashes(words, ANCHOR)
    places = np.arange(len(hashes))
    places = places[np.isin(places % PERIOD, COVER)]
    return places, hashes[places]


def _send_anchors(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        keys = distinct(joined([_anchors(word_hashes(t))[1] for t in _texts(table)], np.uint64))
        parts = list(by_range(keys, buckets))
        return pa.table({"block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "bucket": pa.array([i for i, _ in parts], pa.int32()),
                         "keys": pa.array([keys[s].tobytes() for _, s in parts], pa.binary())})
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Per block, the keys that at least one other block sent too."""
    sent = unpack(table["keys"], np.uint64)
    every = np.sort(joined(sent, np.uint64))
    twice = distinct(every[1:][every[1:] == every[:-1]])
    return pa.table({"block": table["block"],
                     "keys": pa.array([x[_within(x, twice)].tobytes() for x in sent], pa.binary())})


def _within(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for values among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _first_holder(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the smallest id that holds each."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = run_starts(keys)
    return keys[first], ids[first]


def _send_windows(buckets: int):
    def run(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, words = _ids(table), [word_hashes(t) for t in _texts(table)]
        shared = distinct(joined(unpack(answers["keys"], np.uint64), np.uint64))
        windows, owners = [], []
        for doc_id, doc in zip(ids, words):
            if len(doc) < WINDOW:
                continue
            places, anchors = _anchors(doc)
            hits = places[_within(anchors, shared)]
            near = np.zeros(len(doc) + 1, dtype=np.int32)
            np.add.at(near, np.maximum(hits - (WINDOW - ANCHOR), 0), 1)
            np.add.at(near, hits + 1, -1)
            picked = window_hashes(doc, WINDOW)
            picked = picked[np.cumsum(near)[:len(picked)] > 0]
            windows.append(picked)
            owners.append(np.full(len(picked), doc_id))
        keys, first = _first_holder(joined(windows, np.uint64), joined(owners, np.int64))
        parts = list(by_range(keys, buckets))
        return pa.table({"block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "bucket": pa.array([i for i, _ in parts], pa.int32()),
                         "keys": pa.array([keys[s].tobytes() for _, s in parts], pa.binary()),
                         "first": pa.array([first[s].tobytes() for _, s in parts], pa.binary())})
    return run


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Per block, the keys that a document before all of the block's holders has."""
    sent, first = unpack(table["keys"], np.uint64), unpack(table["first"], np.int64)
    keys, least = _first_holder(joined(sent, np.uint64), joined(first, np.int64))
    answers = [k[least[np.searchsorted(keys, k)] < f].tobytes() for k, f in zip(sent, first)]
    return pa.table({"block": table["block"], "keys": pa.array(answers, pa.binary())})


def _mark(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Cut the covered words out of every text of a block."""
    ids, texts = _ids(table), list(_texts(table))
    hashes = [window_hashes(word_hashes(t), WINDOW) for t in texts]
    sizes = [len(h) for h in hashes]
    every, owners = joined(hashes, np.uint64), np.repeat(ids, sizes)
    order = np.argsort(every, kind="stable")
    starts = np.flatnonzero(run_starts(every[order]))
    least = np.repeat(np.minimum.reduceat(owners[order], starts), np.diff([*starts, len(order)])) \
        if len(order) else owners
    covered = np.empty(len(every), dtype=bool)
    covered[order] = owners[order] > least
    earlier = distinct(joined(unpack(answers["keys"], np.uint64), np.uint64))
    covered |= _within(every, earlier)
    kept, n_words, spans, at = [], [], [], 0
    for text, size in zip(texts, sizes):
        words = text.encode("utf-8", "surrogatepass").split()
        starts, at = np.flatnonzero(covered[at:at + size]), at + size
        cuts = _merged(starts)
        pieces, end = [], 0
        for lo, hi in cuts:
            pieces += words[end:lo]
            end = hi
        kept.append(b" ".join(pieces + words[end:] if cuts else words))
        n_words.append(len(words))
        spans.append([{"start": lo, "end": hi} for lo, hi in cuts])
    return pa.table({"id": table["id"], "n_words": pa.array(n_words, pa.int64()),
                     "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def _merged(starts: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges covered by windows at ``starts``, overlapping ones as one."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > WINDOW)
    return list(zip(starts[[0, *(gaps + 1)]].tolist(), (starts[[*gaps, -1]] + WINDOW).tolist()))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages of 13 words or more that an earlier document holds.

    Returns one row per input row: the id, ``n_words``, ``removed`` (ranges of
    word positions) and ``kept`` (the other words joined by one space).  A null
    text has no words.  Rows with equal ids never take words from each other; a
    row without an id counts as the last document.  Other columns are ignored.
    """
    blocks = text_blocks(docs, text_col)
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"))
    grouped = dealt.groupBy("block")
    anchors = (grouped.applyInArrow(_send_anchors(blocks), "block int, bucket int, keys binary")
               .groupBy("bucket").applyInArrow(_shared_anchors, "block int, keys binary"))
    windows = (grouped.cogroup(anchors.groupBy("block"))
               .applyInArrow(_send_windows(blocks), "block int, bucket int, keys binary, first binary")
               .groupBy("bucket").applyInArrow(_earlier_windows, "block int, keys binary"))
    out = grouped.cogroup(windows.groupBy("block")).applyInArrow(
        _mark, "id long, n_words long, removed array<struct<start:long,end:long>>, kept string")
    return out.withColumnRenamed("id", id_col)
