"""Cross-entropy difference: is a text more like the target documents than like the corpus?

Two models of runs of up to ``ORDER`` words, one of the target documents and one
of all documents, share one vocabulary: every word of the corpus.  Marks stay with
their word; scripts without spaces between words count by character.  A document
is scored by what the other documents hold, since a model that has seen a text
finds it likely whatever it is about.

1. Each block of documents sends its distinct runs with their counts, packed by
   key range.
2. The task of a key range adds the counts up and answers each block in the order
   in which the block sent its runs, so keys travel once.
3. Each block scores its documents with the counts of the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.blocks import by_range, joined, text_blocks
from tabscope.llm.words import run_starts, window_hashes, word_hashes

ORDER = 3
BACK_OFF = 5.0
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
# Larger blocks send fewer runs twice.
BLOCK_BYTES = 12 << 20
# Runs are told apart by 52 bits; the lowest bit marks single words that can follow others.
KEY_BITS, WORD = np.uint64(0xFFFFFFFFFFFFF000), np.uint64(1)
# Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")


def spaced(text: str) -> str:
    """The text in small letters, with blanks round every character of scripts that have none between words."""
    return text.lower() if text.isascii() else _UNSPACED.sub(r" \g<0> ", text.lower())


def runs(text: str | None) -> np.ndarray:
    """Keys of all runs of 1, 2, .. ``ORDER`` words, between a start and an end mark; none without words."""
    words = word_hashes(spaced(text or ""))
    if not len(words):
        return words
    words = np.concatenate([[START], words, [END]])
    keys = [window_hashes(words, size) & KEY_BITS for size in range(1, ORDER + 1)]
    keys[0][1:] |= WORD
    return np.concatenate(keys)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes: small ones take little room."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()


def _runs_of(table: pa.Table) -> list[np.ndarray]:
    return [runs(value.as_py()) for chunk in table["text"].chunks for value in chunk]


def _send_counts(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = _runs_of(table)
        keys, corpus = np.unique(joined(found, np.uint64), return_counts=True)
        own = joined([x for x, target in zip(found, table["target"].to_pylist()) if target], np.uint64)
        target = np.bincount(np.searchsorted(keys, own), minlength=len(keys))
        # Every range hears from every block, as its answer carries the totals too.
        parts = dict.fromkeys(range(buckets), slice(0, 0)) | dict(by_range(keys, buckets))
        return pa.table({"block": pa.array([key[0].as_py()] * buckets, pa.int32()),
                         "bucket": pa.array(list(parts), pa.int32()),
                         "size": pa.array([s.stop - s.start for s in parts.values()], pa.int64()),
                         "keys": pa.array([pack(np.diff(keys[s], prepend=np.uint64(0))) for s in parts.values()], pa.binary()),
                         "corpus": pa.array([pack(corpus[s]) for s in parts.values()], pa.binary()),
                         "target": pa.array([pack(target[s]) for s in parts.values()], pa.binary())})
    return run


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """Per block, the counts over all blocks of the runs it sent, and the totals of the key range."""
    sizes = table["size"].to_pylist()
    column = lambda name: [unpack(x, n) for x, n in zip(table[name].to_pylist(), sizes)]
    sent = [np.cumsum(x, dtype=np.uint64) for x in column("keys")]
    every = joined(sent, np.uint64)
    order = np.argsort(every, kind="stable")
    first = run_starts(every[order])
    place = np.empty(len(every), dtype=np.int64)
    place[order] = np.cumsum(first) - 1
    words = (every[order][first] & WORD).astype(bool)
    out = {"block": table["block"], "bucket": table["bucket"], "size": table["size"],
           "words": pa.array([int(words.sum())] * len(sizes), pa.int64())}
    cuts = np.cumsum(sizes)[:-1]
    for name in ("corpus", "target"):
        sums = np.bincount(place, weights=joined(column(name), np.uint64), minlength=len(words)).astype(np.int64)
        out[name] = pa.array([pack(x) for x in np.split(sums[place], cuts)], pa.binary())
        out[f"{name}_total"] = pa.array([int(sums[words].sum())] * len(sizes), pa.int64())
    return pa.table(out)


def losses(counts: np.ndarray, total: int, words: int) -> np.ndarray:
    """Loss, in nats, of every word of a text; shorter runs fill in where counts are few.

    ``counts`` belong to the ``runs`` of the text, ``total`` is the number of
    words counted and ``words`` the size of the vocabulary.
    """
    length = (len(counts) + ORDER * (ORDER - 1) // 2) // ORDER
    sizes = [length - i for i in range(ORDER)]
    by_size = np.split(counts, np.cumsum(sizes)[:-1])
    chance = (by_size[0] + BACK_OFF / words) / (total + BACK_OFF)
    for size in range(1, ORDER):
        chance[size:] = (by_size[size] + BACK_OFF * chance[size:]) / (by_size[size - 1][:-1] + BACK_OFF)
    return -np.log(chance[1:-1])


def _score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    found, targets = _runs_of(table), table["target"].to_pylist()
    keys, place = np.unique(joined(found, np.uint64), return_inverse=True)
    sums = {name: joined([unpack(x, n) for x, n in zip(answers[name].to_pylist(), answers["size"].to_pylist())],
                         np.uint64).astype(np.int64) for name in ("corpus", "target")}
    totals = {name: sum(answers[f"{name}_total"].to_pylist()) for name in sums}
    words, here = sum(answers["words"].to_pylist()), np.zeros(len(keys), dtype=np.int64)
    out, at = {"n_tokens": [], "target": [], "corpus": []}, 0
    for doc, is_target in zip(found, targets):
        own, at = place[at:at + len(doc)], at + len(doc)
        length = np.count_nonzero(doc & WORD)
        out["n_tokens"].append(max(length - 1, 0))
        np.add.at(here, own, 1)
        for name, counted in (("target", is_target), ("corpus", True)):
            others = sums[name][own] - here[own] * counted
            out[name].append(float(losses(others, totals[name] - length * counted, words).mean()) if len(doc) else None)
        here[own] = 0
    return pa.table({"id": table["id"], "n_tokens": pa.array(out["n_tokens"], pa.int64()),
                     "target_loss": pa.array(out["target"], pa.float64()), "corpus_loss": pa.array(out["corpus"], pa.float64())})


def score_documents(docs: DataFrame, target_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_tokens``, ``target_loss``, ``corpus_loss`` and ``score``, their difference, for every row.

    ``target_col`` is true for the target documents.  Losses are means per word; a
    score below 0 means closer to the target.  Texts without words have null losses
    and a null score.
    """
    blocks = text_blocks(docs, text_col, BLOCK_BYTES)
    grouped = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                          F.coalesce(F.col(target_col), F.lit(False)).alias("target"),
                          F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block")).groupBy("block")
    counts = (grouped.applyInArrow(_send_counts(blocks), "block int, bucket int, size long, keys binary, corpus binary, target binary")
              .groupBy("bucket").applyInArrow(_add_up, "block int, bucket int, size long, words long, corpus binary, "
                                              "corpus_total long, target binary, target_total long"))
    return (grouped.cogroup(counts.groupBy("block"))
            .applyInArrow(_score, "id long, n_tokens long, target_loss double, corpus_loss double")
            .withColumn("score", F.col("target_loss") - F.col("corpus_loss")).withColumnRenamed("id", id_col))
