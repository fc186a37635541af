"""Merkle fingerprints of documents.

A text is cut into sections (at blank lines), paragraphs (at line ends) and
pieces (at sentence ends, or after ``PIECE`` characters).  Every node's digest is
taken from its children's, so equal roots mean equal texts, and following the
branches that differ leads to the edits.  The fingerprint is one string: the
root, then the piece digests, with "," between paragraphs and ";" between
sections.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.ordering import id_ranges

PIECE = 80
DIGEST = 6
_PIECES = re.compile(r"[^.!?]{1,%d}[.!?\s]*|[.!?]{1,%d}\s*" % (PIECE, PIECE))
_SECTION_END = re.compile(r"\n\s*\n")


def _digest(data: bytes) -> str:
    return blake2b(data, digest_size=16).hexdigest()


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text; a null text counts as empty."""
    text, sections, nodes = text or "", [], []
    for section in _SECTION_END.split(text):
        paragraphs, inner = [], []
        for paragraph in section.split("\n"):
            leaves = [_digest(p.encode("utf-8", "surrogatepass")) for p in _PIECES.findall(paragraph)]
            paragraphs.append("".join([leaf[:DIGEST] for leaf in leaves]))
            inner.append(_digest("".join(leaves).encode()))
        sections.append(",".join(paragraphs))
        nodes.append(_digest("".join(inner).encode()))
    breaks = "".join(_SECTION_END.findall(text))
    return _digest(("".join(nodes) + breaks).encode()) + ":" + ";".join(sections)


def _pieces(mark: str) -> list[str]:
    leaves = mark[33:].replace(",", "").replace(";", "")
    return [leaves[i:i + DIGEST] for i in range(0, len(leaves), DIGEST)]


def likeness(a: str, b: str) -> float:
    """Share of pieces that two fingerprints have in common, from 0 to 1; 1 for equal roots only."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = Counter(_pieces(a)), Counter(_pieces(b))
    total = sum(left.values()) + sum(right.values())
    return min(2.0 * sum((left & right).values()) / total, 1.0 - 2.0 ** -20) if total else 0.0


def changed_branches(a: str, b: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers at which two fingerprints differ, compared by position."""
    if a[:32] == b[:32]:
        return []
    found = []
    left, right = a[33:].split(";"), b[33:].split(";")
    for i in range(max(len(left), len(right))):
        x, y = (s[i] if i < len(s) else None for s in (left, right))
        if x != y:
            x, y = ((s or "").split(",") if s is not None else [] for s in (x, y))
            found += [(i, j) for j in range(max(len(x), len(y))) if x[j:j + 1] != y[j:j + 1]]
    return found


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_chars`` and ``fingerprint`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.record_batch({"id": batch.column(0), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                                   "fingerprint": pa.array([fingerprint(t) for t in texts], pa.string())})
    return (docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, n_chars long, fingerprint string")
            .withColumnRenamed("id", id_col))


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each range in order, the first of the following range last."""
    waiting = None
    for batch in batches:
        out = []
        for row_id, text, part, follows in zip(*(batch.column(i) for i in range(4))):
            text, part = text.as_py() or "", part.as_py()
            mark = fingerprint(text)
            if waiting and waiting[3] == part:
                own_id, own, own_mark, _ = waiting
                half = len(own) // 2
                edited = own[:len(own) - half] + text[:half]
                edited_mark = fingerprint(edited)
                out.append((own_id, len(own), edited, own_mark, edited_mark,
                            likeness(own_mark, edited_mark), likeness(own_mark, mark)))
            waiting = None if follows.as_py() else (row_id.as_py(), text, mark, part)
        columns = list(zip(*out)) or [[]] * 7
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _COMPARED.values())], names=list(_COMPARED))


_COMPARED = {"id": pa.int64(), "n_chars": pa.int64(), "edited": pa.string(), "fingerprint": pa.string(),
             "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit and to another text.

    The edited text has the last half of its characters replaced by the first as
    many of the next document, by falling id, the first following the last.  Rows
    with equal ids follow each other by the hash of their text; rows without an id
    come last; a table of one row follows itself.  Returns one row per input row:
    the id, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 64
    key, number, ranges = id_ranges(docs, id_col, size)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), key.alias("key"),
                       F.xxhash64(text_col).alias("tie"), number.alias("range"))
    # One row for each range: its first document, which also follows the last one of the range above.
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    firsts = (rows.groupBy("range").agg(F.max(F.struct("key", "tie")).alias("first"))
              .select("range", "first", above.alias("above")))
    own = F.struct(F.col("range").alias("part"), F.lit(False).alias("follows"))
    also = F.struct(F.col("above").alias("part"), F.lit(True).alias("follows"))
    return (rows.join(F.broadcast(firsts), "range")
            .withColumn("at", F.explode(F.when(F.struct("key", "tie") == F.col("first"), F.array(own, also)).otherwise(F.array(own))))
            .select("id", "text", "at.part", "at.follows", "key", "tie")
            .repartition(ranges, "part").sortWithinPartitions("part", "follows", F.desc("key"), F.desc("tie"))
            .select("id", "text", "part", "follows")
            .mapInArrow(_with_next, "id long, n_chars long, edited string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_col))
