"""Passage removal against a direct reading of its rule."""

from __future__ import annotations

import random
import re

import pytest

from tabscope.llm import repeated_passages
from tabscope.llm.repeated_passages import WINDOW, remove_repeated_passages

SCHEMA = "doc_id long, text string, block string, kept int"


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def brute_force(rows):
    first = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i:i + WINDOW])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i:i + WINDOW])] < doc_id:
                gone.update(range(i, i + WINDOW))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def invented_rows():
    """Made-up texts: shared passages at shifted places, copies, odd white space and odd rows."""
    rnd = random.Random(5)
    new = lambda n: [f"w{rnd.randrange(4000)}é" for _ in range(n)]
    passages = [new(n) for n in (12, 13, 14, 40)]
    rows = []
    for i in range(120):
        words = new(rnd.randrange(0, 60))
        for p in rnd.sample(passages, rnd.randrange(0, 3)):
            at = rnd.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i * 3, rnd.choice([" ", "\n", " \t", "  "]).join(words), "x", 1))
    rows += [rows[7], (5, rows[8][1], None, None), (1000, None, None, 1), (1001, "", "", 1),
             (1002, "same " * 5000, "", 1), (1003, "same " * 30, "", 1)]
    return rows


@pytest.mark.parametrize("block_bytes", [16 << 20, 2000])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    rows = invented_rows()
    monkeypatch.setattr(repeated_passages, "text_blocks", lambda docs, text: (40_000 // block_bytes) + 1)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in got)
    assert found == brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(20)))
    rows = [(None, text, None, None), (4, text, None, None)]
    got = {r.doc_id: r.kept for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: "", 4: text}
