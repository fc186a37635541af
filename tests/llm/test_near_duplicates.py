"""Near-duplicate classes against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabscope.llm import near_duplicates
from tabscope.llm.components import connected_components
from tabscope.llm.near_duplicates import near_duplicate_classes

SCHEMA = "doc_id long, text string, id string, member long"


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def roots(pairs, nodes):
    up = {n: n for n in nodes}
    def top(x):
        while up[x] != x:
            x = up[x]
        return x
    for a, b in pairs:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def invented_rows():
    """Made-up texts: chains of edited copies, exact copies, a common passage, short and odd texts."""
    rnd = random.Random(3)
    new = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    common, texts = new(60), []
    for _ in range(25):
        words = new(rnd.randrange(3, 90))
        for _ in range(rnd.randrange(1, 8)):
            words = list(words)
            for _ in range(rnd.randrange(0, 3)):
                words[rnd.randrange(len(words))] = new(1)[0]
            texts.append(" ".join(words))
        texts.append(" ".join(common + new(rnd.randrange(5, 60))))
    texts += [texts[0].upper(), texts[0], "a b", "A  b", "a b c", "", None, " \n", "a", "x " * 3000]
    rnd.shuffle(texts)
    return [(i * 2 + 1, t, "extra", None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("part_shingles,listed", [(4 << 20, 16), (150, 2)])
def test_equals_all_pairs(spark, monkeypatch, part_shingles, listed):
    monkeypatch.setattr(near_duplicates, "LISTED", listed)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part_shingles)
    rows = invented_rows()
    sets = {i: shingles(t) for i, t, *_ in rows}
    ids = sorted(sets)
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = roots(pairs, ids)
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in ids}
    assert len(got) == len(rows)


def test_shared_passages_stay_out_of_prefixes_when_slots_are_crowded(monkeypatch):
    """Made-up texts, of which 40 share a passage, in a table with some 150 tokens per slot."""
    monkeypatch.setattr(near_duplicates, "SLICE_BITS", 8)
    rnd = random.Random(5)
    new = lambda n: " ".join(f"w{rnd.randrange(10**9)}" for _ in range(n))
    passage = new(30)
    texts = [(passage + " " if i < 40 else "") + new(100) for i in range(400)]
    part, = near_duplicates._count_slots(256)(iter([pa.record_batch({"text": texts})]))
    found = near_duplicates._levels((pa.scalar(0),), pa.Table.from_batches([part]))
    levels = np.frombuffer(found["levels"][0].as_py(), dtype=np.uint8)
    common = near_duplicates.shingle_set(passage)
    assert not any(np.isin(near_duplicates._prefix(near_duplicates.shingle_set(t), levels), common).any() for t in texts[:40])


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(30)))
    rows = [(None, text, None, None), (9, text, None, None), (9, text, None, None), (7, text + " more", None, None)]
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 7), (7, 7), (9, 7), (9, 7)]


def test_components_of_a_long_path(spark):
    path = list(range(200))
    random.Random(1).shuffle(path)
    edges = list(zip(path[:120], path[1:121])) + list(zip(path[121:], path[122:])) + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = roots(edges, {n for e in edges if e[0] != e[1] for n in e})
    assert got == expected
