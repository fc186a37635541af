"""Shards: exact permutation, gapless slots, reproducible for any order of the rows."""

from __future__ import annotations

import numpy as np
import pytest

from tabscope.llm import ordering
from tabscope.llm.sharding import permute, shard_documents


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 65537])
def test_permutation_is_exact_and_can_be_read_back(count):
    places = permute(np.arange(count), count, seed=4)
    assert sorted(places.tolist()) == list(range(count))
    assert permute(places, count, seed=4, back=True).tolist() == list(range(count))


def test_shuffle_leaves_no_order():
    places = permute(np.arange(20000), 20000)
    assert abs(np.corrcoef(np.arange(20000), places)[0, 1]) < 0.03
    assert (permute(np.arange(20000), 20000, seed=1) != places).mean() > 0.99


@pytest.mark.parametrize("range_bytes", [16 << 20, 3000])
def test_shards_are_even_and_reproducible(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(ordering.id_ranges, "__defaults__", (range_bytes,))
    rows = [(i, "t" * (i % 50), i % 3, None) for i in range(333)] + [(5, "again", 0, None), (5, "again", 0, None), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string")
    got = shard_documents(frame, shards=7, text_col="text").collect()
    again = shard_documents(frame.repartition(5), shards=7, text_col="text").collect()
    key = lambda r: (r.doc.doc_id is None, r.doc.doc_id or 0, r.doc.text or "", r.shard, r.slot)
    assert sorted(map(key, got)) == sorted(map(key, again))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sum(map(len, slots.values())) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
