"""Mixing: target shares by repeated resharing, copies near the targets, odd rows."""

from __future__ import annotations

import random

import pytest

from tabscope.llm.mixing import mix_documents, plan_copies, source_targets


def shared_out(sizes):
    """Targets by giving out the excess again until no source is above its limit."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [n for n in sizes if n is None]
    weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    left, out, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weights[n] for n in open_)
        full = {n for n in open_ if weights[n] * level > 2 * sizes[n]}
        if not full:
            return out | {n: weights[n] * level for n in open_}
        for n in full:
            out[n] = 2.0 * sizes[n]
            left -= out[n]
        open_ -= full
    return out


def test_targets_equal_repeated_resharing(spark):
    rnd = random.Random(1)
    for _ in range(4):
        sizes = {f"s{i}é": rnd.choice([0, 3, 50, 900, 20000]) for i in range(9)} | {None: 70, "": 10}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        assert got == pytest.approx(shared_out(sizes))


def test_mix_comes_near_its_targets_and_keeps_rows_whole(spark):
    """Made-up documents: one source with a third of all rows, one without a name."""
    rnd = random.Random(7)
    rows = [(i, "w " * rnd.randrange(1, 80), rnd.choice(["hot", "hot", "hot", "b", "c", "d", None, "f", "g"]), "x", i)
            for i in range(6000)] + [(None, None, "b", None, None), (7000, " \n", "z", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string, copies long")
    plan = plan_copies(docs).collect()
    assert len(plan) == len(rows)
    assert all(r.size == len((r.doc.text or "").split()) and r.copies <= 2 for r in plan)
    for name in {r[2] for r in rows} - {"z"}:
        own = [r for r in plan if r.doc.source == name]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)
    again = {(r.doc.doc_id, r.copies) for r in plan_copies(docs.repartition(7)).collect()}
    assert again == {(r.doc.doc_id, r.copies) for r in plan}


def test_small_sources_come_near_their_targets(spark):
    """Made-up documents: six sources of fifty documents each, whose lengths differ fifty-fold."""
    rnd = random.Random(3)
    rows = [(i, "w " * rnd.choice([10, 40, 100, 500]), f"s{i % 6}") for i in range(300)]
    plan = plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for name in {r[2] for r in rows}:
        own = [r for r in plan if r.doc.source == name]
        # The bound lies between two hash ranges; one that held two of the longest documents would leave half of them open.
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.5 * 500 * 2


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
