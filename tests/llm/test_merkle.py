"""Fingerprints: equality, edits, likeness and the order of documents."""

from __future__ import annotations

import random

import pytest

from tabscope.llm import merkle, ordering
from tabscope.llm.merkle import changed_branches, compare_with_next, fingerprint, fingerprint_documents, likeness


def test_root_tells_texts_apart():
    texts = ["", "a", "a.", "a. ", "a\nb", "a\n\nb", "a\n \nb", "a b", "a\nb\n", "..", "x" * 500, "x" * 501, "é", "e"]
    assert len({fingerprint(t)[:32] for t in texts}) == len(texts)
    assert fingerprint(None) == fingerprint("")


def test_edit_is_located():
    text = "One. Two.\nThree four.\n\nFive six.\nSeven."
    assert changed_branches(fingerprint(text), fingerprint(text.replace("Five", "Nine"))) == [(1, 0)]
    assert changed_branches(fingerprint(text), fingerprint(text)) == []
    assert 0.5 < likeness(fingerprint(text), fingerprint(text.replace("Five", "Nine"))) < 1
    assert likeness(fingerprint(text), fingerprint("Something else.")) == 0


@pytest.mark.parametrize("range_bytes", [16 << 20, 600])
def test_next_document_by_falling_id(spark, monkeypatch, range_bytes):
    """Made-up texts, with repeated ids, missing ids and texts, and clashing column names."""
    monkeypatch.setattr(ordering.id_ranges, "__defaults__", (range_bytes,))
    rnd = random.Random(2)
    rows = [(i * 7 % 101, " ".join(rnd.choice(["ab.", "cde", "fö"]) for _ in range(rnd.randrange(40))), i, "x")
            for i in range(60)]
    rows += [(500, None, 0, None), (501, "", 0, "")]
    got = {r.doc_id: r for r in compare_with_next(spark.createDataFrame(rows, "doc_id long, text string, range long, follows string")).collect()}
    ordered = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited, row.fingerprint) == (len(text), edited, fingerprint(text))
        assert row.edited_fingerprint == fingerprint(edited)
        assert row.near_next == likeness(fingerprint(text), fingerprint(after))


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert compare_with_next(spark.createDataFrame([], schema)).count() == 0
    assert fingerprint_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b"), (3, "c d"), (3, "c d"), (3, "e f"), (None, None)]
    assert compare_with_next(spark.createDataFrame(rows, schema)).count() == 5
    assert compare_with_next(spark.createDataFrame(rows[:1], schema)).first().near_next == 1.0
