"""Benchmark passages: exact and edited ones are found, clean texts are left alone."""

from __future__ import annotations

import random
import time

from tabscope.llm.decontamination import EDITS, SPAN, BenchmarkIndex, align, benchmark_matches, drop_contaminated


def edit_distance_within(pattern, text):
    """Fewest edits between the pattern and any part of the text, cell by cell."""
    costs = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row = [i]
        for j, t in enumerate(text, 1):
            row.append(min(costs[j - 1] + (p != t), costs[j] + 1, row[j - 1] + 1))
        costs = row
    return min(costs)


def test_alignment_equals_cell_by_cell():
    draw = random.Random(4)
    for _ in range(300):
        text = bytes(draw.choice(b"abc") for _ in range(draw.randrange(1, 30)))
        pattern = bytes(draw.choice(b"abc") for _ in range(draw.randrange(1, 12)))
        start, end, edits = align(pattern, text, 99)
        assert edits == edit_distance_within(pattern, text)
        assert 0 <= start <= end <= len(text)
        assert edit_distance_within(pattern, text[start:end]) == edits


def invented(draw, length):
    """Made-up letters without repeated runs."""
    return "".join(draw.choice("abcdefghijklmnopqrstuvwxy") for _ in range(length))


def changed(passage, places):
    return "".join("z" if i in places else letter for i, letter in enumerate(passage))


def test_partial_passages_with_edits_near_an_end():
    draw = random.Random(5)
    item = invented(draw, 300)
    index = BenchmarkIndex.build([(1, item)])
    for lo, hi, places in ((40, 160, (11, 23)), (40, 160, (96, 108)), (60, 250, range(11, 95, 12)), (0, 120, (3, 9)), (180, 300, (110, 118))):
        passage = changed(item[lo:hi], places)
        for text in (passage, invented(draw, 90) + passage + invented(draw, 90)):
            assert [m[0] for m in index.search(text)] == [1], (lo, hi, places)


def test_partial_passages_equal_trying_every_span():
    draw, seen = random.Random(6), set()
    for _ in range(40):
        item = invented(draw, 200)
        lo, size = draw.randrange(60), draw.randrange(112, 140)
        letters = list(item[lo:lo + size])
        for _ in range(draw.randrange(4, 11)):
            at = draw.randrange(len(letters))
            letters[at:at + 1] = draw.choice(["", "z", letters[at] + "z"])
        text = invented(draw, draw.choice([0, 40])) + "".join(letters) + invented(draw, draw.choice([0, 40]))
        expected = any(align(item[i:i + SPAN].encode(), text.encode(), EDITS) for i in range(len(item) - SPAN + 1))
        assert bool(BenchmarkIndex.build([(1, item)]).search(text)) == expected
        seen.add(expected)
    assert seen == {True, False}


def test_finds_passages_and_keeps_clean_rows(spark):
    """Made-up benchmark items set into made-up texts, some with a few letters changed."""
    draw = random.Random(8)
    words = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 8))) for _ in range(n))
    items = [(i, words(40)) for i in range(12)] + [(None, words(40)), (50, None), (51, ""), (52, "short")]
    rows, expected = [], set()
    for i in range(60):
        text = words(100)
        if i % 3 == 0:
            item, passage = draw.choice(items[:12])
            letters = list(passage)
            for _ in range(i % 5):
                letters[draw.randrange(len(letters))] = "z"
            text, _ = text + "\n" + "".join(letters).upper() + " " + text, expected.add((i, item))
        rows.append((i, text, "x", i))
    rows += [(None, None, None, None), (100, "", "", 1), (101, "abc " * 30000, "", 1), (102, "short", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, start long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == expected
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(expected)
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_items_without_an_id_are_found(spark):
    passage = invented(random.Random(7), 200)
    docs = spark.createDataFrame([(1, "so " + passage), (2, "nothing of it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (3, passage)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == {(1, None), (1, 3)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark.where("item_id is null")).collect()] == [2]


def test_long_repeated_texts_end_soon():
    """Every part of such a text meets every part of the item; the work must not grow with the square of the length."""
    index = BenchmarkIndex.build([(1, "one two three " * 20), (2, "In spite of it all nothing changed in the mills! " * 8)])
    started = time.process_time()
    assert index.search("one two three " * 30_000) == [(1, 0, 120, 0)]
    assert index.search("In spite of it all, nothing changed at the mill. " * 8_000) == []
    assert time.process_time() - started < 60
