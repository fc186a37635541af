"""Phrases against a plain count of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tabscope.llm import phrases
from tabscope.llm.phrases import chunks, collocations


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        some = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        inner = {}
        for p, c in some.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(c, inner.get(p[i:i + size], 0))
        found = []
        for p, a in some.items():
            if 100 * inner.get(p, 0) < 80 * a:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def texts(count: int) -> list[tuple]:
    pick = random.Random(3)
    words = ["In", "spite", "of", "the", "rain", "Été", "a\x00b", "日本", "x", "new", "york", "city"]
    shared = " ".join(pick.choices(words, k=120))
    rows = []
    for i in range(count):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!", " "]) for _ in range(pick.randint(0, 90)))
        text += pick.choice(["", " In spite of it", shared, shared, "x " * 70])
        rows.append((i, text, pick.choice(["en", "en", "fr", None]), 1))
    return rows + [(None, None, None, 1), (5, "", "de", 1), (6, "x " * 4000, "xx", 1), (6, "x " * 4000, "xx", 1), (7, "one", "en", 1)]


@pytest.mark.parametrize("chunk_words, most_words, step_words, filter_bits", [(32, 1024, 2 << 20, 1 << 27), (3, 8, 500, 1 << 15)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, chunk_words, most_words, step_words, filter_bits):
    for name, value in {"CHUNK_WORDS": chunk_words, "MOST_WORDS": most_words, "STEP_WORDS": step_words, "FILTER_BITS": filter_bits}.items():
        monkeypatch.setattr(phrases, name, value)
    rows = texts(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(4)
    got = collocations(docs, least=12, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 40)


def test_counts_travel_packed_by_key_range():
    own = [(f"word{i} word{i + 1} word{i + 2}".encode(), 3, 7) for i in range(5000)]
    batch = pa.record_batch([pa.array(["en"] * 5000), *map(pa.array, zip(*own))], ["lang", "chunk", "core", "times"])
    rows = [row for out in phrases._counter(None, (1, 2), 1 << 20, 8)(iter([batch])) for row in out.to_pylist()]
    assert [row["range"] for row in rows] == list(range(8)) and sum(row["size"] for row in rows) == 5002 + 5001
    assert sum(phrases.unpack(row["times"], row["size"]).sum() for row in rows) == 7 * 5 * 5000


def test_chunks_share_their_edges_and_copies_meet():
    words = [f"w{i % 97}" for i in range(3000)]
    parts = list(chunks(" ".join(words)))
    assert sum(core for _, core in parts) == 3000 and len(parts) > 20
    later = {c for c, _ in chunks("Another start. " + " ".join(words))}
    assert len(later & {c for c, _ in parts}) >= len(set(c for c, _ in parts)) - 1


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
