"""Main text of pages: reading of broken markup, decoding, and unseen layouts."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from tabscope.llm.labelled_pages import labelled_page, training_pages
from tabscope.llm.main_text import BlockModel, block_features, extract_main_text, train_block_model
from tabscope.llm.page_blocks import leaf_blocks
from tabscope.sources.tables import read_table


def test_blocks_of_broken_markup():
    html = ("<title>no</title><script>var t='</p>';</script><p>a&amp;b<b>c<br>d<p>e\n &#233;</b>x<![foo bar]><!-- no --><ul><li>one<li><a>two</a></ul"
            "><div>last <style>p{}</style>words")
    assert [b.text for b in leaf_blocks(html)] == ["a&bc d", "e éx", "one", "two", "last words"]
    assert leaf_blocks(None) == leaf_blocks("") == leaf_blocks("<br><p> </p>") == []


def test_decoding_equals_trying_all_labels():
    draw = np.random.default_rng(1)
    for _ in range(50):
        own = draw.normal(size=6)
        model = BlockModel({str(i): x for i, x in enumerate(own)}, draw.normal(size=(2, 2)))
        best = max(itertools.product((0, 1), repeat=6),
                   key=lambda y: sum(own[i] * v for i, v in enumerate(y)) + sum(model.pairs[a, b] for a, b in zip(y, y[1:])))
        assert model.decode([[str(i)] for i in range(6)]) == [bool(v) for v in best]


def test_unseen_pages_and_odd_rows(spark, sf_mid):
    model = train_block_model(training_pages(read_table(spark, sf_mid, "pages"), count=60))
    draw, wrong, total = random.Random(77), 0, 0
    for i in range(60):
        blocks, labels = labelled_page([f"Some invented sentence number {i * k}, long enough to read." for k in range(20)], draw)
        found = model.decode([block_features(b, blocks[j - 1] if j else None) for j, b in enumerate(blocks)])
        wrong, total = wrong + sum(a != b for a, b in zip(found, labels)), total + len(labels)
    assert wrong < 0.03 * total
    page = "<nav><a>Home</a></nav><article><h1>Title</h1><p>First&nbsp;part.</p><p>Second.</p></article><footer>&copy; me</footer>"
    rows = [(1, "u", page, "x"), (2, None, None, None), (3, "", "", ""), (None, "u", "<nav>only a menu</nav>", None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model).collect()
    assert {r.page_id: r.text for r in got} == {1: "Title First part. Second.", 2: "", 3: "", None: ""}


@pytest.mark.parametrize("piece", ["<div>x ", "<div class=a><p>x ", "<b>x", "<p><b>x</div>"])
def test_pages_with_many_unclosed_tags_end_soon(piece):
    started = time.process_time()
    blocks = leaf_blocks(piece * 50_000)
    features = [block_features(b, a) for a, b in zip([None, *blocks], blocks)]
    assert "".join(b.text.replace(" ", "") for b in blocks) == "x" * 50_000 and len(features) == len(blocks)
    assert time.process_time() - started < 60
