"""Language, quality and target likeness: accuracy on held-out texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from tabscope.llm.cross_entropy import pack, score_documents, unpack
from tabscope.llm.language import UNKNOWN, identify_language, keep_known_languages, train_language_model
from tabscope.llm.quality import score_quality, train_quality_models
from tabscope.sources.tables import read_table

SOUNDS = {"xx": ["ka", "to", "ri", "mu"], "yy": ["sch", "ein", "ung", "er"], "zz": ["ção", "inho", "é", "lha"]}
ODD = [(None, None, "xx", None, None), (9001, "", "yy", "a", 1), (9002, " 12 .. \n", None, "a", 1), (9003, "kato " * 40000, "xx", None, 2)]
SCHEMA = "doc_id long, text string, lang string, source string, score int"


def invented(count, seed):
    """Made-up texts of three invented languages."""
    draw = random.Random(seed)
    word = lambda lang: "".join(draw.choice(SOUNDS[lang]) for _ in range(draw.randrange(1, 4)))
    rows = []
    for i in range(count):
        lang = draw.choice(list(SOUNDS))
        rows.append((i, " ".join(word(lang) for _ in range(draw.randrange(3, 60))), lang, "s", 0))
    return rows


def test_languages_of_unseen_texts(spark):
    model = train_language_model(spark.createDataFrame(invented(300, 1) + ODD, SCHEMA))
    rows = invented(200, 2)
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    got = identify_language(docs, model).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows) + len(ODD)
    assert np.mean([found[i].lang_pred == lang for i, _, lang, *_ in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in got)
    assert [found[i].lang_pred for i in (None, 9001, 9002, 9003)] == [UNKNOWN, UNKNOWN, UNKNOWN, "xx"]
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id in (9001, 9002) or doc_id is null").count() == 0
    assert kept.count() > 195


def test_language_without_examples(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_language_model(empty)
    assert identify_language(spark.createDataFrame(ODD, SCHEMA), model).where("lang_pred <> 'und'").count() == 0
    assert identify_language(empty, model).count() == 0


def test_quality_and_insults_on_held_out_labels(spark, sf_mid):
    docs, labels = read_table(spark, sf_mid, "documents"), read_table(spark, sf_mid, "labels")
    held_out = "pmod(xxhash64(doc_id), 4) = 0"
    models = train_quality_models(docs, labels.where(f"not ({held_out})"))
    scored = score_quality(docs, models)
    assert scored.count() == docs.count()
    truth = labels.where(held_out).selectExpr("doc_id", "quality as good", "toxic as rude")
    rows = scored.join(truth, "doc_id").collect()
    assert np.mean([(r.quality >= 0.5) == (r.good == 1) for r in rows]) > 0.9
    assert np.mean([r.toxic >= 0.5 for r in rows if r.rude == 0]) < 0.05


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for labels in ([], [(9001, 1, None), (9003, 1, 0), (5, 0, 1), (None, 1, 1)]):
        models = train_quality_models(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        assert score_quality(docs, models).where("quality between 0 and 1 and toxic between 0 and 1").count() == len(ODD)


def likely(word, before, texts, words):
    """Chance of a word after the words before it, counted text by text."""
    chance = 1 / words
    for size in range(3):
        context = tuple(before[len(before) - size:])
        if size > len(before):
            break
        after = [t[i + size] for t in texts for i in range(0 if size else 1, len(t) - size) if tuple(t[i:i + size]) == context]
        chance = (after.count(word) + 5 * chance) / (len(after) + 5)
    return chance


def test_word_losses_equal_counting_text_by_text(spark):
    """Made-up texts; a document is scored by the other ones."""
    texts = ["the cat sat on the mat", "The cat sat on the  hat", "a dog sat on the cat", "1999 and 2024", "кот и пёс", "кот и дом", "一只猫", "一只狗"]
    docs = [["<", *t.lower().split(), ">"] if t.isascii() or " " in t else ["<", *t, ">"] for t in texts]
    vocabulary = sorted({w for d in docs for w in d[1:]})
    rows = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    for row in score_documents(rows, "good").collect():
        doc = docs[row.doc_id]
        for loss, kept in ((row.corpus_loss, lambda i: True), (row.target_loss, lambda i: i % 2 == 0)):
            others = [d for i, d in enumerate(docs) if i != row.doc_id and kept(i)]
            chances = [likely(doc[i], doc[:i], others, len(vocabulary)) for i in range(1, len(doc) - 1)]
            assert row.n_tokens == len(chances) and np.isclose(loss, -np.mean(np.log(chances)))
            assert np.isclose(sum(likely(w, doc[:3], others, len(vocabulary)) for w in vocabulary), 1)


def test_packed_counts_come_back():
    for values in ([], [3], [0, 1, 1 << 63, 5]):
        assert unpack(pack(np.array(values, dtype=np.uint64)), len(values)).tolist() == values


def test_likeness_tells_the_target_in_any_number_of_blocks(spark, monkeypatch):
    rows = spark.createDataFrame(invented(200, 3) + ODD, SCHEMA).selectExpr("*", "lang = 'yy' as good")
    scores = {r.doc_id: r for r in score_documents(rows, "good").collect()}
    assert len(scores) == 204 and scores[None].score is None and scores[9001].n_tokens == 0
    own = [scores[i].score for i, _, lang, *_ in invented(200, 3) if lang == "yy"]
    rest = [scores[i].score for i, _, lang, *_ in invented(200, 3) if lang != "yy"]
    assert max(own) < 0 < min(rest)
    monkeypatch.setattr("tabscope.llm.cross_entropy.BLOCK_BYTES", 20_000)
    assert {r.doc_id: r for r in score_documents(rows, "good").collect()} == scores
