"""Jobs over a small folder of tables: the columns that they derive from their operators' results."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabscope.llm import jobs

WORDS = [f"word{i}" for i in range(60)]
ROWS = [(4, " ".join(WORDS), "en", "a"), (2, " ".join(["Before", *WORDS[:20], "after"]), "en", "b"), (3, None, None, None),
        (1, "", "fr", "a"), (9, "Ünïcode text.\n\nSecond part.", "fr", "a"), (7, "short", "en", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").write.parquet(path + "/documents.parquet")
    return path


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_tokens_read_back(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, start = by_id(jobs.document_tokens(spark, folder)), 0
    for doc_id, text, *_ in sorted(ROWS, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = got.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert not got


def test_kept_words_after_repeated_passages(spark, folder):
    got = by_id(jobs.repeated_passages(spark, folder))
    kept = " ".join(WORDS[20:])  # document 2 comes first and keeps all
    assert (got[4].n_words, got[4].n_removed, got[4].kept_sha256) == (60, 20, hashlib.sha256(kept.encode()).hexdigest())
    assert (got[2].n_words, got[2].n_removed, got[3].n_words) == (22, 0, 0)


def test_edited_texts_and_fingerprints(spark, folder):
    got = by_id(jobs.document_fingerprints(spark, folder))
    order = sorted((r[0], r[1] or "") for r in ROWS)[::-1]
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 2
        edited = text[:len(text) - cut] + following[:cut]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text) and 0 <= got[doc_id].near_edited <= 1
    assert got[1].fingerprint == got[3].fingerprint


def test_shards_and_mix_cover_all_rows(spark, folder):
    shards = by_id(jobs.document_shards(spark, folder))
    assert shards[9].text_crc32 == zlib.crc32(ROWS[4][1].encode()) and shards[3].size == 1
    assert len({(r["shard"], r["slot"]) for r in shards.values()}) == len(ROWS)
    mix = by_id(jobs.source_mix(spark, folder))
    assert mix[4].source_size == 60 + 4 and all(r["taken"] <= 2 * r["size"] for r in mix.values())
