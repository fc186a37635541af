"""Token files: the same ids as plain encoding, in order, with the encodings and sizes asked for."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tabscope.llm.token_files import TextEncoder, read_token_files, with_starts, write_token_files

TEXTS = ["", " ", "a", " a", "a ", "a b", "a  b", "a\nb", "a \nb", "é è", "  x", "x  y", "x 　y", "x  y", "\n", "a b\n\nc d",
         "it's a 'll x", "<|endoftext|> hi", "x <|endoftext|>", None, "a\tb c", "a\r\nb", "日本 語", "12 3 4.5 !! ?..",
         "b c ", "wait... what?!", "…. x.", "one.two,three;", "long " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("max_parts", [1 << 20, 3])
def test_parts_give_the_tokens_of_whole_texts(vocabulary, max_parts):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder(tokenizer, max_parts=max_parts)
    for texts in (TEXTS, TEXTS[::-1], ["".join(t or "" for t in TEXTS)], []):
        want = [plain(tokenizer, t) for t in texts]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == want
        assert encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1)).to_pylist() == want


def test_files_hold_all_documents_in_order(spark, vocabulary, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    rows = [((7 * i) % 200, TEXTS[i % len(TEXTS)], i, "x") for i in range(200)] + [(None, "No id.", 0, None), (5, "Again.", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int, file string")
    path = str(tmp_path / "tokens")
    write_token_files(docs.repartition(5), path, vocabulary)
    got = with_starts(read_token_files(spark, path)).orderBy("start").collect()
    assert [r.id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert sorted((r.id or -1, r.tokens) for r in got) == sorted((r[0] or -1, plain(tokenizer, r[1])) for r in rows)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.tokens))
        at += r.n_tokens
    column = {c.path_in_schema: c for file in glob.glob(path + "/*.parquet") for group in [pq.ParquetFile(file).metadata.row_group(0)]
              for c in (group.column(i) for i in range(group.num_columns))}
    tokens = column["tokens.list.element"]
    assert "RLE_DICTIONARY" in tokens.encodings and tokens.has_offset_index
    assert "DELTA_BINARY_PACKED" in column["n_tokens"].encodings


def test_empty_table(spark, vocabulary, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), vocabulary)
    assert with_starts(read_token_files(spark, str(tmp_path / "none"))).count() == 0
