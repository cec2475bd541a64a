"""Token ids, counts and files against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm import byte_pairs, jobs, token_counts, token_files
from martforge.llm.remembered import Remembered

# Made up: nulls, empty texts, special tokens spelled out, odd white space, a very long word.
TEXTS = [
    None, "", "Hello, it's  two\n\n lines\t!", "<|endoftext|> a<|endoftext|>b", "日本語 é ñ  　x \x1c", "ab" * 20_000,
    "the the the", "the the the", "word, word. word... word!?x 12,5 . ,, don't, e\u0301, a\x0bb\x0cc",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def expected(name: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encoding_and_decoding(texts):
    tokenizer = jobs.tokenizer_text(jobs.BYTE_LEVEL_TOKENIZER)
    encoded = byte_pairs.encode_texts(texts, tokenizer)
    rows = sorted(byte_pairs.decode_tokens(encoded, tokenizer).collect())
    assert [r.token_ids for r in rows] == expected(jobs.BYTE_LEVEL_TOKENIZER)
    assert [r.decoded_text for r in rows] == [t or "" for t in TEXTS]


def test_counts_replace_a_column_of_the_same_name(texts):
    counted = token_counts.count_tokens(texts.selectExpr("*", "'old' AS n_tokens"), jobs.tokenizer_text(jobs.WORD_TOKENIZER))
    assert [r.n_tokens for r in sorted(counted.collect())] == [len(i) for i in expected(jobs.WORD_TOKENIZER)]


def test_files_give_back_all_ids_in_order(spark, texts, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(texts, jobs.tokenizer_text(jobs.WORD_TOKENIZER), path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    want = [[*ids, 2] for ids in expected(jobs.WORD_TOKENIZER)]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()


def test_single_tokens_are_found_without_decoding():
    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1] * 300)
    levels = token_files.to_levels(ids)
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_ids_that_are_no_text_and_missing_ids(spark):
    tokenizer = jobs.tokenizer_text(jobs.BYTE_LEVEL_TOKENIZER)
    cut = Tokenizer.from_str(tokenizer).encode("日", add_special_tokens=False).ids[:1]
    df = spark.createDataFrame([(1, cut), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    assert [r.decoded_text for r in sorted(byte_pairs.decode_tokens(df, tokenizer).collect())] == ["\ufffd", "", ""]


def test_results_met_lately_are_remembered():
    computed = []
    known = Remembered(lambda new: [computed.append(k) or k.encode() for k in new], size=2)
    for keys in (["a", "b", "c"], ["a", "d"], ["e", "f"], ["a", "b"]):
        assert known.of(keys) == [k.encode() for k in keys]
    assert sorted(computed) == ["a", "b", "b", "c", "d", "e", "f"]


def test_empty_table(spark, texts):
    none = texts.where("doc_id < 0")
    assert byte_pairs.encode_texts(none, jobs.tokenizer_text(jobs.BYTE_LEVEL_TOKENIZER)).count() == 0
    assert token_counts.count_tokens(none, jobs.tokenizer_text(jobs.WORD_TOKENIZER)).count() == 0
