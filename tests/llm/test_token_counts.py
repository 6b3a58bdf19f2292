"""Tests for token counting, using the tokenizers library as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payledger.llm import token_counts
from payledger.llm.pre_tokens import PreTokenizer
from payledger.llm.queries import token_counts as token_count_query
from payledger.llm.tables import read_documents
from payledger.llm.token_counts import DEFAULT_TOKENIZER, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    with_clashing_columns,
)

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *" \n\t'sremldvtS1!é漢\u00a0\x85\x1c",
    "  ",
    "'ll",
    "'re",
    SPECIAL_TOKEN,
    SPECIAL_TOKEN[:5],
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=14).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def n_tokens(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_pre_tokens_match_tokenizers_library(tokenizer, texts):
    def get_expected_tokens(text: str) -> list[str]:
        tokens = []
        for part in text.split(SPECIAL_TOKEN):
            spans = tokenizer.pre_tokenizer.pre_tokenize_str(part)
            tokens += [*(part[start:end] for _, (start, end) in spans), SPECIAL_TOKEN]
        return tokens[:-1]

    actual = PreTokenizer([SPECIAL_TOKEN]).split(pa.array(texts))
    assert actual.vocabulary.take(actual.ids).to_pylist() == sum(
        map(get_expected_tokens, texts), []
    )
    assert list(actual.counts) == [len(get_expected_tokens(text)) for text in texts]


@pytest.mark.parametrize(
    ("max_common", "sampled"), [(0, 100), (40, 100), (10**6, 5), (10**6, 100)]
)
def test_edge_case_counts_are_independent_of_broadcast_settings(
    spark, wide_cluster, monkeypatch, tokenizer, max_common, sampled
):
    monkeypatch.setattr(token_counts, "MAX_COMMON", max_common)
    monkeypatch.setattr(token_counts, "HOT_KEY_SAMPLE", sampled)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"It's  over {SPECIAL_TOKEN}{SPECIAL_TOKEN} isn't it?  \n"),
        (2, " " * 5_000),
    ]
    result = count_tokens(
        with_clashing_columns(make_corpus(spark, rows), "n_tokens")
    ).collect()
    assert_extra_columns_preserved(result)
    expected = [(doc_id, n_tokens(tokenizer, text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in result], expected)


def test_sample_corpus_counts_match_tokenizers_library(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.01")
    expected = [
        (
            doc.doc_id,
            len((doc.text or "").encode()),
            n := n_tokens(tokenizer, doc.text),
            n > 512,
        )
        for doc in read_documents(spark, data_dir).collect()
    ]
    assert_same_rows(token_count_query(spark, data_dir).collect(), expected)


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(make_corpus(spark, [])).count() == 0
    assert count_tokens(make_corpus(spark, [(1, None)])).collect() == [(1, None, 0)]


def test_rejects_non_byte_level_tokenizer(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_corpus(spark, []), path)
