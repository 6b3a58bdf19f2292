"""Test that `anti_join` returns the same rows whichever strategy the key count selects."""

import pytest

from payledger.llm import frames
from payledger.llm.frames import document_key, anti_join
from payledger.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("broadcast_keys", "filter_blocks"),
    [(100, 100), (99, 100), (99, 1)],
    ids=["broadcast", "filter", "overfull filter"],
)
def test_anti_join_drops_only_matching_rows(
    spark, wide_cluster, monkeypatch, broadcast_keys, filter_blocks
):
    monkeypatch.setattr(frames, "FILTER_FROM_KEYS", broadcast_keys)
    monkeypatch.setattr(frames, "MAX_FILTER_BLOCKS", filter_blocks)
    rows = [(n, f"text {n}") for n in range(300)] + EDGE_CASE_ROWS
    keys_to_drop = materialize(
        make_corpus(spark, rows[:100]).select(document_key().alias("key"))
    )
    docs = with_clashing_columns(make_corpus(spark, rows), "suspect")
    result = anti_join(docs, document_key(), keys_to_drop).collect()
    assert_extra_columns_preserved(result)
    assert_same_rows([row[:2] for row in result], rows[100:])
