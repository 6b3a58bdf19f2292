"""Test benchmark decontamination against hand-computed cases and a brute-force reference."""

import re
from random import Random

import pytest

from payledger.llm import decontamination
from payledger.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    measure_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    numbered_words,
    make_prose,
    with_clashing_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def make_benchmark(spark, items):
    return make_corpus(spark, items, "item_id")


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        if item_tokens := tokenize(text):
            for start in range(max(1, len(item_tokens) - 12)):
                ngram_index.setdefault(item_tokens[start : start + 13], set()).add(
                    item_id
                )
    result = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hits = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(tokens) - width + 1):
                if item_ids := ngram_index.get(tokens[start : start + width]):
                    hits |= set(range(start, start + width))
                    matched_ids |= item_ids - {None}
        result.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                sorted(matched_ids),
                0 < len(hits) >= len(tokens) / 20,
            )
        )
    return result


def test_contamination_threshold_is_five_percent_of_words(spark):
    items = make_benchmark(spark, [(7, numbered_words("q", 1, 20))])
    rows = [
        (1, numbered_words("Q", 3, 15) + ", " + numbered_words("x", 1, 247)),
        (2, numbered_words("q", 3, 15) + " " + numbered_words("x", 1, 248)),
        (3, numbered_words("q", 3, 14)),
    ]
    docs = make_corpus(spark, rows)
    assert sorted(
        measure_contamination(docs, items).select(RESULT_COLUMNS).collect()
    ) == [
        (1, 260, 13, [7], True),
        (2, 261, 13, [7], False),
        (3, 12, 0, [], False),
    ]
    clean_rows = drop_contaminated(with_clashing_columns(docs), items).collect()
    assert sorted(row[:2] for row in clean_rows) == rows[1:]
    assert_extra_columns_preserved(clean_rows)


def test_short_item_at_end_of_text_does_not_match_longer_item(spark):
    items = make_benchmark(
        spark, [(1, numbered_words("q", 1, 5)), (2, numbered_words("q", 1, 13))]
    )
    docs = make_corpus(spark, [(1, "First " + numbered_words("q", 1, 5))])
    assert measure_contamination(docs, items).select(RESULT_COLUMNS).collect() == [
        (1, 6, 5, [1], True)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 10_000]
)
def test_edge_cases_match_brute_force(
    spark, wide_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    items = [
        (n, make_prose(f"item {n}", size))
        for n, size in enumerate([2, 5, 12, 13, 14, 40, 90])
    ]
    items += [
        (10, items[5][1]),
        (10, "école"),
        (None, make_prose("unnamed", 20)),
        items[0],
    ]
    items += [(11, None), (12, "?!"), (13, EDGE_CASE_ROWS[6][1][-200:])]
    item_texts = [text for _, text in items if text]
    rows = [
        (
            n,
            f"{make_prose(n, 30)} {rng.choice(item_texts)[: rng.randint(20, 300)]}_{make_prose(-n, 9)}",
        )
        for n in range(60)
    ] + EDGE_CASE_ROWS
    docs = with_clashing_columns(make_corpus(spark, rows), "n_hit", "item_id")
    result = measure_contamination(
        docs, with_clashing_columns(make_benchmark(spark, items))
    ).collect()
    assert_extra_columns_preserved(result)
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in result],
        brute_force(rows, items),
    )


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    items = make_benchmark(spark, [(1, "red green blue"), (2, "green blue pink")])
    cases = [
        ("(Keep) Red, GREEN; blue pink!\nThis Too. ", "(Keep) This Too. "),
        ("red green blue", ""),
        ("  red green blue é red green blue.", "  é "),
        ("red green", "red green"),
        (None, None),
    ]
    docs = make_corpus(spark, enumerate(text for text, _ in cases))
    result = remove_benchmark_spans(docs, items)
    assert sorted(result.collect()) == list(
        enumerate(expected for _, expected in cases)
    )


def test_empty_tables(spark):
    docs = make_corpus(spark, [(1, "two words")])
    items = make_benchmark(spark, [(1, "two words")])
    result = measure_contamination(docs, items.limit(0)).select(RESULT_COLUMNS)
    assert result.collect() == [(1, 2, 0, [], False)]
    assert measure_contamination(make_corpus(spark, []), items).count() == 0
