"""Test the Jaccard similarity join against hand-computed cases and an all-pairs reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from payledger.llm import jaccard_join, prefix_filter, shingles
from payledger.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    numbered_words,
    with_clashing_columns,
    words,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force(
    rows: list[tuple], width: int, threshold: Fraction
) -> tuple[list, list]:
    """Compute the expected rows of `near_duplicate_groups` and `similar_pairs` from all pairs."""
    ids_by_node: dict[frozenset, list] = {}
    for doc_id, text in rows:
        ids_by_node.setdefault(shingle_set(text, width), []).extend(
            [doc_id] * (doc_id is not None)
        )
    ids_by_node.pop(frozenset(), None)
    component_by_node, pairs = {node: {node} for node in ids_by_node}, []
    for a, b in combinations(ids_by_node, 2):
        overlap = len(a & b)
        if (similarity := Fraction(overlap, len(a) + len(b) - overlap)) >= threshold:
            pairs.append(
                (*sorted([min(ids_by_node[a]), min(ids_by_node[b])]), float(similarity))
            )
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    groups = []
    for doc_id, text in rows:
        doc_shingles = shingle_set(text, width)
        member_ids = [
            member_id
            for node in component_by_node.get(doc_shingles, ())
            for member_id in ids_by_node[node]
        ]
        duplicate_ids = ids_by_node.get(doc_shingles, [])
        groups.append(
            (
                doc_id,
                len(doc_shingles),
                min(member_ids, default=doc_id),
                min(duplicate_ids, default=doc_id),
            )
        )
    return groups, pairs


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by successive small edits, so that many pairs lie near the threshold."""
    rng = Random(seed)
    texts = [words((seed, size), size) for size in (2, 4, 6, 30, 50, 80, 120)]
    while len(texts) < 220:
        tokens = list(rng.choice(texts))
        relative_offset = rng.random()
        start = int(relative_offset * len(tokens))
        inserted = words(rng.randrange(6), rng.randint(0, 3))
        tokens[start : start + rng.randint(0, 3)] = inserted
        texts.append(tokens)
    return list(zip(rng.sample(range(900), len(texts)), map(" ".join, texts)))


@pytest.fixture
def verified_pairs(monkeypatch) -> list[tuple]:
    """Record every candidate node pair passed to `_ShingleSets.verify`."""
    recorded_pairs = []
    original_verify = jaccard_join._ShingleSets.verify

    def record_and_verify(shingle_sets, pairs):
        recorded_pairs.extend(pairs.select("node_a", "node_b").collect())
        return original_verify(shingle_sets, pairs)

    monkeypatch.setattr(jaccard_join._ShingleSets, "verify", record_and_verify)
    return recorded_pairs


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (4, numbered_words("w", 1, 104)),
        (3, numbered_words("W", 1, 84)),
        (2, numbered_words("w", 1, 68)),
        (1, numbered_words("w", 1, 55)),
        (6, "Two\twords"),
        (5, "two  words\n"),
        (7, ""),
        (8, ""),
    ]
    assert sorted(near_duplicate_groups(make_corpus(spark, rows)).collect()) == [
        (1, 51, 1, 1),
        (2, 64, 2, 2),
        (3, 80, 2, 3),
        (4, 100, 2, 4),
        (5, 1, 5, 5),
        (6, 1, 5, 5),
        (7, 0, 7, 7),
        (8, 0, 8, 8),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "few_partners"),
    [(5, Fraction(4, 5), 16), (2, Fraction(9, 10), 0)],
)
def test_groups_match_brute_force_and_no_pair_is_verified_twice(
    spark, wide_cluster, monkeypatch, verified_pairs, width, threshold, few_partners
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(prefix_filter, "TILE", 7)
    monkeypatch.setattr(jaccard_join, "FEW_PARTNERS", few_partners)
    rows = (
        make_near_duplicates(width)
        + EDGE_CASE_ROWS
        + [(950, EDGE_CASE_ROWS[6][1] + " and more")]
    )
    docs = with_clashing_columns(make_corpus(spark, rows), "size", "component_id")
    groups = near_duplicate_groups(docs, width, threshold)
    assert_same_rows(groups.collect(), brute_force(rows, width, threshold)[0])
    assert len(verified_pairs) == len(set(verified_pairs))


def test_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "TILE", 7)
    rows = make_near_duplicates(0)
    _, expected = brute_force(rows, 5, Fraction(4, 5))
    assert len(expected) > 100
    assert_same_rows(similar_pairs(make_corpus(spark, rows)).collect(), expected)


def test_large_duplicate_groups_need_one_comparison_per_distinct_text(
    spark, verified_pairs
):
    text = numbered_words("w", 1, 100)
    rows = [(n, f"{text} tail{n}") for n in range(1_000)] + [
        (n, text) for n in range(1_000, 3_000)
    ]
    groups = near_duplicate_groups(make_corpus(spark, rows))
    assert groups.groupBy("component_id").count().collect() == [(0, 3_000)]
    assert len(verified_pairs) == 1_000


def test_deduplication_keeps_one_row_per_group(spark):
    text = numbered_words("w", 1, 100)
    duplicates = [(None, text), (12, text), (11, text + " more"), (11, text + " more")]
    result = drop_near_duplicates(
        with_clashing_columns(make_corpus(spark, duplicates + EDGE_CASE_ROWS))
    ).collect()
    assert_extra_columns_preserved(result)
    assert_same_rows([row[:2] for row in result], [duplicates[2], *set(EDGE_CASE_ROWS)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).count() == 0
    assert similar_pairs(make_corpus(spark, [])).count() == 0
