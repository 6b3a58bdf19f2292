"""Tests for sequence packing: hand-computed cases and checks that each token is packed once."""

from collections import Counter, defaultdict
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from payledger.llm.packing import pack_lengths, pack_sequences, training_costs
from payledger.llm.queries import packed_sequences
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

COSTS = {4: 5, 8: 8, 16: 20}


def make_lengths_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")


def assert_well_packed(chunks: list, costs: dict) -> float:
    """Assert contiguous chunks and the smallest sufficient capacity. Return the fill ratio."""
    sequences = defaultdict(list)
    for chunk in chunks:
        if chunk.n_tokens:
            sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        end = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk.offset):
            assert chunk.offset == end
            end += chunk.n_tokens
        assert {chunk.capacity for chunk in sequence} == {
            min(n for n in costs if n >= end)
        }
    total_capacity = sum(sequence[0].capacity for sequence in sequences.values())
    return sum(chunk.n_tokens for chunk in chunks) / total_capacity


def test_assigns_chunk_to_best_fit_sequence():
    assert pack_lengths([7, 4, 4, 2], {10: 1}) == ([0, 1, 1, 1], [0, 0, 4, 8], [10, 10])


def test_uses_lowest_cost_per_token_and_shrinks_last_sequence():
    assert pack_lengths([4, 4, 4, 4, 3], COSTS) == (
        [0, 0, 1, 1, 2],
        [0, 4, 0, 4, 0],
        [8, 8, 4],
    )


def test_prefers_costlier_large_sequences_when_they_reduce_padding():
    assert pack_lengths([5] * 7, COSTS)[2] == [16, 16, 8]


@given(st.lists(st.integers(1, 16), max_size=40))
def test_mixed_capacities_never_cost_more_than_largest_only(lengths):
    lengths.sort(reverse=True)
    mixed, largest_only = (
        pack_lengths(lengths, costs)[2] for costs in (COSTS, {16: COSTS[16]})
    )
    assert sum(map(COSTS.get, mixed)) <= sum(map(COSTS.get, largest_only))


def test_edge_case_rows_are_fully_packed_regardless_of_order(spark, wide_cluster):
    rng = Random(2)
    rows = [(n, rng.randint(1, 20)) for n in range(300)]
    rows += [(None, 5), (None, 5), (1_000, 3_203), (1_001, 32), *[(1_002, 3)] * 90]
    empty = [(2_000, 0), (2_001, None), (None, -1)]
    docs = with_clashing_columns(
        make_lengths_df(spark, rows + empty), "piece", "total", "group"
    )
    chunks = pack_sequences(docs, COSTS, group_pieces=70).collect()
    assert assert_well_packed(chunks, COSTS) > 0.9

    expected = [
        (doc_id, start // 16, start, min(16, total - start))
        for doc_id, total in rows
        for start in range(0, total, 16)
    ]
    assert Counter(chunk[:4] for chunk in chunks if chunk.n_tokens) == Counter(expected)
    unassigned = [chunk for chunk in chunks if not chunk.n_tokens]
    assert_same_rows(
        unassigned, [(doc_id, 0, 0, 0, None, None, None) for doc_id, _ in empty]
    )
    assert_same_rows(pack_sequences(docs.repartition(5), COSTS, 70).collect(), chunks)


def test_sample_corpus_has_low_padding(spark, data_root):
    chunks = packed_sequences(spark, str(data_root / "sf0.01")).collect()
    assert assert_well_packed(chunks, training_costs()) > 0.99


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(make_lengths_df(spark, [])).count() == 0
