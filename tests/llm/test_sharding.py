"""Tests for sharding: balanced sizes, a small edge cut and contiguous slot numbers."""

import zlib
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import Row

from payledger.llm.queries import balanced_shards
from payledger.llm.sharding import (
    _admission_thresholds,
    assign_shards,
    equal_text_links,
    text_size,
    write_shards,
)
from payledger.llm.tables import read_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    make_prose,
    with_clashing_columns,
)


def get_shard_sizes(rows: list) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots, loads = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size or 0
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )
    return [loads[shard] for shard in range(len(loads))]


def shard_by_exact_duplicates(docs, **options):
    return assign_shards(
        docs.withColumn("size", text_size()), equal_text_links(docs), **options
    )


def test_full_shards_allow_swaps_within_capacity():
    def make_move(shard, target, priority, size):
        return Row(shard=shard, target=target, priority=priority, size=size)

    moves = [
        make_move(0, 1, 9, 30),
        make_move(0, 1, 2, 30),
        make_move(1, 0, 5, 28),
        make_move(1, 2, 7, 20),
    ]
    assert _admission_thresholds(moves, [100, 100, 100], capacity=105) == [5, 9, None]


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = balanced_shards(spark, data_dir).collect()
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in encoded.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    loads = get_shard_sizes(rows)
    assert len(loads) == 8 and max(loads) < 1.02 * min(loads)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_detects_communities_when_every_document_is_linked(spark):
    rng = Random(3)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(800) for _ in range(5)
    ]
    edges += [(rng.randrange(800), rng.randrange(800)) for _ in range(100)]
    sizes = [(n, rng.randint(5, 15)) for n in range(800)]
    docs = spark.createDataFrame(sizes, "doc_id int, size int")
    graph = spark.createDataFrame(edges, ["a", "b"])
    rows = assign_shards(docs, graph, shards=4, slack=0.05, max_sweeps=7).collect()
    loads = get_shard_sizes(rows)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(loads) <= 1.05 * sum(loads) / 4
    # A random assignment would cut about 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


def test_oversized_group_fills_one_shard_and_overflows(spark, wide_cluster):
    rows = [(n, make_prose(n if n % 3 else "hot")) for n in range(1_500)]
    assigned = shard_by_exact_duplicates(make_corpus(spark, rows)).collect()
    loads = get_shard_sizes(assigned)
    assert max(loads) < 1.03 * min(loads)
    assert (
        max(Counter(row.shard for row in assigned if not row.doc_id % 3).values()) > 170
    )


def test_assigns_slot_to_every_edge_case_row(spark, wide_cluster, tmp_path):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS), "shard", "place")
    sized_df = docs.selectExpr("*", "octet_length(text) - 1 AS size")
    edges = [(908, 909), (909, 908), (908, 908), (None, 901), (902, 12_345)]
    assigned = assign_shards(
        sized_df, spark.createDataFrame(edges, "a bigint, b bigint"), shards=2
    )
    rows = assigned.collect()
    assert len(get_shard_sizes(rows)) == 2
    assert_extra_columns_preserved(rows)
    assert_same_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert len({row.shard for row in rows if row.doc_id in (908, 909)}) == 1

    columns = ["doc_id", "text", "slot", "shard"]
    path = str(tmp_path / "shards")
    write_shards(assigned.select(columns), path)
    assert_same_rows(
        spark.read.parquet(path).collect(), assigned.select(columns).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_by_exact_duplicates(make_corpus(spark, [])).count() == 0
