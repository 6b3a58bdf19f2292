"""Tests for the write and shuffle volumes of the jobs. All data is synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2

from payledger import Settings
from payledger.jobs import landing
from payledger.operators import joins
from payledger.operators.payments import verified_payments
from payledger.sources.schemas import TRANSFERS, Table
from payledger.sources.scratch import materialize, write_table
from payledger.streaming.batches import read_file_stream
from payledger.streaming.daemon import LATE_PAYMENTS, Daemon
from tests.rows import TOKEN, write_input_file, make_df, make_transfer, values
from tests.small_market import registry, run, tracked

PAYMENT_ROWS = [make_transfer(seq, 10 + seq, "ann", "alpha") for seq in range(50)]


@pytest.fixture
def transfers_written(monkeypatch) -> list[int]:
    """Record the row count of every write that contains full transfer or payment records."""
    counts = []

    def write_spy(df, path, **metrics):
        written = write_table(df, path, **metrics)
        if "value_usdc" in df.columns:
            counts.append(written.count)
        return written

    for module in ("scratch", "store"):
        monkeypatch.setattr(f"payledger.sources.{module}.write_table", write_spy)
    return counts


def catch_up(store, input_dir: Path, transfers):
    stream_df = read_file_stream(
        store.spark, TRANSFERS, write_input_file(input_dir, TRANSFERS, transfers)
    )
    return Daemon(
        store, Settings(), lambda: registry(store.spark), lambda: 100
    ).catch_up(stream_df)


def test_stored_hash_compresses_to_slightly_over_32_bytes(spark, store, tmp_path):
    hashes_df = spark.range(10_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256)
    )
    with store.transaction() as txn:
        txn.append(Table("hashes", {"tx_hash": "string"}), hashes_df.toDF("tx_hash"))
    assert (
        32
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / 10_000
        < 45
    )


def test_unregistered_senders_are_filtered_before_first_shuffle(
    spark, wide_cluster, capsys
):
    payments_df = verified_payments(materialize(tracked(spark)), registry(spark))
    payments_df.explain()
    plan = capsys.readouterr().out
    first_stage = plan[: plan.index("FileScan parquet [seq")].rpartition(
        "Exchange hash"
    )[2]
    assert re.search(r"BroadcastHashJoin \[from_address.*LeftSemi", first_stage)
    assert values(payments_df, "seq") == [1, 2, 3, 4, 12, 13]


def test_recorded_payments_behind_cursor_are_not_materialized_with_sender_names(
    store, tmp_path, monkeypatch
):
    def write_spy(df, path, **metrics):
        written = write_table(df, path, **metrics)
        if {"tx_hash", "from_name"} <= set(df.columns):
            enriched_row_counts.append(written.count)
        return written

    enriched_row_counts = []
    run(store, 100, PAYMENT_ROWS[1:])
    monkeypatch.setattr("payledger.sources.scratch.write_table", write_spy)
    assert catch_up(store, tmp_path / "feed", PAYMENT_ROWS * 2) == (0, 1)
    assert values(store.snapshot().read(LATE_PAYMENTS), "seq") == [0]
    assert enriched_row_counts == []


@pytest.mark.parametrize("broadcast_keys", [joins.FILTER_FROM_KEYS, 0])
def test_daemon_writes_payment_once_as_pending_and_once_to_ledger(
    store, tmp_path, transfers_written, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "FILTER_FROM_KEYS", broadcast_keys)
    run(store, 20, PAYMENT_ROWS[:1])
    transfers_written.clear()
    duplicate_transfer = {**PAYMENT_ROWS[0], "seq": 50, "block_number": "80"}
    assert catch_up(
        store, tmp_path / "feed", [*PAYMENT_ROWS[1:], duplicate_transfer]
    ) == (49, 0)
    assert [count for count in transfers_written if count] == [50, 49]


def test_landing_shuffles_only_duplicate_candidates(spark, store, monkeypatch):
    raw_df = materialize(make_df(spark, TRANSFERS, PAYMENT_ROWS + PAYMENT_ROWS[:2] * 2))
    original_distinct = type(raw_df).distinct
    distinct_input_counts = []

    def distinct_spy(df):
        distinct_input_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(type(raw_df), "distinct", distinct_spy)
    with store.transaction() as txn:
        landed = landing.land_transfers(txn, raw_df, TOKEN)
    assert distinct_input_counts == [6]
    assert values(landed.rows, "seq") == list(range(50))


@pytest.mark.parametrize(
    "most_blocks", [1, 1_000], ids=["overfull filter", "roomy filter"]
)
def test_split_duplicate_candidates_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", most_blocks)
    df = spark.range(3_000).selectExpr("id", "nullif(id % 2500, 0) AS key")
    candidate_ids, unique_ids = (
        values(split_df, "id")
        for split_df in joins.split_duplicate_candidates(df, "key")
    )
    assert sorted(candidate_ids + unique_ids) == list(range(3_000))
    assert all(500 <= row_id < 2_500 for row_id in unique_ids)
