"""Streaming tests covering out-of-order data, duplicates, failures and restarts."""

import os
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from threading import Thread

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payledger import Settings
from payledger.jobs.state import WALLET_STATS, read_cursor
from payledger.plans import streams
from payledger.plans.catalog import expected_sql
from payledger.sources.schemas import (
    HEAD_RESPONSES,
    LEADERBOARD,
    LEDGER,
    REJECTED_TRANSFERS,
    TRANSFERS,
)
from payledger.streaming import batches, confirmations, sessions, wallets
from payledger.streaming.daemon import (
    DELIVERIES,
    LATE_PAYMENTS,
    BLOCK_WATERMARK,
    Daemon,
)
from payledger.streaming.replay import Feed, replay
from tests.comparing import assert_matches_sql
from tests.odd_market import EdgeCaseDataset
from tests.rows import (
    address,
    at,
    write_input_file,
    make_df,
    head,
    make_payment,
    make_transfer,
    values,
    write_tables,
)
from tests.small_market import (
    EXPECTED_METRICS_AT_HEAD_101,
    TRANSFER_ROWS,
    registry,
    collect_provider_metrics,
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that appends rows to an input table and streams all of its files."""
    return lambda table, rows: batches.read_file_stream(
        spark, table, write_input_file(tmp_path, table, rows)
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_response_ingest",
        "stream_api_failure_rate",
        "stream_verified_payments",
        "stream_revenue_windows",
        "stream_confirmations",
        "stream_wallet_stats",
        "stream_sender_sessions",
    ],
)
def test_results_are_independent_of_arrival_order(spark, tmp_path, monkeypatch, name):
    def make_unordered_feed(inputs, table):
        return Feed(table, inputs.read(table), F.hash("_metadata.row_index"))

    monkeypatch.setattr(streams, "_as_it_arrived", make_unordered_feed)
    data_dir = write_tables(tmp_path, EdgeCaseDataset(3).tables())
    assert_matches_sql(
        getattr(streams, name)(spark, data_dir), expected_sql(name), data_dir
    )


def test_replay_produces_ordered_batches_with_skewed_blocks(spark, store):
    blocks = [1, 2, *[3] * 50, 4, 5, 6]
    ledger = make_df(
        spark,
        LEDGER,
        [make_payment(n, at(hours=b), "a", "b") for n, b in enumerate(blocks)],
    )
    blocks_per_batch = []

    def start_query(stream):
        def record_batch(batch_df, batch_id):
            blocks_per_batch.append(values(batch_df, "block_number"))

        return batches.start_foreach_batch(stream, store, "note", record_batch, None)

    original_conf = spark.conf.getAll
    replay(start_query, Feed(LEDGER, ledger, col("block_number")))
    assert len(blocks_per_batch) == 3
    assert sum(blocks_per_batch, []) == blocks
    assert spark.conf.getAll == original_conf


def test_retried_batch_is_written_exactly_once(store, inbox):
    first, second = (make_payment(n, at(hours=n), "ann", "alpha") for n in (1, 2))
    commit = batches.make_idempotent_writer(
        store, "copy", lambda txn, df: txn.append(LEDGER, df)
    )

    def commit_then_fail(batch_df, batch_id):
        commit(batch_df, batch_id)
        raise OSError("lost power")

    def consume(rows, on_batch):
        stream = batches.deduplicate_stream(inbox(LEDGER, rows), "tx_hash")
        batches.start_foreach_batch(
            stream, store, "copy", on_batch, None
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="lost power"):
        consume([first, first], commit_then_fail)
    consume([first, second], commit)
    assert values(store.snapshot().read(LEDGER), "block_number") == [1, 2]


def test_file_stream_reads_file_modified_30_days_ago(spark, store, tmp_path):
    for index, age in enumerate([timedelta(0), timedelta(days=30)]):
        input_dir = write_input_file(
            tmp_path / f"inbox/{index}", LEDGER, [make_payment(index, at(), "ann", "a")]
        )
        mtime = time.time() - age.total_seconds()
        os.utime(*Path(input_dir).iterdir(), (mtime, mtime))
        ledger = batches.read_file_stream(spark, LEDGER, str(tmp_path / "inbox"))
        wallets.start_wallet_stats(ledger, store).awaitTermination()
    assert values(store.snapshot().read(WALLET_STATS), "transaction_count") == [2]


def test_alert_opens_after_inactivity_and_closes_on_next_payment(store, inbox):
    def ingest_and_get_alerts(wallet, **offset):
        ledger = inbox(LEDGER, [make_payment(offset, at(**offset), "ann", wallet)])
        wallets.start_silence_alerts(ledger, store).awaitTermination()
        alerts = store.snapshot().read(wallets.SILENCE_ALERTS)
        return values(alerts, "wallet_address", "alert_at", "resumed_at")

    assert ingest_and_get_alerts("alpha", hours=0) == []
    assert ingest_and_get_alerts("beta", hours=24) == []
    assert ingest_and_get_alerts("beta", hours=24, microseconds=1) == [
        (address("alpha"), at(days=1), None)
    ]
    assert ingest_and_get_alerts("alpha", hours=30) == [
        (address("alpha"), at(days=1), at(hours=30))
    ]


def test_late_payment_merges_two_sessions(store, inbox):
    def ingest_and_get_sessions(*minutes):
        ledger = inbox(
            LEDGER, [make_payment(m, at(minutes=m), "ann", f"{m % 2}") for m in minutes]
        )
        sessions.start_sender_sessions(ledger, store).awaitTermination()
        sessions_df = sessions.read_sessions(store.snapshot())
        return values(sessions_df, "session_end", "payment_count", "wallet_count")

    assert ingest_and_get_sessions(0, 30) == [
        (at(minutes=0), 1, 1),
        (at(minutes=30), 1, 1),
    ]
    assert ingest_and_get_sessions(1) == [(at(minutes=30), 3, 2)]


def test_transfer_stays_pending_across_restarts_until_confirmed(store, inbox):
    def ingest_and_get_state(transfers, heads):
        input_streams = inbox(TRANSFERS, transfers), inbox(HEAD_RESPONSES, heads)
        confirmations.start_confirmations(
            *input_streams, Settings(), store
        ).awaitTermination()
        snapshot = store.snapshot()
        pending = values(snapshot.read(confirmations.HELD_TRANSFERS), "seq")
        return pending, values(
            snapshot.read(confirmations.RELEASED_TRANSFERS), "seq", "poll_id"
        )

    early_head = head(1, 99, at(hours=4))
    low_head = head(2, 14, at(hours=6))
    assert ingest_and_get_state(
        [make_transfer(7, 5, "ann", "alpha")], [early_head, low_head]
    ) == ([7], [])
    assert ingest_and_get_state(
        [], [head(3, 15, at(days=400)), head(4, 1, at(days=401))]
    ) == ([], [(7, 3)])


def test_far_future_block_does_not_advance_cursor_and_late_payments_are_stored(
    spark, store, inbox
):
    daemon = Daemon(store, Settings(), partial(registry, spark), lambda: 100_000)

    def ingest_and_get_cursor(*rows) -> int:
        daemon.start(inbox(TRANSFERS, rows)).awaitTermination()
        return read_cursor(store.snapshot()).block

    first = make_transfer(1, 500, "ann", "alpha")
    assert (
        ingest_and_get_cursor(
            first, make_transfer(2, 1, "ann", "alpha", block_number="999999999")
        )
        == 489
    )
    assert (
        ingest_and_get_cursor(
            make_transfer(3, 700, "ann", "alpha"), make_transfer(4, 800, "bob", "alpha")
        )
        == 789
    )
    late_transfers = [
        first,
        make_transfer(5, 600, "bob", "alpha"),
        make_transfer(6, 9, "bob", "ann"),
    ]
    assert ingest_and_get_cursor(*late_transfers) == 789
    assert values(store.snapshot().read(LEDGER), "block_number") == [500, 700]
    assert values(store.snapshot().read(LATE_PAYMENTS), "seq") == [5]


def test_watermark_advances_cursor_and_out_of_order_rows_do_not(spark, store, inbox):
    daemon = Daemon(
        store, Settings(), partial(registry, spark), lambda: 101, marked=True
    )

    def ingest_and_get_cursor(*rows) -> int:
        daemon.start(inbox(DELIVERIES, rows)).awaitTermination()
        return read_cursor(store.snapshot()).block

    assert ingest_and_get_cursor(*TRANSFER_ROWS[4:]) == 0
    assert ingest_and_get_cursor(*TRANSFER_ROWS[:4], {BLOCK_WATERMARK: 50}) == 40
    assert ingest_and_get_cursor({BLOCK_WATERMARK: 500}) == 91
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )
    assert values(store.snapshot().read(REJECTED_TRANSFERS), "seq") == [11]


def test_daemon_keeps_polling_when_no_files_arrive(spark, store, inbox):
    polls = []

    def read_head():
        polls.append(0)
        if len(polls) == 3:
            for query in spark.streams.active:
                query.stop()
        return 0

    daemon = Daemon(store, Settings(), partial(registry, spark), read_head)
    serve_args = (inbox(TRANSFERS, TRANSFER_ROWS), timedelta(seconds=0.5))
    serve_thread = Thread(target=daemon.serve, args=serve_args, daemon=True)
    serve_thread.start()
    serve_thread.join(timeout=120)
    assert len(polls) == 3
    assert not serve_thread.is_alive()
