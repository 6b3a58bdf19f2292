"""The streaming jobs, each replayed over the input tables with a restart after every batch."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from payledger.functions.numbers import sum_amounts
from payledger.functions.parsing import whole_number
from payledger.functions.times import time_slot, timestamp
from payledger.jobs.state import WALLET_STATS, read_cursor
from payledger.operators.joins import combine_summaries, union_by_name
from payledger.operators.payments import verified_payments
from payledger.plans.deployment import RUN_TIME, Deployment
from payledger.sources.schemas import (
    HEAD_RESPONSES,
    LEADERBOARD,
    LEDGER,
    TRANSFER_RESPONSES,
    TRANSFERS,
    Table,
)
from payledger.sources.scratch import scratch_scope
from payledger.sources.store import Snapshot
from payledger.streaming import confirmations, payments, responses, sessions, wallets
from payledger.streaming.daemon import PENDING_TRANSFERS, Daemon, RunCounts
from payledger.streaming.replay import Deliveries, Feed, replay

ARRIVAL_TIME_COLUMNS = {
    TRANSFERS: "landed_at",
    TRANSFER_RESPONSES: "fetched_at",
    HEAD_RESPONSES: "fetched_at",
    LEDGER: "block_time",
}

# Watermarked replay schedule: three weekly deliveries, the remaining rows, then a watermark only.
DELIVERY_TIMES = (datetime(2025, 4, 8), datetime(2025, 4, 15), datetime(2025, 4, 22))
BLOCKS_PER_WATERMARK = 300_000


def _as_it_arrived(data: Deployment, table: Table) -> Feed:
    return Feed(
        table,
        data.read(table),
        time_slot(ARRIVAL_TIME_COLUMNS[table], timedelta(seconds=1)),
    )


def sync_daemon(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Update the state from a stream of transfers and return the final leaderboard."""
    data = Deployment(spark, data_dir)
    store = data.trial_store()
    daemon = Daemon(
        store, data.settings, data.read_registry, data.read_head, lambda: run_at
    )
    replay(
        daemon.start, Feed(TRANSFERS, data.transfers, whole_number(col("block_number")))
    )
    daemon.run(unmarked_through=data.read_head())
    return store.snapshot().read(LEADERBOARD).drop("created_at", "updated_at")


def _summarize_delivery_state(
    data: Deployment, number: int, counts: RunCounts, snapshot: Snapshot
) -> DataFrame:
    pending_df = verified_payments(snapshot.read(PENDING_TRANSFERS), data.registry)
    metrics_df = combine_summaries(
        pending_df.agg(count("*").alias("pending_rows")),
        snapshot.read(LEADERBOARD).agg(
            sum_amounts("total_usdc_received").alias("board_total")
        ),
    )
    return metrics_df.select(
        lit(number).alias("delivery_no"),
        lit(read_cursor(snapshot).block).cast("bigint").alias("cursor_block"),
        lit(counts.added).cast("bigint").alias("inserted_rows"),
        lit(counts.late).cast("bigint").alias("late_rows"),
        *metrics_df.columns,
    )


def catch_up_from_deliveries(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Replay the log in arrival order up to each delivery's watermark, retaining late payments.

    Restarts the daemon for each delivery and returns a summary of the committed state after each.
    """
    data = Deployment(spark, data_dir)
    store = data.trial_store()
    initial_cursor = data.cursor
    delivery_index = sum(
        (col("landed_at") >= timestamp(t)).cast("int") for t in DELIVERY_TIMES
    )
    feed = Feed(
        TRANSFERS, data.transfers, delivery_index, ends=range(len(DELIVERY_TIMES) + 1)
    )
    sources = (data.read_registry, data.read_head, lambda: run_at)
    runs = []
    with scratch_scope(spark):
        deliveries = Deliveries([feed], len(feed.ends) + 1)
        for number in deliveries:
            daemon = Daemon(store, data.settings, *sources)
            counts = daemon.catch_up(
                *deliveries.streams, initial_cursor + number * BLOCKS_PER_WATERMARK
            )
            runs.append((number, counts, store.snapshot()))
    return union_by_name(*(_summarize_delivery_state(data, *run) for run in runs))


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of raw explorer responses into a typed, deduplicated table of transfers."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    start_query = partial(
        responses.start_response_ingest, settings=data.settings, store=store
    )
    replay(start_query, _as_it_arrived(data, TRANSFER_RESPONSES))
    return store.snapshot().read(responses.FETCHED_TRANSFERS)


def stream_api_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the explorer API's failure rate over a one-hour sliding window and flag high rates."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    start_query = partial(responses.start_failure_rate, store=store)
    replay(start_query, _as_it_arrived(data, TRANSFER_RESPONSES))
    return store.snapshot().read(responses.FAILURE_WINDOWS)


def stream_verified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish verified payments as their transfers land, without waiting for confirmation."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    start_query = partial(
        payments.start_verified_payments, read_registry=data.read_registry, store=store
    )
    replay(start_query, _as_it_arrived(data, TRANSFERS))
    return store.snapshot().read(payments.LIVE_PAYMENTS)


def stream_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live revenue per wallet in ten-minute windows, counting late arrivals separately."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    start_query = partial(
        payments.start_revenue_windows, read_registry=data.read_registry, store=store
    )
    replay(start_query, _as_it_arrived(data, TRANSFERS))
    return store.snapshot().read(payments.REVENUE_WINDOWS)


def stream_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each landed transfer until a stream of chain heads confirms it, then release it."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    start_query = partial(
        confirmations.start_confirmations, settings=data.settings, store=store
    )
    replay(
        start_query,
        _as_it_arrived(data, TRANSFERS),
        _as_it_arrived(data, HEAD_RESPONSES),
    )
    return store.snapshot().read(confirmations.RELEASED_TRANSFERS).drop("landed_at")


def stream_wallet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five leaderboard metrics for each wallet as ledger rows arrive."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    replay(
        partial(wallets.start_wallet_stats, store=store), _as_it_arrived(data, LEDGER)
    )
    return store.snapshot().read(WALLET_STATS)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a wallet's last payment is over a day old, and close the alert on its next one."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    replay(
        partial(wallets.start_silence_alerts, store=store), _as_it_arrived(data, LEDGER)
    )
    return store.snapshot().read(wallets.SILENCE_ALERTS)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's payments into usage sessions as they arrive."""
    data = Deployment(spark, data_dir)
    store = data.empty_store()
    replay(
        partial(sessions.start_sender_sessions, store=store),
        _as_it_arrived(data, LEDGER),
    )
    return sessions.read_sessions(store.snapshot())
