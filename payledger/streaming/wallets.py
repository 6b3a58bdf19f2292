"""Streaming jobs over the ledger that maintain per-wallet statistics and inactivity alerts."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnull,
    lead,
    lower,
)
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.times import interval, time_slot, timestamp
from payledger.jobs.state import count_in
from payledger.operators.joins import union_by_name
from payledger.operators.ordering import first_per_group
from payledger.session import run_concurrently
from payledger.sources.schemas import TIMESTAMP_TYPE, Table
from payledger.sources.scratch import write_scratch
from payledger.sources.store import Draft, Store
from payledger.streaming.batches import start_job

LAST_PAYMENTS = Table(
    "last_payments", {"wallet_address": "string", "last_payment_at": TIMESTAMP_TYPE}
)

SILENCE_ALERTS = Table(
    "silence_alerts",
    {**LAST_PAYMENTS.columns, "alert_at": TIMESTAMP_TYPE, "resumed_at": TIMESTAMP_TYPE},
    resolve=lambda versions: first_per_group(
        versions, LAST_PAYMENTS.columns, [desc("resumed_at")]
    ),
)

STREAM_TIME_PROPERTY = "silence_alerts_time"


def start_wallet_stats(
    ledger: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert statistics for the wallets paid in each batch into `WALLET_STATS`, as a sync run does."""
    payments = ledger.select("from_address", "to_address", "value_usdc", "block_time")
    return start_job(payments, store, "wallet_stats", count_in, every)


def _update_silence_alerts(limit: timedelta, draft: Draft, payments: DataFrame) -> None:
    # Gaps within a slot cannot exceed `limit`, so only its first and last payments matter.
    slot = time_slot("block_time", limit).alias("slot")
    slot_activity = write_scratch(
        payments.groupBy(lower("to_address").alias("wallet_address"), slot).agg(
            F.min("block_time").alias("first_at"),
            F.max("block_time").alias("last_payment_at"),
        ),
        latest=F.max("last_payment_at"),
    )
    if not slot_activity.count:
        return
    prev_stream_time = datetime.fromisoformat(
        draft.properties.get(STREAM_TIME_PROPERTY, datetime.min.isoformat())
    )
    stream_time = max(prev_stream_time, slot_activity.measures["latest"])

    activity = union_by_name(draft.read(LAST_PAYMENTS), slot_activity.rows)
    wallet_window = Window.partitionBy("wallet_address").orderBy(
        asc_nulls_first("slot")
    )
    last_payment_at = F.max("last_payment_at").over(wallet_window)
    gaps = activity.select(
        "wallet_address",
        isnull("slot").alias("is_old"),
        last_payment_at.alias("last_payment_at"),
        (last_payment_at + interval(limit)).alias("alert_at"),
        lead("first_at").over(wallet_window).alias("resumed_at"),
    )
    is_alert = col("alert_at") < coalesce("resumed_at", timestamp(stream_time))
    is_already_open = (
        col("is_old")
        & isnull("resumed_at")
        & (col("alert_at") < timestamp(prev_stream_time))
    )
    last_payments = activity.groupBy("wallet_address").agg(
        F.max("last_payment_at").alias("last_payment_at")
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(SILENCE_ALERTS, gaps.filter(is_alert & ~is_already_open)),
        lambda: draft.replace(LAST_PAYMENTS, last_payments),
    )
    draft.properties[STREAM_TIME_PROPERTY] = stream_time.isoformat()


def start_silence_alerts(
    ledger: DataFrame,
    store: Store,
    every: timedelta | None = None,
    limit: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Open an alert in `SILENCE_ALERTS` when a previously paid wallet goes unpaid for over `limit`.

    Stream time is the maximum block time seen, so payments to other wallets trigger a wallet's
    alert, and its own next payment closes it. Rows are expected in block time order: a row older
    than its wallet's last known payment does not retract an alert.
    """
    payments = ledger.select("to_address", "block_time")
    return start_job(
        payments, store, "silence_alerts", partial(_update_silence_alerts, limit), every
    )
