"""Sessionize each sender's payments, regardless of arrival order.

Payments are pre-aggregated by sender, wallet and time slot, and sessions are built from the slots.
The slot length equals the session gap, so a slot never contains two sessions. A sender's slot count
is bounded by elapsed time, regardless of its payment volume.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    least,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.numbers import TOTAL_TYPE, sum_amounts
from payledger.functions.times import interval, time_slot, timestamp
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.ordering import first_per_group
from payledger.operators.payments import lowercase_addresses
from payledger.sources.schemas import TIMESTAMP_TYPE, Table
from payledger.sources.scratch import write_scratch
from payledger.sources.store import Draft, Snapshot, Store
from payledger.streaming.batches import start_job

SESSION_KEYS = ["from_address", "session_start"]

SLOT_ACTIVITY = Table(
    "sender_slot_activity",
    {
        "from_address": "string",
        "slot": "bigint",
        "to_address": "string",
        "first_at": TIMESTAMP_TYPE,
        "last_at": TIMESTAMP_TYPE,
        "payment_count": "bigint",
        "total_usdc": TOTAL_TYPE,
    },
)

# Sessions only grow. If a late payment moves a start earlier, `absorbed` tombstones the old key.
SESSIONS = Table(
    "sender_sessions",
    {
        "from_address": "string",
        "session_start": TIMESTAMP_TYPE,
        "session_end": TIMESTAMP_TYPE,
        "payment_count": "bigint",
        "total_usdc": TOTAL_TYPE,
        "wallet_count": "bigint",
        "absorbed": "boolean",
    },
    resolve=lambda versions: first_per_group(
        versions, SESSION_KEYS, [desc("absorbed"), desc("payment_count")]
    ),
)


def _aggregate_slot_activity(payments: DataFrame, gap: timedelta) -> DataFrame:
    slot = time_slot("block_time", gap).alias("slot")
    return payments.groupBy("from_address", slot, "to_address").agg(
        F.min("block_time").alias("first_at"),
        F.max("block_time").alias("last_at"),
        count("*").alias("payment_count"),
        sum_amounts("value_usdc").alias("total_usdc"),
    )


def _sessionize(activity: DataFrame, gap: timedelta) -> DataFrame:
    sender_window = Window.partitionBy("from_address").orderBy("slot")
    is_same_session = col("first_at") < lag("last_at").over(sender_window) + interval(
        gap
    )
    slots = (
        activity.groupBy("from_address", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            "from_address",
            "slot",
            F.max("opens_at").over(sender_window).alias("session_start"),
        )
    )
    return (
        lookup_join(activity, slots, ["from_address", "slot"])
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("payment_count").alias("payment_count"),
            sum_amounts("total_usdc").alias("total_usdc"),
            count_distinct("to_address").alias("wallet_count"),
        )
    )


def _update_sessions(gap: timedelta, draft: Draft, payments: DataFrame) -> None:
    """Recompute, for each sender in the batch, the sessions that its new payments may affect."""
    appended = draft.append(
        SLOT_ACTIVITY, _aggregate_slot_activity(payments, gap), since=F.min("first_at")
    )
    if not appended.count:
        return
    updated_senders = appended.rows.groupBy("from_address").agg(
        F.min("first_at").alias("since")
    )
    is_recent = col("session_end") > timestamp(appended.measures["since"] - gap)
    affected_sessions = lookup_join(
        draft.read(SESSIONS, written=is_recent), updated_senders, "from_address"
    ).filter(~col("absorbed") & (col("session_end") + interval(gap) > col("since")))
    recompute_bounds = write_scratch(
        union_by_name(updated_senders, affected_sessions)
        .groupBy("from_address")
        .agg(F.min(least("since", "session_start")).alias("since")),
        since=F.min("since"),
    )
    is_in_range = col("first_at") >= timestamp(recompute_bounds.measures["since"])
    activity = lookup_join(
        draft.read(SLOT_ACTIVITY, written=is_in_range),
        recompute_bounds.rows,
        "from_address",
    )
    changes = union_by_name(
        _sessionize(activity.filter("first_at >= since"), gap).withColumn(
            "absorbed", lit(False)
        ),
        affected_sessions.withColumn("absorbed", lit(True)),
    )
    draft.append(SESSIONS, first_per_group(changes, SESSION_KEYS, ["absorbed"]))


def start_sender_sessions(
    ledger: DataFrame,
    store: Store,
    every: timedelta | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain sessions, including open ones. Inactivity of `gap` or longer starts a new session."""
    payments = lowercase_addresses(ledger).select(
        "from_address", "to_address", "block_time", "value_usdc"
    )
    return start_job(
        payments, store, "sender_sessions", partial(_update_sessions, gap), every
    )


def read_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the current sessions, excluding tombstones."""
    return snapshot.read(SESSIONS).filter(~col("absorbed")).drop("absorbed")
