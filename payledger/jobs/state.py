"""Persisted tracker state and the update helpers shared by all jobs.

In addition to the ledger and leaderboard, the state holds each wallet's metrics and distinct
senders. Each run updates the metrics incrementally with its payments and new senders, which keeps
them exact without re-aggregating the ledger.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from payledger.functions.numbers import or_zero
from payledger.functions.times import as_utc, timestamp
from payledger.operators.joins import (
    Keys,
    anti_join_history,
    combine_summaries,
    union_by_name,
)
from payledger.operators.leaderboard import (
    WALLET_SENDER_KEYS,
    metric_aggregates,
    to_payment_metrics,
)
from payledger.sources.schemas import METRIC_COLUMNS, LEADERBOARD, LEDGER, Table
from payledger.sources.scratch import WriteResult
from payledger.sources.store import Draft, Snapshot

_SENDER_COUNT_COLUMN = "unique_sender_count"


def _merge_wallet_stats(increments: DataFrame) -> DataFrame:
    by_wallet = increments.groupBy("wallet_address")
    return by_wallet.agg(
        *metric_aggregates(),
        or_zero(F.sum(_SENDER_COUNT_COLUMN)).alias(_SENDER_COUNT_COLUMN)
    )


WALLET_STATS = Table(
    "wallet_stats",
    {"wallet_address": "string", **METRIC_COLUMNS},
    resolve=_merge_wallet_stats,
)
WALLET_SENDERS = Table("wallet_senders", dict.fromkeys(WALLET_SENDER_KEYS, "string"))


class Cursor(NamedTuple):
    """High-water mark: all blocks up to and including `block` have been processed."""

    block: int
    updated_at: datetime | None


def has_cursor(state: Snapshot) -> bool:
    """Return whether a cursor has been stored."""
    return "cursor" in state.properties


def read_cursor(state: Snapshot) -> Cursor:
    """Return the stored cursor, defaulting to block 0."""
    stored = state.properties.get("cursor", {"block": 0, "updated_at": None})
    updated_at = stored["updated_at"] and datetime.fromisoformat(stored["updated_at"])
    return Cursor(stored["block"], updated_at)


def write_cursor(draft: Draft, block: int, updated_at: datetime | None) -> None:
    """Stage the cursor. It is stored in the commit file, so it commits atomically with the tables."""
    updated_at_iso = updated_at and as_utc(updated_at).isoformat()
    draft.properties["cursor"] = {"block": block, "updated_at": updated_at_iso}


def cursor_table(state: Snapshot) -> DataFrame:
    """Return the cursor as a single-row DataFrame."""
    cursor = read_cursor(state)
    return state.spark.range(1, numPartitions=1).select(
        lit(cursor.block).cast("bigint").alias("last_processed_block"),
        timestamp(cursor.updated_at).alias("updated_at"),
    )


def append_missing(
    draft: Draft,
    table: Table,
    df: DataFrame,
    key: Keys,
    drawn_from: DataFrame | None = None,
) -> WriteResult:
    """Append rows whose key is not yet in the table. `df` must be unique by `key`.

    Pass the materialized source of the keys as `drawn_from` to avoid writing the rows twice.
    """
    if draft.folders.get(table.name):
        df = anti_join_history(table.conform(df), draft.read(table), key, drawn_from)
    return draft.append(table, df)


def count_in(draft: Draft, ledger_rows: DataFrame) -> None:
    """Add payments to their wallets' metrics, writing rows only for the affected wallets."""
    payments = to_payment_metrics(ledger_rows)
    pairs = payments.select(*WALLET_SENDER_KEYS)
    new_pairs = append_missing(
        draft, WALLET_SENDERS, pairs.distinct(), WALLET_SENDER_KEYS, drawn_from=pairs
    )
    new_senders = new_pairs.rows.withColumn(_SENDER_COUNT_COLUMN, lit(1))
    draft.append(
        WALLET_STATS, _merge_wallet_stats(union_by_name(payments, new_senders))
    )


def update_wallet_stats(draft: Draft, added: WriteResult) -> DataFrame:
    """Apply newly appended ledger rows and return the metrics of every wallet with payments.

    If no wallet stats exist yet, they are computed from the full ledger.
    """
    if not draft.has(WALLET_STATS):
        count_in(draft, draft.read(LEDGER))
    elif added.count:
        count_in(draft, added.rows)
    return draft.read(WALLET_STATS)


def reset_wallet_stats(draft: Draft) -> None:
    """Drop the wallet stats after a ledger rewrite so the next run fully recomputes them."""
    draft.drop(WALLET_STATS.name)
    draft.drop(WALLET_SENDERS.name)


def state_status(state: Snapshot) -> DataFrame:
    """Return a single row with the leaderboard and ledger row counts and the cursor."""
    cursor = read_cursor(state)
    row_counts = combine_summaries(
        state.read(LEADERBOARD).agg(count("*").alias("provider_count")),
        state.read(LEDGER).agg(count("*").alias("ledger_rows")),
    )
    return row_counts.withColumns(
        {
            "cursor_block": lit(cursor.block).cast("bigint"),
            "cursor_updated_at": timestamp(cursor.updated_at),
        }
    )
