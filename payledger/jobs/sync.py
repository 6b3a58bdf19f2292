"""Main sync job: record newly confirmed payments, refresh the leaderboard and advance the cursor."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from payledger.jobs import landing
from payledger.jobs.state import (
    append_missing,
    read_cursor,
    update_wallet_stats,
    write_cursor,
)
from payledger.operators import responses
from payledger.operators.blocks import (
    BlockRange,
    filter_by_wallet_cursors,
    filter_by_wallet_ranges,
    compute_wallet_cursors,
)
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.leaderboard import (
    refresh_leaderboard,
    seed_leaderboard,
    upsert_leaderboard,
    with_wallet_metrics,
)
from payledger.operators.ordering import first_per_group
from payledger.operators.payments import (
    as_ledger_rows,
    first_payment_per_hash,
    verified_payments,
)
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.operators.transfers import (
    is_token,
    rejected_transfers,
    tracked_transfers,
)
from payledger.session import run_concurrently
from payledger.sources.schemas import (
    FAILED_RANGES,
    METRIC_COLUMNS,
    LEADERBOARD,
    LEDGER,
    PENDING_ELEMENTS,
    PROVIDER_COLUMNS,
    REJECTED_ELEMENTS,
    REJECTED_WALLETS,
    TRANSFER_RESPONSES,
    TRANSFERS,
    Table,
)
from payledger.sources.scratch import WriteResult, materialize
from payledger.sources.store import Draft

# Providers upserted into the leaderboard by the latest `sync_by_wallet` run.
LAST_UPSERTS = Table(
    "last_upserts", {**PROVIDER_COLUMNS, **METRIC_COLUMNS, "inserted": "boolean"}
)

# Every processed response, excluding its body.
RESPONSE_OUTCOMES = Table(
    "answer_outcomes",
    {
        name: data_type
        for name, data_type in TRANSFER_RESPONSES.columns.items()
        if name != "body"
    }
    | {"outcome": "string"},
)


@dataclass(frozen=True)
class SyncResult:
    """The block range that a run processed and the ledger rows that it added."""

    blocks: BlockRange
    added: DataFrame
    added_count: int


def record_payments(
    draft: Draft,
    payments: DataFrame,
    run_at: datetime,
    drawn_from: DataFrame | None = None,
) -> tuple[WriteResult, DataFrame]:
    """Append one ledger row per new hash. Return the new rows and every wallet's updated metrics.

    Pass the materialized source transfers as `drawn_from` to avoid a scratch copy of the payments.
    """
    ledger_rows = as_ledger_rows(first_payment_per_hash(payments), run_at)
    added = append_missing(draft, LEDGER, ledger_rows, "tx_hash", drawn_from)
    return added, update_wallet_stats(draft, added)


def next_blocks(draft: Draft, registry: Registry, head: int) -> BlockRange:
    """Return the next block range to process, based on the stored cursor."""
    return BlockRange(read_cursor(draft).block, head, registry.settings.safety_buffer)


def _empty_sync_result(draft: Draft, blocks: BlockRange) -> SyncResult:
    return SyncResult(blocks, LEDGER.read(draft.spark), 0)


def sync_transfers(
    draft: Draft, transfers: DataFrame, registry: Registry, head: int, run_at: datetime
) -> SyncResult:
    """Stage a sync from typed transfers of the tracked token.

    This is a no-op if no block was confirmed since the last run, so new providers are also deferred.
    """
    if (blocks := next_blocks(draft, registry, head)).up_to_date:
        return _empty_sync_result(draft, blocks)
    transfers_in_range = blocks.select(transfers)
    payments = verified_payments(transfers_in_range, registry)

    def update_tables() -> WriteResult:
        added, stats = record_payments(
            draft, payments, run_at, drawn_from=transfers_in_range
        )
        leaderboard = seed_leaderboard(
            draft.read(LEADERBOARD), registry.identities, run_at
        )
        draft.replace(LEADERBOARD, refresh_leaderboard(leaderboard, stats, run_at))
        return added

    added, _ = run_concurrently(
        draft.spark,
        update_tables,
        lambda: draft.replace(REJECTED_WALLETS, registry.overlong_wallets),
    )
    write_cursor(draft, blocks.next_cursor, run_at)
    return SyncResult(blocks, added.rows, added.count)


def sync_transfer_log(
    draft: Draft, folder: str, registry: Registry, head: int, run_at: datetime
) -> SyncResult:
    """Stage a sync from the raw transfer log in `folder`, quarantining malformed rows.

    Only unprocessed files are read, each once. Their rows are appended to the typed table, from
    which this and later runs select their block ranges.
    """
    if (blocks := next_blocks(draft, registry, head)).up_to_date:
        return _empty_sync_result(draft, blocks)
    token = registry.settings.token

    def ingest_new_files() -> WriteResult:
        raw = landing.read_new_files(draft, TRANSFERS, folder, token)
        return landing.land_transfers(draft, raw, token)

    landed, _ = run_concurrently(
        draft.spark, ingest_new_files, lambda: registry.provider_wallets
    )
    result, _ = run_concurrently(
        draft.spark,
        lambda: sync_transfers(
            draft, landing.read_landed_transfers(draft), registry, head, run_at
        ),
        lambda: landing.quarantine_malformed(draft, landed.rows),
    )
    return result


def sync_responses(
    draft: Draft, folder: str, registry: Registry, head: int, run_at: datetime
) -> SyncResult:
    """Stage a sync from the raw block explorer responses in `folder`.

    Only unprocessed files are parsed. Their unconfirmed transfers stay pending.

    A failed request does not block other wallets or the cursor. It is recorded in `FAILED_RANGES`
    so that `replay_ranges` can backfill its payments.
    """
    if (blocks := next_blocks(draft, registry, head)).up_to_date:
        return _empty_sync_result(draft, blocks)
    element_keys = ["response_id", "element_index"]
    token = registry.settings.token

    def parse_new_responses() -> DataFrame:
        raw_responses = landing.read_new_files(draft, TRANSFER_RESPONSES, folder, token)
        return materialize(responses.parse_responses(raw_responses).drop("body"))

    parsed, _ = run_concurrently(
        draft.spark, parse_new_responses, lambda: registry.provider_wallets
    )
    elements = materialize(responses.explode_response_elements(parsed))
    incoming = tracked_transfers(elements, token).filter(
        col("to_address") == col("wallet")
    )
    incoming = PENDING_ELEMENTS.conform(
        incoming.withColumn("seq", struct(*element_keys))
    )
    pending = union_by_name(draft.read(PENDING_ELEMENTS), incoming)
    unconfirmed = pending.filter(col("block_number") > blocks.next_cursor)
    rejected = rejected_transfers(elements).distinct()
    result, *_ = run_concurrently(
        draft.spark,
        lambda: sync_transfers(draft, pending, registry, head, run_at),
        lambda: draft.replace(PENDING_ELEMENTS, unconfirmed),
        lambda: _record_failures(draft, parsed),
        lambda: append_missing(draft, REJECTED_ELEMENTS, rejected, element_keys),
    )
    return result


def _record_failures(draft: Draft, parsed: DataFrame) -> WriteResult:
    """Recompute failed ranges for requests with new responses, using their full response history."""
    outcomes = RESPONSE_OUTCOMES.conform(parsed).distinct()
    new_outcomes = append_missing(
        draft, RESPONSE_OUTCOMES, outcomes, "response_id"
    ).rows
    requests = new_outcomes.select(*responses.REQUEST_KEYS).distinct()
    attempts = lookup_join(
        draft.read(RESPONSE_OUTCOMES), requests, responses.REQUEST_KEYS, "semi"
    )
    unretried_failures = draft.read(FAILED_RANGES).join(
        requests, responses.REQUEST_KEYS, "anti"
    )
    return draft.replace(
        FAILED_RANGES, responses.find_failed_ranges(attempts).union(unretried_failures)
    )


def record_failed_ranges(draft: Draft, raw_responses: DataFrame) -> WriteResult:
    """Update `FAILED_RANGES` for the requests in `raw_responses`."""
    return _record_failures(draft, responses.parse_responses(raw_responses))


def replay_ranges(
    draft: Draft,
    ranges: DataFrame,
    transfers: DataFrame,
    registry: Registry,
    run_at: datetime,
) -> WriteResult:
    """Stage a backfill of payments in the wallet ranges up to the cursor, without advancing it."""
    historical_transfers = transfers.filter(
        col("block_number") <= read_cursor(draft).block
    )
    backfill_transfers = filter_by_wallet_ranges(
        historical_transfers, ranges.filter(is_token(registry.settings.token))
    )
    added, stats = record_payments(
        draft, verified_payments(backfill_transfers, registry), run_at
    )
    draft.replace(
        LEADERBOARD, refresh_leaderboard(draft.read(LEADERBOARD), stats, run_at)
    )
    return added


def sync_by_wallet(
    draft: Draft, transfers: DataFrame, registry: Registry, run_at: datetime
) -> DataFrame:
    """Stage a sync in which each wallet resumes after its own last stored payment.

    There is no shared cursor or confirmation delay, and only providers with payments in this run
    are upserted. Returns their leaderboard rows, with `inserted` set to true for new providers.
    """
    cursors = compute_wallet_cursors(draft.read(LEDGER), registry.wallets())
    payments = materialize(
        verified_payments(filter_by_wallet_cursors(transfers, cursors), registry)
    )
    _, stats = record_payments(draft, payments, run_at)

    paid_wallets = payments.select(col("to_address").alias("wallet_address")).distinct()
    paid_providers = lookup_join(
        registry.provider_wallets, paid_wallets, "wallet_address", "semi"
    )
    providers = with_wallet_metrics(
        first_per_group(paid_providers, ENTRY_KEY, ["wallet_address"]), stats
    )

    leaderboard = draft.read(LEADERBOARD)
    existing_keys = leaderboard.select(ENTRY_KEY, lit(False).alias("inserted"))
    upserts = providers.join(existing_keys, ENTRY_KEY, "left").fillna(True, "inserted")
    upserts = draft.replace(LAST_UPSERTS, upserts).rows
    leaderboard = draft.replace(
        LEADERBOARD, upsert_leaderboard(leaderboard, upserts, run_at)
    ).rows
    return leaderboard.join(upserts.select(ENTRY_KEY, "inserted"), ENTRY_KEY)
