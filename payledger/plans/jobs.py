"""Run state-changing jobs end to end and read back the committed results."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from payledger.audits.ledger import reconcile
from payledger.errors import InjectedFailure
from payledger.functions.numbers import sum_amounts
from payledger.jobs import backup, ledger_repair, maintenance, monitoring, sync
from payledger.jobs.state import read_cursor, state_status
from payledger.operators import reports
from payledger.operators.joins import combine_summaries, union_by_name
from payledger.operators.leaderboard import wallet_stats, with_wallet_metrics
from payledger.operators.previews import run_summary
from payledger.plans.deployment import (
    CHECK_TIME,
    FIRST_LOGGED_BLOCK,
    PER_WALLET_SETTINGS,
    RUN_TIME,
    Deployment,
)
from payledger.settings import Settings
from payledger.sources.run_log import logged_run
from payledger.sources.schemas import LEADERBOARD, LEDGER, TRANSFER_RESPONSES, TRANSFERS
from payledger.sources.scratch import materialize, new_scratch_folder
from payledger.sources.store import Snapshot

AUDIT_TIME_COLUMNS = ("created_at", "updated_at")

# Recovery drill: each run's chain head offset from the initial cursor, and which run fails.
DRILL_HEADS = (300_000, 300_000, 800_000, 700_000, 1_200_000)
DRILL_STOPPED_RUN = 3

# Default settings for a second deployment over the same input tables.
NEW_DEPLOYMENT_SETTINGS = Settings(
    token="0x58b8f1cdb30af8ea7642190cd602a613f17d720c",
    namespace="grid-beta.hub",
    safety_buffer=43_200,
)


def sync_incremental(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Run one atomic incremental sync from the stored state and return the new leaderboard."""
    deployment = Deployment(spark, data_dir)
    store = deployment.trial_store()
    with logged_run(store) as transaction:
        sync.sync_transfer_log(
            transaction,
            deployment.path(TRANSFERS),
            deployment.registry,
            deployment.read_head(),
            run_at,
        )
    return store.snapshot().read(LEADERBOARD)


def sync_backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Backfill an empty store and rank providers by revenue from verified senders."""
    deployment = Deployment(spark, data_dir)
    store = deployment.empty_store()
    with logged_run(store) as transaction:
        maintenance.set_up(transaction, run_at)
        sync.sync_transfer_log(
            transaction,
            deployment.path(TRANSFERS),
            deployment.registry,
            deployment.read_head(),
            run_at,
        )
    return reports.ranked_by_total(
        store.snapshot().read(LEADERBOARD).drop(*AUDIT_TIME_COLUMNS)
    )


def sync_from_responses(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Run one sync from raw explorer API responses and return the inserted ledger rows."""
    deployment = Deployment(spark, data_dir)
    with logged_run(deployment.trial_store()) as transaction:
        responses_path = deployment.path(TRANSFER_RESPONSES)
        head = deployment.read_head()
        return sync.sync_responses(
            transaction, responses_path, deployment.registry, head, run_at
        ).added


def sync_by_wallet_cursor(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Run one sync with per-wallet cursors and return the leaderboard rows it wrote."""
    deployment = Deployment(spark, data_dir, PER_WALLET_SETTINGS)
    with logged_run(deployment.trial_store()) as transaction:
        return sync.sync_by_wallet(
            transaction, deployment.tracked, deployment.registry, run_at
        ).drop(*AUDIT_TIME_COLUMNS)


def _summarize_run_state(
    run_no: int, result: sync.SyncResult, state: Snapshot
) -> DataFrame:
    table_stats = combine_summaries(
        state.read(LEDGER).agg(
            count("*").alias("ledger_rows"),
            sum_amounts("value_usdc").alias("ledger_total"),
        ),
        state.read(LEADERBOARD).agg(count("*").alias("leaderboard_rows")),
    )
    return table_stats.select(
        lit(run_no).alias("run_no"),
        lit(result.blocks.head).cast("bigint").alias("head_block"),
        lit(result.blocks.up_to_date).alias("up_to_date"),
        lit(result.added_count).cast("bigint").alias("inserted_rows"),
        lit(read_cursor(state).block).cast("bigint").alias("cursor_block"),
        *table_stats.columns,
    )


def sync_scheduled_with_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Test recovery over five runs with a no-op, a chain head regression and a pre-commit failure.

    Returns a summary of the committed state after each run, which the failure must not affect.
    """
    deployment = Deployment(spark, data_dir)
    store = deployment.trial_store()
    initial_cursor = read_cursor(store.snapshot()).block

    def run_sync(head: int, inject_failure: bool = False) -> sync.SyncResult:
        with logged_run(store) as transaction:
            registry = deployment.read_registry()
            result = sync.sync_transfer_log(
                transaction, deployment.path(TRANSFERS), registry, head, run_at
            )
            if inject_failure:
                raise InjectedFailure("stopped before the commit by a recovery drill")
            return result

    summaries = []
    for run_no, head_offset in enumerate(DRILL_HEADS, start=1):
        if run_no == DRILL_STOPPED_RUN:
            with suppress(InjectedFailure):
                run_sync(initial_cursor + head_offset, inject_failure=True)
        result = run_sync(initial_cursor + head_offset)
        summaries.append(_summarize_run_state(run_no, result, store.snapshot()))
    return union_by_name(*summaries)


def replay_failed_ranges(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Backfill payments the cursor skipped due to failed fetches and return the inserted rows."""
    deployment = Deployment(spark, data_dir)
    with logged_run(deployment.trial_store()) as transaction:
        failed_ranges = sync.record_failed_ranges(
            transaction, deployment.transfer_responses
        ).rows
        return sync.replay_ranges(
            transaction, failed_ranges, deployment.tracked, deployment.registry, run_at
        ).rows


def repair_address_case(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Lowercase the stored addresses, recompute metrics and rank the providers with payments."""
    store = Deployment(spark, data_dir).trial_store()
    with store.transaction() as transaction:
        maintenance.repair_address_case(transaction, run_at)
    return reports.active_leaderboard(store.snapshot().read(LEADERBOARD))


def repair_ledger_from_log(
    spark: SparkSession,
    data_dir: str,
    first_block: int = FIRST_LOGGED_BLOCK,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Insert, update and delete ledger rows to match the transfer log.

    Returns the changes per provider.
    """
    deployment = Deployment(spark, data_dir)
    with deployment.trial_store().transaction() as transaction:
        repair_args = (deployment.transfers, deployment.registry, first_block, run_at)
        return ledger_repair.repair_from_log(transaction, *repair_args)


def migrate_and_reset(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Drop legacy state and reset; return the zeroed leaderboard with row counts and the cursor."""
    store = Deployment(spark, data_dir).trial_store()
    with store.transaction() as transaction:
        maintenance.migrate_and_reset(transaction, run_at)
    state = store.snapshot()
    status = state_status(state).select(
        struct("provider_count", "ledger_rows", "cursor_block")
    )
    leaderboard = state.read(LEADERBOARD).withColumn("status", status.scalar())
    return leaderboard.select(*LEADERBOARD.columns, "status.*")


def setup_state(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Set up an empty store, one without a cursor and a complete one, and return their statuses."""
    deployment = Deployment(spark, data_dir)
    tables_by_scenario = {
        "empty": (),
        "no_cursor": (LEDGER, LEADERBOARD),
        "complete": maintenance.STATE_TABLES,
    }
    statuses = []
    for name, tables in tables_by_scenario.items():
        store = deployment.empty_store()
        with store.transaction() as transaction:
            maintenance.load_state(transaction, deployment, tables)
        with store.transaction() as transaction:
            maintenance.set_up(transaction, run_at)
        statuses.append(
            state_status(store.snapshot()).select(lit(name).alias("store_name"), "*")
        )
    return union_by_name(*statuses)


def deploy_and_verify(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_TIME,
    first_block: int = FIRST_LOGGED_BLOCK,
    hours: float = 72,
) -> DataFrame:
    """Set up a new deployment, preview and run its first sync, and verify the committed state."""
    open_deployment = partial(
        Deployment,
        spark,
        data_dir,
        NEW_DEPLOYMENT_SETTINGS,
        new_scratch_folder(spark, "store"),
    )
    with open_deployment().store.transaction() as transaction:
        maintenance.set_up(transaction, run_at)

    deployment = open_deployment()
    state_tables = (deployment.ledger, deployment.leaderboard)
    block_range = deployment.next_blocks
    preview = materialize(
        run_summary(deployment.tracked, *state_tables, deployment.registry, block_range)
    )
    with logged_run(deployment.store) as transaction:
        sync.sync_transfer_log(
            transaction,
            deployment.path(TRANSFERS),
            deployment.registry,
            block_range.head,
            run_at,
        )

    synced_deployment = open_deployment()
    ledger = synced_deployment.ledger
    leaderboard = synced_deployment.leaderboard
    findings = reconcile(
        ledger,
        deployment.transfers,
        deployment.registry,
        first_block,
        synced_deployment.cursor,
    )
    top_wallet = (
        reports.ranked_by_total(leaderboard)
        .filter("place = 1")
        .select("wallet_address")
    )
    return combine_summaries(
        preview.select(
            "to_block", "candidate_rows", "inserted_rows", "seeded_providers"
        ),
        synced_deployment.global_state.selectExpr(
            "last_processed_block AS cursor_block"
        ),
        ledger.agg(
            count("*").alias("ledger_rows"),
            sum_amounts("value_usdc").alias("ledger_total"),
        ),
        findings.agg(count("*").alias("finding_count")),
        reports.stale_providers(leaderboard, run_at, hours).agg(
            count("*").alias("stale_count")
        ),
        with_wallet_metrics(top_wallet, wallet_stats(ledger)).selectExpr(
            "wallet_address AS top_wallet",
            "total_usdc_received AS top_wallet_usdc",
            "unique_sender_count AS top_wallet_senders",
        ),
    )


def health_check(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Write the four health reports and return a single-row summary."""
    deployment = Deployment(spark, data_dir)
    counters = reports.run_health(deployment.run_log)
    report_dir = new_scratch_folder(spark, "health")
    return monitoring.health_check(
        counters, deployment.ledger, deployment.leaderboard, checked_at, report_dir
    )


def ledger_partitioned_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the ledger partitioned by block range, verify the backup and return its manifest."""
    deployment = Deployment(spark, data_dir)
    with deployment.empty_store().transaction() as transaction:
        return backup.back_up_ledger(transaction, deployment.ledger).drop("checksum")
