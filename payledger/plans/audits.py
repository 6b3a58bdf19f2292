"""Audit queries for the ledger, leaderboard, registry, API fetches and sync runs."""

from pyspark.sql import DataFrame, SparkSession

from payledger.audits import fetches, leaderboard, ledger, payments, registry, runs
from payledger.operators.blocks import filter_valid_heads
from payledger.operators.responses import classify_responses
from payledger.plans.deployment import FIRST_LOGGED_BLOCK, Deployment


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, first_block: int = FIRST_LOGGED_BLOCK
) -> DataFrame:
    """Reconcile the ledger against the transfer log up to the cursor.

    Returns missing, reverted and mismatched rows.
    """
    deployment = Deployment(spark, data_dir)
    return ledger.reconcile(
        deployment.ledger,
        deployment.transfers,
        deployment.registry,
        first_block,
        deployment.cursor,
    )


def missing_payment_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why the next run will or will not insert each transfer into the ledger."""
    deployment = Deployment(spark, data_dir)
    return ledger.diagnose_transfers(
        deployment.transfers,
        deployment.ledger,
        deployment.registry,
        deployment.next_blocks,
    )


def multi_transfer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost per wallet by deduplicating transfers on transaction hash."""
    return ledger.multi_transfer_loss(Deployment(spark, data_dir).payments)


def ledger_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ingestion lag between block time and ledger insertion."""
    deployment = Deployment(spark, data_dir)
    return ledger.ingest_lag(deployment.ledger, deployment.settings.safety_buffer)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ledger amounts that are non-positive or far above their wallet's median."""
    return payments.amount_outliers(Deployment(spark, data_dir).ledger)


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely duplicate charges: the same amount, sender and recipient within seconds."""
    return payments.repeated_charges(Deployment(spark, data_dir).ledger)


def refunded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing refunds to the original payments, which still count as revenue."""
    deployment = Deployment(spark, data_dir)
    return payments.refunded_payments(deployment.tracked, deployment.ledger)


def leaderboard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaderboard rows whose stored metrics do not match the ledger."""
    deployment = Deployment(spark, data_dir)
    return leaderboard.figure_drift(deployment.leaderboard, deployment.ledger)


def provider_identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers added, removed or changed in the registry since the leaderboard was seeded."""
    deployment = Deployment(spark, data_dir)
    return leaderboard.identity_drift(deployment.leaderboard, deployment.registry)


def shared_wallet_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much revenue the leaderboard overcounts when providers share a wallet."""
    deployment = Deployment(spark, data_dir)
    return leaderboard.shared_wallet_overcount(
        deployment.leaderboard, deployment.ledger
    )


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate providers for missing, conflicting or malformed wallet and ID notes."""
    return registry.note_problems(Deployment(spark, data_dir).registry)


def unverified_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unverified senders that pay providers, and whether each appears in the registry."""
    deployment = Deployment(spark, data_dir)
    return registry.unverified_payers(deployment.tracked, deployment.registry)


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the block ranges per wallet that no successful fetch has covered."""
    deployment = Deployment(spark, data_dir)
    return fetches.coverage_gaps(
        classify_responses(deployment.transfer_responses), deployment.settings.token
    )


def api_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate explorer API calls, retries, wallets and volume by day and outcome."""
    return fetches.daily_usage(
        classify_responses(Deployment(spark, data_dir).transfer_responses)
    )


def late_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that arrived after block confirmation, and the safety buffer they needed."""
    deployment = Deployment(spark, data_dir)
    heads = filter_valid_heads(deployment.head_responses)
    return fetches.late_transfers(
        deployment.tracked, heads, deployment.settings.safety_buffer
    )


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive unsuccessful runs into outages."""
    return runs.outages(Deployment(spark, data_dir).run_log)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of runs that were active at the same time."""
    return runs.overlapping_runs(Deployment(spark, data_dir).run_log)
