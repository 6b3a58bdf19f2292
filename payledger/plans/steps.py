"""Standalone queries for each step of the sync job, from raw input to the leaderboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from payledger.jobs import landing, sync
from payledger.operators import (
    blocks,
    leaderboard,
    payments,
    registry,
    responses,
    transfers,
)
from payledger.operators.joins import union_by_name
from payledger.plans.deployment import RUN_TIME, Deployment
from payledger.sources.schemas import TYPED_TRANSFER_COLUMNS


def resolve_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the provider namespace from the hierarchy root and count its direct children."""
    deployment = Deployment(spark, data_dir)
    namehash = registry.resolve_namespace(
        deployment.entries, deployment.settings.namespace
    )
    return deployment.entries.filter(col("parent_hash") == namehash).agg(
        lit(deployment.settings.namespace).alias("namespace"),
        lit(namehash).alias("namehash"),
        count("*").alias("child_count"),
    )


def discover_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers in the registry, with one row per wallet and ID combination."""
    return Deployment(spark, data_dir).registry.providers


def sender_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts allowed to pay providers, with one registry name per account."""
    deployment = Deployment(spark, data_dir)
    return registry.sender_directory(
        deployment.entries, deployment.settings.sender_prefix
    )


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registered account to one of its registry entries."""
    return registry.build_account_lookup(Deployment(spark, data_dir).entries)


def chain_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the block height from each valid chain head response."""
    return blocks.filter_valid_heads(Deployment(spark, data_dir).head_responses)


def next_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next run's confirmed block range and the resulting cursor."""
    deployment = Deployment(spark, data_dir)
    head = deployment.read_head()
    return blocks.describe_next_range(
        deployment.global_state, head, deployment.settings.safety_buffer
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify explorer API responses as successful, empty, rate-limited or failed."""
    return responses.classify_responses(
        Deployment(spark, data_dir).transfer_responses
    ).select(
        "response_id",
        "wallet",
        "from_block",
        "to_block",
        "attempt",
        "outcome",
        "transfer_count",
    )


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful explorer API responses into one row of raw strings per transfer."""
    parsed = responses.parse_responses(Deployment(spark, data_dir).transfer_responses)
    return responses.explode_response_elements(parsed).drop("fetched_at").distinct()


def failed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the requests that failed on every attempt so that they can be replayed."""
    deployment = Deployment(spark, data_dir)
    with deployment.empty_store().transaction() as transaction:
        return sync.record_failed_ranges(
            transaction, deployment.transfer_responses
        ).rows


def validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw transfer log into typed and quarantine tables, then read both back."""
    deployment = Deployment(spark, data_dir)
    store = deployment.empty_store()
    with store.transaction() as transaction:
        ingested = landing.land_transfers(
            transaction, deployment.transfers, deployment.settings.token
        )
        landing.quarantine_malformed(transaction, ingested.rows)
    return landing.landing_report(store.snapshot())


def confirmed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tracked transfers after the cursor that have enough block confirmations."""
    deployment = Deployment(spark, data_dir)
    return (
        deployment.next_blocks.select(deployment.tracked)
        .select("seq", *TYPED_TRANSFER_COLUMNS)
        .distinct()
    )


def wallet_transfer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next run's incoming and outgoing transfers per provider wallet, in chain order."""
    deployment = Deployment(spark, data_dir)
    confirmed = deployment.next_blocks.select(deployment.tracked)
    return transfers.wallet_statements(confirmed, deployment.registry.wallets())


def incoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transfer into a provider wallet to one provider, regardless of sender."""
    deployment = Deployment(spark, data_dir)
    return payments.incoming_payments(
        deployment.tracked.drop("landed_at"), deployment.registry
    )


def verified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers from registered senders to providers, enriched with both names."""
    verified = Deployment(spark, data_dir).payments
    return verified.select("seq", *payments.PAYMENT_COLUMNS, registry.ENTRY_KEY)


def payment_format_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List verified payments that the ledger accepts but that fail stricter format validation."""
    format_error = explode(payments.format_problems()).alias("problem")
    return Deployment(spark, data_dir).payments.select("seq", "tx_hash", format_error)


def first_payment_per_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments by transaction hash, keeping the row the ledger would store."""
    deduplicated = payments.first_payment_per_hash(Deployment(spark, data_dir).payments)
    return deduplicated.select("seq", *payments.PAYMENT_COLUMNS)


def append_ledger(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Append confirmed payments with new hashes to the ledger and return the inserted rows."""
    deployment = Deployment(spark, data_dir)
    with deployment.trial_store().transaction() as transaction:
        inserted, _ = sync.record_payments(
            transaction, deployment.next_blocks.select(deployment.payments), run_at
        )
        return inserted.rows


def seed_leaderboard(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Return the leaderboard with a zeroed row added for each missing provider."""
    deployment = Deployment(spark, data_dir)
    return leaderboard.seed_leaderboard(
        deployment.leaderboard, deployment.registry.identities, run_at
    )


def refresh_leaderboard(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Return the leaderboard with its metrics recomputed from the stored ledger."""
    deployment = Deployment(spark, data_dir)
    stats = leaderboard.wallet_stats(deployment.ledger)
    return leaderboard.refresh_leaderboard(deployment.leaderboard, stats, run_at)


def mixed_case_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored addresses that the case repair would lowercase, with row counts."""
    deployment = Deployment(spark, data_dir)
    return union_by_name(
        payments.mixed_case_spellings(deployment.ledger),
        payments.mixed_case_spellings(deployment.leaderboard, ["wallet_address"]),
    )
