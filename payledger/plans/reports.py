"""Reports on the stored state and previews of the next run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payledger.operators import leaderboard, previews, reports
from payledger.plans.deployment import CHECK_TIME, WATCHED_WALLET, Deployment

ZERO_ADDRESS = "0x" + "0" * 40


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by their stored total."""
    return reports.leaderboard_report(Deployment(spark, data_dir).leaderboard)


def active_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers whose stored metrics show at least one payment, including their wallets."""
    return reports.active_leaderboard(Deployment(spark, data_dir).leaderboard)


def recent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent ledger rows."""
    return reports.recent_payments(Deployment(spark, data_dir).ledger)


def stale_providers(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = CHECK_TIME,
    hours: float = 24,
) -> DataFrame:
    """List providers whose last stored payment is older than `hours`, oldest first."""
    return reports.stale_providers(
        Deployment(spark, data_dir).leaderboard, checked_at, hours
    )


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers a refresh would update, with payment counts and totals in cents."""
    deployment = Deployment(spark, data_dir)
    return reports.refresh_report(deployment.leaderboard, deployment.ledger)


def wallet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five leaderboard metrics for each recipient wallet in the ledger."""
    return leaderboard.wallet_stats(Deployment(spark, data_dir).ledger)


def single_wallet_stats(
    spark: SparkSession,
    data_dir: str,
    wallets: Sequence[str] = (WATCHED_WALLET, ZERO_ADDRESS),
) -> DataFrame:
    """Compute leaderboard metrics for the given wallets, with zeros for those without payments."""
    return leaderboard.compute_stats_for_wallets(
        Deployment(spark, data_dir).ledger, wallets
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log into service health counters."""
    return reports.run_health(Deployment(spark, data_dir).run_log)


def wallet_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume block and transfer backlog for each provider wallet."""
    deployment = Deployment(spark, data_dir)
    return previews.compute_wallet_backlog(
        deployment.tracked, deployment.ledger, deployment.registry
    )


def provider_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next run's total, incoming and verified transfers per provider."""
    deployment = Deployment(spark, data_dir)
    return previews.provider_funnel(
        deployment.next_blocks.select(deployment.tracked), deployment.registry
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run summary of the next sync."""
    deployment = Deployment(spark, data_dir)
    return previews.run_summary(
        deployment.tracked,
        deployment.ledger,
        deployment.leaderboard,
        deployment.registry,
        deployment.next_blocks,
    )
