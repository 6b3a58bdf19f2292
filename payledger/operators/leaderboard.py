"""Compute the five leaderboard metrics and seed, refresh or upsert leaderboard rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, lower, struct, when

from payledger.functions.numbers import or_zero, sum_amounts
from payledger.functions.times import timestamp
from payledger.operators.joins import lookup_join
from payledger.operators.registry import ENTRY_KEY
from payledger.sources.schemas import METRIC_COLUMNS, LEADERBOARD

ADDITIVE_METRICS = ["total_usdc_received", "transaction_count", "unique_sender_count"]
WALLET_SENDER_KEYS = ["wallet_address", "from_address"]


def to_payment_metrics(ledger: DataFrame) -> DataFrame:
    """Map each ledger row to single-payment metrics with lowercase addresses."""
    return ledger.select(
        lower("to_address").alias("wallet_address"),
        lower("from_address").alias("from_address"),
        col("value_usdc").alias("total_usdc_received"),
        lit(1).alias("transaction_count"),
        col("block_time").alias("first_transaction_at"),
        col("block_time").alias("last_transaction_at"),
    )


def metric_aggregates() -> list[Column]:
    """Return aggregate expressions for all metrics except the distinct sender count."""
    return [
        sum_amounts("total_usdc_received").alias("total_usdc_received"),
        F.sum("transaction_count").alias("transaction_count"),
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.max("last_transaction_at").alias("last_transaction_at"),
    ]


def wallet_stats(ledger: DataFrame) -> DataFrame:
    """Compute the five all-time metrics for every wallet that has received a payment.

    The distinct count makes Spark aggregate by wallet and sender first, which reduces wallet skew.
    """
    sender_count = count_distinct("from_address").alias("unique_sender_count")
    stats = (
        to_payment_metrics(ledger)
        .groupBy("wallet_address")
        .agg(*metric_aggregates(), sender_count)
    )
    return stats.select("wallet_address", *METRIC_COLUMNS)


def with_wallet_metrics(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Join metrics on the lowercase wallet address. Unpaid wallets get zeros and null timestamps."""
    joined = lookup_join(df, stats, "wallet_address", "left")
    return joined.withColumns({name: or_zero(name) for name in ADDITIVE_METRICS})


def compute_stats_for_wallets(ledger: DataFrame, wallets: Sequence[str]) -> DataFrame:
    """Return one metrics row per wallet in a small case-insensitive list, even if it is unpaid."""
    addresses = sorted({wallet.lower() for wallet in wallets})
    wallets_df = ledger.sparkSession.range(1).select(
        explode(lit(addresses)).alias("wallet_address")
    )
    return with_wallet_metrics(
        wallets_df, wallet_stats(ledger.filter(lower("to_address").isin(addresses)))
    )


def reset_metrics(leaderboard: DataFrame, run_at: datetime) -> DataFrame:
    """Reset every provider's totals to zero and its transaction timestamps to null."""
    defaults = {
        name: lit(0 if name in ADDITIVE_METRICS else None) for name in METRIC_COLUMNS
    }
    return LEADERBOARD.conform(
        leaderboard.withColumns({**defaults, "updated_at": timestamp(run_at)})
    )


def find_unlisted_providers(leaderboard: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the providers that have no leaderboard row yet."""
    return identities.join(leaderboard.select(ENTRY_KEY), ENTRY_KEY, "anti")


def seed_leaderboard(
    leaderboard: DataFrame, identities: DataFrame, run_at: datetime
) -> DataFrame:
    """Insert a row with default metrics for each new provider, leaving existing rows unchanged."""
    new_providers = find_unlisted_providers(leaderboard, identities).withColumn(
        "created_at", timestamp(run_at)
    )
    return LEADERBOARD.conform(leaderboard).unionByName(
        reset_metrics(new_providers, run_at)
    )


def _updated_metrics_struct(run_at: datetime) -> Column:
    return struct(*METRIC_COLUMNS, timestamp(run_at).alias("updated_at")).alias("fresh")


def _apply_updated_metrics(leaderboard: DataFrame) -> DataFrame:
    update = col("fresh")
    metrics = {
        name: when(update.isNotNull(), update[name]).otherwise(col(name))
        for name in [*METRIC_COLUMNS, "updated_at"]
    }
    return LEADERBOARD.conform(leaderboard.withColumns(metrics))


def refresh_leaderboard(
    leaderboard: DataFrame, stats: DataFrame, run_at: datetime
) -> DataFrame:
    """Overwrite the metrics of rows whose wallet is in `stats`, leaving other rows unchanged.

    Providers that share a wallet each get that wallet's full metrics.
    """
    updates = stats.select(
        col("wallet_address").alias("wallet"), _updated_metrics_struct(run_at)
    )
    keyed = leaderboard.withColumn("wallet", lower("wallet_address"))
    return _apply_updated_metrics(lookup_join(keyed, updates, "wallet", "left"))


def upsert_leaderboard(
    leaderboard: DataFrame, providers: DataFrame, run_at: datetime
) -> DataFrame:
    """Update the metrics of the given providers, inserting any missing rows."""
    seeded = seed_leaderboard(leaderboard, providers, run_at)
    updates = providers.select(ENTRY_KEY, _updated_metrics_struct(run_at))
    return _apply_updated_metrics(seeded.join(updates, ENTRY_KEY, "left"))
