"""Reconcile the leaderboard with the ledger and the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, lower, struct, when

from payledger.functions.numbers import TOTAL_TYPE, or_zero, sum_amounts
from payledger.operators.leaderboard import wallet_stats, with_wallet_metrics
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.sources.schemas import METRIC_COLUMNS


def figure_drift(leaderboard: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return leaderboard rows whose stored metrics differ from the ledger's, with the deltas."""
    stored = col("stored")
    entries = leaderboard.select(
        ENTRY_KEY,
        "provider_entry_name",
        lower("wallet_address").alias("wallet_address"),
        struct(*METRIC_COLUMNS).alias("stored"),
    )
    mismatch_count = sum(
        (~stored[name].eqNullSafe(col(name))).cast("int") for name in METRIC_COLUMNS
    )

    def compute_delta(name: str) -> Column:
        return col(name) - or_zero(stored[name])

    return (
        with_wallet_metrics(entries, wallet_stats(ledger))
        .select(
            ENTRY_KEY,
            "provider_entry_name",
            "wallet_address",
            mismatch_count.alias("wrong_figures"),
            compute_delta("total_usdc_received").cast(TOTAL_TYPE).alias("total_gap"),
            compute_delta("transaction_count").alias("count_gap"),
            compute_delta("unique_sender_count").alias("sender_gap"),
        )
        .filter(col("wrong_figures") > 0)
    )


def identity_drift(leaderboard: DataFrame, registry: Registry) -> DataFrame:
    """Return providers that were added or removed, or whose stored wallet or id is stale."""
    stored = leaderboard.select(
        ENTRY_KEY,
        lower("wallet_address").alias("stored_wallet"),
        col("provider_id").alias("stored_id"),
    )

    def flag_matches(
        df: DataFrame, lookup: DataFrame, lookup_column: str, stored_column: str
    ) -> DataFrame:
        flags = lookup.select(
            ENTRY_KEY,
            col(lookup_column).alias(stored_column),
            lit(True).alias(f"{stored_column}_kept"),
        )
        return df.join(flags, [ENTRY_KEY, stored_column], "left")

    stored = flag_matches(
        stored, registry.provider_wallets, "wallet_address", "stored_wallet"
    )
    stored = flag_matches(stored, registry.provider_ids, "provider_id", "stored_id")
    current = registry.identities.select(
        ENTRY_KEY,
        col("wallet_address").alias("current_wallet"),
        col("provider_id").alias("current_id"),
    )
    finding = (
        when(isnull("stored_wallet"), "unlisted")
        .when(isnull("current_wallet"), "not_provider")
        .when(isnull("stored_wallet_kept"), "wallet_changed")
        .when(isnull("stored_id_kept"), "id_changed")
    )
    identity_columns = ["stored_wallet", "stored_id", "current_wallet", "current_id"]
    return (
        stored.join(current, ENTRY_KEY, "full")
        .select(ENTRY_KEY, finding.alias("finding"), *identity_columns)
        .dropna(subset="finding")
    )


def shared_wallet_overcount(leaderboard: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the revenue the leaderboard overcounts for each wallet shared by multiple providers."""
    shared_wallets = (
        leaderboard.groupBy(lower("wallet_address").alias("wallet_address"))
        .agg(
            count("*").alias("provider_count"),
            F.min("provider_entry_name").alias("first_provider"),
        )
        .filter(col("provider_count") > 1)
    )
    wallet_totals = ledger.groupBy(lower("to_address").alias("wallet_address")).agg(
        count("*").alias("payment_count"),
        sum_amounts("value_usdc").alias("ledger_usdc"),
    )
    overcount = col("ledger_usdc") * (col("provider_count") - 1)
    return (
        shared_wallets.join(wallet_totals, "wallet_address", "left")
        .withColumns({name: or_zero(name) for name in ("payment_count", "ledger_usdc")})
        .withColumn("overcount_usdc", overcount.cast(TOTAL_TYPE))
    )
