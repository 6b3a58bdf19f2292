"""Read-only previews of what the next run would process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, when

from payledger.functions.numbers import or_zero, sum_amounts
from payledger.operators.blocks import (
    BlockRange,
    filter_by_wallet_cursors,
    compute_wallet_cursors,
)
from payledger.operators.joins import anti_join_history, lookup_join, combine_summaries
from payledger.operators.leaderboard import find_unlisted_providers
from payledger.operators.payments import (
    LEDGER_PRECEDENCE,
    first_payment_per_hash,
    verified_payments,
)
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.operators.transfers import explode_by_wallet
from payledger.sources.scratch import materialize


def provider_funnel(transfers: DataFrame, registry: Registry) -> DataFrame:
    """Count the fetched, incoming and verified transfers for each provider row's wallet."""
    pair_counts = transfers.groupBy("from_address", "to_address").agg(
        count_distinct("seq").alias("transfers")
    )
    is_incoming = col("direction") != "out"
    stages = {
        "fetched_count": lit(True),
        "incoming_count": is_incoming,
        "verified_count": is_incoming & col("from_name").isNotNull(),
    }
    stage_counts = (
        explode_by_wallet(
            lookup_join(pair_counts, registry.senders, "from_address", "left")
        )
        .groupBy("wallet_address")
        .agg(
            *(
                F.sum(when(condition, col("transfers"))).alias(name)
                for name, condition in stages.items()
            )
        )
    )
    return lookup_join(
        registry.providers, stage_counts, "wallet_address", "left"
    ).select(
        ENTRY_KEY,
        "wallet_address",
        "provider_id",
        "provider_entry_name",
        *(or_zero(name).alias(name) for name in stages),
    )


def compute_wallet_backlog(
    transfers: DataFrame, ledger: DataFrame, registry: Registry
) -> DataFrame:
    """Return each provider wallet's resume block and incoming transfer totals from that block on."""
    cursors = compute_wallet_cursors(ledger, registry.wallets())
    projected = transfers.select("seq", "to_address", "block_number", "value_usdc")
    backlog = (
        filter_by_wallet_cursors(projected, cursors)
        .distinct()
        .groupBy(col("to_address").alias("wallet_address"))
        .agg(
            count("*").alias("backlog_count"),
            sum_amounts("value_usdc").alias("backlog_usdc"),
            F.max("block_number").alias("last_block"),
        )
    )
    joined = cursors.rows.join(backlog, "wallet_address", "left")
    return joined.withColumns(
        {name: or_zero(name) for name in ("backlog_count", "backlog_usdc")}
    )


def _registry_counts(registry: Registry) -> list[DataFrame]:
    id_counts = registry.provider_ids.groupBy(ENTRY_KEY).agg(count("*").alias("ids"))
    return [
        lookup_join(registry.provider_wallets, id_counts, ENTRY_KEY).agg(
            F.sum("ids").alias("provider_rows")
        ),
        registry.senders.agg(count("*").alias("sender_count")),
    ]


def run_summary(
    transfers: DataFrame,
    ledger: DataFrame,
    leaderboard: DataFrame,
    registry: Registry,
    blocks: BlockRange,
) -> DataFrame:
    """Return a one-row summary of what a run over `blocks` would read, insert, seed and refresh."""
    payments = verified_payments(blocks.select(transfers), registry)
    candidates = materialize(
        payments.select("tx_hash", "to_address", "value_usdc", *LEDGER_PRECEDENCE)
    )
    inserted = anti_join_history(first_payment_per_hash(candidates), ledger, "tx_hash")
    seeded = find_unlisted_providers(leaderboard, registry.identities)

    provider_wallet = lower("wallet_address").alias("wallet")
    paid_wallet = lower("to_address").alias("wallet")
    provider_wallets = leaderboard.select(provider_wallet).union(
        seeded.select(provider_wallet)
    )
    paid_wallets = (
        ledger.select(paid_wallet).union(inserted.select(paid_wallet)).distinct()
    )

    count_dfs = [
        *_registry_counts(registry),
        candidates.agg(count("*").alias("candidate_rows")),
        inserted.agg(
            count("*").alias("inserted_rows"),
            sum_amounts("value_usdc").alias("inserted_usdc"),
        ),
        seeded.agg(count("*").alias("seeded_providers")),
        lookup_join(provider_wallets, paid_wallets, "wallet", "semi").agg(
            count("*").alias("refreshed_providers")
        ),
    ]
    # A run that is already up to date reads no data and seeds no providers.
    summary = combine_summaries(
        *(df.limit(0) if blocks.up_to_date else df for df in count_dfs)
    )
    return summary.select(
        lit(blocks.from_block).cast("bigint").alias("from_block"),
        lit(blocks.to_block).cast("bigint").alias("to_block"),
        *(or_zero(name).alias(name) for name in summary.columns),
    )
