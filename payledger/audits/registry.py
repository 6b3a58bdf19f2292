"""Find registry entries that prevent payments from being recorded as their owners expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lower,
    when,
)

from payledger.functions.numbers import sum_amounts
from payledger.functions.parsing import is_address, full_match
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.registry import (
    ENTRY_KEY,
    PROVIDER_ID_NOTE,
    WALLET_NOTE,
    Registry,
    build_account_lookup,
)

VISIBLE_ASCII = "[!-~]+"


def note_problems(registry: Registry) -> DataFrame:
    """Validate wallet and id notes, returning one row per candidate provider and violation."""
    wallet = lower("wallet")
    provider_id = col("id")

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    checks = {
        "no_wallet": count(wallet) == 0,
        "no_id": count(provider_id) == 0,
        "several_wallets": has_multiple_values(wallet),
        "several_ids": has_multiple_values(provider_id),
        "bad_wallet": bool_or(wallet.isNotNull() & ~is_address(wallet)),
        "bad_id": bool_or(
            provider_id.isNotNull() & ~full_match(provider_id, VISIBLE_ASCII)
        ),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        union_by_name(
            registry.members,
            registry.note_values(WALLET_NOTE, "wallet"),
            registry.note_values(PROVIDER_ID_NOTE, "id"),
        )
        .groupBy(col(ENTRY_KEY).alias("namehash"))
        .agg(
            F.max("provider_entry_name").alias("full_name"),
            violations.alias("problems"),
        )
        .dropna(subset="full_name")
        .select("namehash", explode("problems").alias("problem"), "full_name")
    )


def unverified_payers(transfers: DataFrame, registry: Registry) -> DataFrame:
    """Summarize transfers to providers by unverified sender, with its registry name, if any."""
    projected = transfers.select(
        "seq", "from_address", "to_address", "value_usdc", "block_time"
    )
    incoming = lookup_join(
        projected.distinct(), registry.wallets("to_address"), "to_address", "semi"
    )
    payers = (
        lookup_join(incoming, registry.senders, "from_address", "anti")
        .groupBy("from_address")
        .agg(
            count("*").alias("transfer_count"),
            sum_amounts("value_usdc").alias("total_usdc"),
            count_distinct("to_address").alias("wallet_count"),
            F.max("block_time").alias("last_transfer_at"),
        )
    )
    account_names = build_account_lookup(registry.entries).select(
        col("address").alias("from_address"), col("full_name").alias("account_name")
    )
    return payers.join(account_names, "from_address", "left").select(
        "from_address", "account_name", *payers.columns[1:]
    )
