"""Transform typed transfers into ledger rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, lower, when

from payledger.functions.parsing import is_address, is_hash
from payledger.functions.times import timestamp
from payledger.operators.joins import lookup_join
from payledger.operators.ordering import first_per_group
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.sources.schemas import LEDGER

PAYMENT_COLUMNS = [
    name for name in LEDGER.columns if name not in ("created_at", "updated_at")
]
LEDGER_ADDRESS_COLUMNS = ("from_address", "to_address")

# Sort order for deduplication: the ledger keeps the first payment per transaction hash.
LEDGER_PRECEDENCE = ["block_number", ENTRY_KEY, "seq"]


def incoming_payments(transfers: DataFrame, registry: Registry) -> DataFrame:
    """Return deduplicated transfers to provider wallets, each attributed to exactly one provider."""
    return lookup_join(
        registry.bound_for_providers(transfers).distinct(),
        registry.payees,
        "to_address",
    )


def verified_payments(transfers: DataFrame, registry: Registry) -> DataFrame:
    """Return deduplicated transfers from registered senders to providers, with both names."""
    incoming = incoming_payments(registry.sent_by_senders(transfers), registry)
    return lookup_join(incoming, registry.written_senders.rows, "from_address")


def first_payment_per_hash(payments: DataFrame) -> DataFrame:
    """Keep one payment per transaction hash, chosen independently of the input row order."""
    return first_per_group(payments, "tx_hash", LEDGER_PRECEDENCE)


def as_ledger_rows(payments: DataFrame, run_at: datetime) -> DataFrame:
    """Project payments to the ledger schema, setting the audit timestamps to `run_at`."""
    run_ts = timestamp(run_at)
    return payments.select(
        *PAYMENT_COLUMNS, run_ts.alias("created_at"), run_ts.alias("updated_at")
    )


def lowercase_addresses(
    df: DataFrame, columns: Sequence[str] = LEDGER_ADDRESS_COLUMNS
) -> DataFrame:
    """Convert the address columns to lowercase."""
    return df.withColumns({name: lower(name) for name in columns})


def mixed_case_spellings(
    df: DataFrame, columns: Sequence[str] = LEDGER_ADDRESS_COLUMNS
) -> DataFrame:
    """Count the rows for each non-lowercase address variant, per column."""
    return (
        df.unpivot([], list(columns), "column_name", "spelling")
        .withColumn("address", lower("spelling"))
        .filter(col("spelling") != col("address"))
        .groupBy("column_name", "address", "spelling")
        .agg(count("*").alias("row_count"))
    )


def format_problems() -> Column:
    """Return an array column naming the strict format checks that a payment fails.

    The ledger does not enforce these checks. Deployments can filter on this column to do so.
    """
    violations = {
        "hash_format": ~is_hash(lower("tx_hash")),
        "hash_case": col("tx_hash") != lower("tx_hash"),
        "sender_format": ~is_address(col("from_address")),
        "wallet_format": ~is_address(col("to_address")),
        "zero_amount": col("value_usdc") == 0,
        "no_gas": col("gas_used").isNull(),
    }
    return array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
