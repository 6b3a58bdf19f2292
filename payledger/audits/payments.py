"""Flag stored payments for review: amount outliers, duplicate charges and refunds."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first, isnull, lower, struct, when

from payledger.functions.times import interval, seconds_between
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.ordering import (
    preceding_last,
    exact_quantiles,
    with_running_aggregates,
)
from payledger.operators.payments import lowercase_addresses
from payledger.settings import BLOCK_SECONDS
from payledger.sources.scratch import materialize

BLOCKS_PER_DAY = 24 * 60 * 60 // BLOCK_SECONDS

CHARGE_KEY = ["from_address", "to_address", "value_usdc"]


def amount_outliers(
    ledger: DataFrame, factor: int = 100, min_payments: int = 20
) -> DataFrame:
    """Return payments whose amount is non-positive or exceeds `factor` times the wallet's median.

    The median check applies only to wallets with at least `min_payments` and a positive median.
    """
    amount = col("value_usdc")
    median = col("wallet_median")
    payments = ledger.select(
        "tx_hash", lower("to_address").alias("wallet_address"), amount
    )
    wallet_medians = exact_quantiles(
        payments, "wallet_address", "value_usdc", wallet_median=Fraction(1, 2)
    )
    has_baseline = (col("row_count") >= min_payments) & (median > 0)
    finding = when(amount <= 0, "not_positive").when(
        has_baseline & (amount > median * factor), "too_high"
    )
    return (
        lookup_join(payments, materialize(wallet_medians), "wallet_address")
        .select(*payments.columns, median, finding.alias("finding"))
        .dropna(subset="finding")
    )


def repeated_charges(
    ledger: DataFrame, max_gap: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Return payments that repeat the same sender, recipient and amount within `max_gap`."""
    charges = lowercase_addresses(ledger.filter(col("value_usdc") > 0))
    with_previous = with_running_aggregates(
        charges.select("tx_hash", "block_time", *CHARGE_KEY),
        CHARGE_KEY,
        ["block_time", "tx_hash"],
        previous=preceding_last(struct("tx_hash", "block_time")),
    )
    paid_at = col("block_time")
    previous_at = col("previous.block_time")
    return with_previous.filter(paid_at <= previous_at + interval(max_gap)).select(
        "tx_hash",
        col("previous.tx_hash").alias("previous_tx_hash"),
        *CHARGE_KEY,
        seconds_between(previous_at, paid_at).alias("gap_seconds"),
    )


def refunded_payments(
    transfers: DataFrame, ledger: DataFrame, max_block_gap: int = BLOCKS_PER_DAY
) -> DataFrame:
    """Match each refund to the latest earlier payment of the same amount in the opposite direction.

    Two addresses can exchange the same amount repeatedly, so a direct join would be many-to-many.
    This as-of join instead unions and sorts both sides, then takes the nearest preceding payment.
    """
    payer = col("from_address")
    recipient = col("to_address")
    payments = lowercase_addresses(ledger).select(
        *CHARGE_KEY, "block_number", struct("block_number", "tx_hash").alias("payment")
    )
    reversed_transfers = transfers.filter(
        (col("value_usdc") > 0) & (payer != recipient)
    ).select(
        recipient.alias("from_address"),
        payer.alias("to_address"),
        "value_usdc",
        "block_number",
        "seq",
        "tx_hash",
    )
    charge_keys = payments.select(*CHARGE_KEY).distinct()
    candidate_refunds = materialize(
        lookup_join(reversed_transfers.distinct(), charge_keys, CHARGE_KEY, "semi")
    )
    candidate_payments = lookup_join(
        payments, candidate_refunds.select(*CHARGE_KEY).distinct(), CHARGE_KEY, "semi"
    )
    # Within a block, transfers sort before payments, and the payment with the lowest hash sorts last.
    matched = with_running_aggregates(
        union_by_name(candidate_refunds, candidate_payments),
        CHARGE_KEY,
        ["block_number", desc_nulls_first("payment.tx_hash"), "seq"],
        refunded=preceding_last(col("payment")),
    )
    block_gap = col("block_number") - col("refunded.block_number")
    return matched.filter(isnull("payment") & (block_gap <= max_block_gap)).select(
        "seq",
        col("tx_hash").alias("refund_tx_hash"),
        col("refunded.tx_hash").alias("payment_tx_hash"),
        recipient.alias("wallet_address"),
        payer.alias("sender_address"),
        "value_usdc",
        block_gap.alias("blocks_later"),
    )
