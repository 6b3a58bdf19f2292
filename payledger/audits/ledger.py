"""Completeness and correctness checks for the ledger."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from payledger.functions.numbers import TOTAL_TYPE, or_zero, sum_amounts
from payledger.functions.times import day_of, seconds_between
from payledger.operators.blocks import BlockRange
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.ordering import exact_quantiles, first_per_group
from payledger.operators.payments import (
    LEDGER_ADDRESS_COLUMNS,
    LEDGER_PRECEDENCE,
    first_payment_per_hash,
    lowercase_addresses,
    verified_payments,
)
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.operators.transfers import (
    rejected_transfers,
    tracked_transfers,
    valid_transfers,
)
from payledger.settings import BLOCK_SECONDS, POLL_SECONDS, Settings
from payledger.sources.scratch import materialize

COMPARED_COLUMNS = ("block_number", "value_usdc", "from_address", "to_address")


def find_mismatches(
    ledger: DataFrame,
    raw_transfers: DataFrame,
    registry: Registry,
    first_block: int,
    last_block: int,
    detail_columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return the hashes in a block range where the ledger does not match the transfer log.

    `finding` is `missing` (absent from the ledger), `unexpected` (no verified payment in the log) or
    `differs` (block, amount or address mismatch). `expected` holds the log's `detail_columns`, and
    `stored` holds the compared ledger columns. `in_log` distinguishes a row rolled back on chain
    from one that is no longer verified.
    """
    in_range = col("block_number").between(first_block, last_block)
    transfers = tracked_transfers(raw_transfers, registry.settings.token).filter(
        in_range
    )
    expected = first_payment_per_hash(verified_payments(transfers, registry))
    stored = lowercase_addresses(ledger.filter(in_range))
    finding = (
        when(isnull("stored"), "missing")
        .when(isnull("expected"), "unexpected")
        .when(
            struct(*(f"expected.{name}" for name in COMPARED_COLUMNS)) != col("stored"),
            "differs",
        )
    )
    findings = materialize(
        expected.select("tx_hash", struct(*detail_columns).alias("expected"))
        .join(
            stored.select("tx_hash", struct(*COMPARED_COLUMNS).alias("stored")),
            "tx_hash",
            "full",
        )
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    logged_hashes = (
        raw_transfers.select("tx_hash")
        .distinct()
        .join(findings.select("tx_hash"), "tx_hash", "semi")
    )
    logged_hashes = logged_hashes.withColumn("in_log", lit(True))
    return findings.join(logged_hashes, "tx_hash", "left").fillna(False, "in_log")


def reconcile(
    ledger: DataFrame,
    raw_transfers: DataFrame,
    registry: Registry,
    first_block: int,
    last_block: int,
) -> DataFrame:
    """Flatten `find_mismatches` into a report of expected and stored blocks and amounts."""
    return find_mismatches(
        ledger, raw_transfers, registry, first_block, last_block
    ).select(
        "tx_hash",
        "finding",
        col("expected.block_number").alias("expected_block"),
        col("stored.block_number").alias("stored_block"),
        col("expected.value_usdc").alias("expected_usdc"),
        col("stored.value_usdc").alias("stored_usdc"),
        "in_log",
    )


def diagnose_transfers(
    raw_transfers: DataFrame,
    ledger: DataFrame,
    registry: Registry,
    block_range: BlockRange,
) -> DataFrame:
    """Label each transfer with the first rule that excludes it from the next run, or `due` if none."""
    valid = valid_transfers(raw_transfers, registry.settings.token)
    deduplicated = valid.select(
        "seq", "tracked", "tx_hash", "block_number", *LEDGER_ADDRESS_COLUMNS
    ).distinct()
    enriched = lookup_join(deduplicated, registry.payees, "to_address", "left")
    enriched = lookup_join(enriched, registry.senders, "from_address", "left")
    rejection_reason = (
        when(~col("tracked"), "other_token")
        .when(isnull(ENTRY_KEY), "not_to_provider")
        .when(isnull("from_name"), "unknown_sender")
    )
    validated = enriched.select(
        "tx_hash", *LEDGER_PRECEDENCE, rejection_reason.alias("verdict")
    )
    skip_reason = (
        when(col("stored"), "hash_stored")
        .when(col("block_number") <= block_range.cursor, "behind_cursor")
        .when(col("block_number") > block_range.safe_height, "unconfirmed")
    )
    stored_hashes = ledger.select("tx_hash", lit(True).alias("stored"))
    classified = materialize(
        lookup_join(validated, stored_hashes, "tx_hash", "left").withColumn(
            "verdict", coalesce("verdict", skip_reason)
        )
    )
    candidates = classified.filter(isnull("verdict"))
    due_transfers = first_payment_per_hash(candidates).select(
        "seq", lit("due").alias("verdict")
    )
    malformed = rejected_transfers(raw_transfers).select("seq", "tx_hash").distinct()
    return union_by_name(
        malformed.withColumn("verdict", lit("malformed")),
        classified.dropna(subset="verdict"),
        candidates.drop("verdict")
        .join(due_transfers, "seq", "left")
        .fillna("hash_taken", "verdict"),
    ).select("seq", "tx_hash", "verdict")


def multi_transfer_loss(payments: DataFrame) -> DataFrame:
    """Total each wallet's payments omitted because the ledger keeps one transfer per transaction."""

    def aggregate_by_wallet(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(col("to_address").alias("wallet_address")).agg(
            count("*").alias(f"{prefix}_count"),
            sum_amounts("value_usdc").alias(f"{prefix}_usdc"),
        )

    all_payments = materialize(
        payments.select("tx_hash", *LEDGER_PRECEDENCE, "to_address", "value_usdc")
    )
    deduplicated = first_per_group(
        all_payments, ["tx_hash", "block_number"], LEDGER_PRECEDENCE
    )
    kept_count = or_zero("kept_count")
    kept_usdc = or_zero("kept_usdc")
    return (
        aggregate_by_wallet(all_payments, "all")
        .join(aggregate_by_wallet(deduplicated, "kept"), "wallet_address", "left")
        .select(
            "wallet_address",
            kept_count.alias("kept_count"),
            kept_usdc.alias("kept_usdc"),
            (col("all_count") - kept_count).alias("omitted_count"),
            (col("all_usdc") - kept_usdc).cast(TOTAL_TYPE).alias("omitted_usdc"),
        )
        .filter(col("omitted_count") > 0)
    )


def ingest_lag(
    ledger: DataFrame, safety_buffer: int = Settings.safety_buffer
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum block-to-ledger latency per day.

    A payment is overdue if its latency exceeds the confirmation time plus one poll interval.
    """
    overdue_seconds = POLL_SECONDS + safety_buffer * BLOCK_SECONDS
    lags = ledger.dropna(subset="created_at").select(
        day_of("block_time").alias("payment_date"),
        seconds_between(col("block_time"), col("created_at")).alias("lag"),
    )
    quantiles = exact_quantiles(
        lags,
        "payment_date",
        "lag",
        median_lag_seconds=Fraction(1, 2),
        p95_lag_seconds=Fraction(95, 100),
        max_lag_seconds=Fraction(1),
    )
    overdue_counts = lags.groupBy("payment_date").agg(
        count_if(col("lag") > overdue_seconds).alias("overdue_count")
    )
    return quantiles.withColumnRenamed("row_count", "payment_count").join(
        overdue_counts, "payment_date"
    )
