"""Validate, cast and filter raw transfers.

Casting keeps duplicate deliveries, because deduplication is cheaper after filtering and projection.
Callers deduplicate before any join: exact duplicates compress so well that Spark would not detect
the skewed partitions they create.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lower,
    struct,
    when,
)

from payledger.functions.numbers import AMOUNT_DIGITS, token_amount
from payledger.functions.parsing import BIGINT_DIGITS, is_digits, whole_number
from payledger.functions.times import from_epoch_seconds
from payledger.operators.joins import lookup_join
from payledger.operators.ordering import with_row_number
from payledger.operators.registry import ADDRESS_LENGTH
from payledger.sources.schemas import RAW_TRANSFER_COLUMNS, REJECTED_TRANSFERS

HASH_LENGTH = 66
EPOCH_DIGITS = 10


def _has_valid_length(col_name: str, max_length: int) -> Column:
    return col(col_name).isNotNull() & (length(col_name) <= max_length)


def _validation_rules() -> dict[str, Column]:
    """Return the ledger schema's constraints on a raw row, keyed by reject reason."""
    return {
        "hash": _has_valid_length("tx_hash", HASH_LENGTH),
        "address": _has_valid_length("from_address", ADDRESS_LENGTH)
        & _has_valid_length("to_address", ADDRESS_LENGTH),
        "block": is_digits(col("block_number"), BIGINT_DIGITS),
        "time": is_digits(col("time_stamp"), EPOCH_DIGITS),
        "amount": is_digits(col("raw_value"), AMOUNT_DIGITS),
    }


def reject_reason() -> Column:
    """Return the name of the first rule that a raw transfer fails, or null if it is valid."""
    return coalesce(
        *(when(~rule, reason) for reason, rule in _validation_rules().items())
    )


def is_token(token: str) -> Column:
    """Check whether `contract_address` matches `token`, ignoring case."""
    return lower("contract_address").eqNullSafe(token.lower())


def _typed_columns() -> dict[str, Column]:
    return {
        "tx_hash": col("tx_hash"),
        "block_number": col("block_number").try_cast("bigint"),
        "block_time": from_epoch_seconds(col("time_stamp").try_cast("bigint")),
        "from_address": lower("from_address"),
        "to_address": lower("to_address"),
        "value_usdc": token_amount(col("raw_value")),
        "gas_used": whole_number(col("gas_used")),
    }


def _passthrough_columns(raw_df: DataFrame) -> list[str]:
    return [name for name in raw_df.columns if name not in RAW_TRANSFER_COLUMNS]


def valid_transfers(raw_df: DataFrame, token: str) -> DataFrame:
    """Return valid, typed transfers for all tokens, flagging those of `token` as `tracked`."""
    return raw_df.filter(reject_reason().isNull()).select(
        *_passthrough_columns(raw_df),
        is_token(token).alias("tracked"),
        *(column.alias(name) for name, column in _typed_columns().items()),
    )


def tracked_transfers(raw_df: DataFrame, token: str) -> DataFrame:
    """Return valid, typed transfers for `token`. Extra columns such as `seq` pass through."""
    return valid_transfers(raw_df.filter(is_token(token)), token).drop("tracked")


def rejected_transfers(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their `reject_reason`."""
    return raw_df.withColumn("reject_reason", reject_reason()).dropna(
        subset="reject_reason"
    )


def checked_transfers(raw_df: DataFrame, token: str) -> DataFrame:
    """Validate all rows in one pass, casting valid ones and nesting the rest under `rejected`."""
    is_valid = isnull("reject_reason")
    return raw_df.withColumn("reject_reason", reject_reason()).select(
        *_passthrough_columns(raw_df),
        (is_valid & is_token(token)).alias("tracked"),
        *(
            when(is_valid, column).alias(name)
            for name, column in _typed_columns().items()
        ),
        when(~is_valid, struct(*REJECTED_TRANSFERS.columns)).alias("rejected"),
    )


def extract_rejected_transfers(checked_df: DataFrame) -> DataFrame:
    """Extract rejected rows from `checked_transfers` output, in the `rejected_transfers` format."""
    return checked_df.filter(isnotnull("rejected.reject_reason")).select("rejected.*")


def explode_by_wallet(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per distinct address, with direction and counterparty."""
    sender = col("from_address")
    recipient = col("to_address")
    wallet = col("wallet_address")
    exploded = transfers.withColumn(
        "wallet_address", explode(array_distinct(array(sender, recipient)))
    )
    direction = (
        when(sender == recipient, "self")
        .when(wallet == recipient, "in")
        .otherwise("out")
    )
    counterparty = when(wallet == recipient, sender).otherwise(recipient)
    return exploded.withColumns({"direction": direction, "counterparty": counterparty})


def wallet_statements(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return each wallet's incoming and outgoing transfers, numbered in chain order."""
    detail_cols = ["direction", "counterparty", "tx_hash", "block_number", "value_usdc"]
    deduplicated = transfers.drop("block_time", "gas_used", "landed_at").distinct()
    matched = lookup_join(
        explode_by_wallet(deduplicated), wallets, "wallet_address", "semi"
    )
    line_items = matched.select("wallet_address", "seq", *detail_cols)
    return with_row_number(
        line_items, ["block_number", "seq"], "wallet_address"
    ).select("wallet_address", "seq", "place", *detail_cols)
