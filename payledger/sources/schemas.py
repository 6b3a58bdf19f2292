"""Explicit schemas for the input and state tables. Schemas are never inferred."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from payledger.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its columns with their SQL types.

    A mutable table is written as a changelog. Its `resolve` function reduces any range of that
    log to one row per key; keys must already be unique within each write.
    Files are sorted by `sorted_by`, so that a range filter on that column skips most of them.
    In a database, `key` is the primary key, and `is_raw` tables have unbounded text columns.
    """

    name: str
    columns: Mapping[str, str]
    resolve: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None
    key: str | None = None
    is_raw: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files or folders, or return an empty DataFrame if no paths are given."""
        if paths:
            return spark.read.schema(self.ddl).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


ENTRIES = Table(
    "entries",
    {
        "namehash": "string",
        "parent_hash": "string",
        "label": "string",
        "full_name": "string",
        "tba": "string",
    },
    key="namehash",
)

NOTES = Table(
    "notes", {"entry_hash": "string", "label": "string", "interpreted_data": "string"}
)

RAW_TRANSFER_COLUMNS = {
    "tx_hash": "string",
    "block_number": "string",
    "time_stamp": "string",
    "from_address": "string",
    "to_address": "string",
    "raw_value": "string",
    "gas_used": "string",
    "contract_address": "string",
}

TRANSFERS = Table(
    "transfers", {"seq": "bigint", **RAW_TRANSFER_COLUMNS, "landed_at": TIMESTAMP_TYPE}
)

TRANSFER_RESPONSES = Table(
    "transfer_responses",
    {
        "response_id": "bigint",
        "wallet": "string",
        "contract_address": "string",
        "from_block": "bigint",
        "to_block": "bigint",
        "attempt": "int",
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": "int",
        "body": "string",
    },
)

HEAD_RESPONSES = Table(
    "head_responses",
    {
        "poll_id": "bigint",
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": "int",
        "body": "string",
    },
)

LEDGER = Table(
    "ledger",
    {
        "tx_hash": "string",
        "block_number": "bigint",
        "block_time": TIMESTAMP_TYPE,
        "from_address": "string",
        "from_name": "string",
        "to_address": "string",
        "to_provider_id": "string",
        "provider_entry_name": "string",
        "value_usdc": AMOUNT_TYPE,
        "gas_used": "bigint",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    key="tx_hash",
)

PROVIDER_COLUMNS = {
    "provider_entry_namehash": "string",
    "provider_entry_name": "string",
    "provider_id": "string",
    "wallet_address": "string",
}

METRIC_COLUMNS = {
    "total_usdc_received": TOTAL_TYPE,
    "transaction_count": "bigint",
    "unique_sender_count": "bigint",
    "first_transaction_at": TIMESTAMP_TYPE,
    "last_transaction_at": TIMESTAMP_TYPE,
}

LEADERBOARD = Table(
    "leaderboard",
    {
        **PROVIDER_COLUMNS,
        **METRIC_COLUMNS,
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    key="provider_entry_namehash",
)

# Per-provider checkpoints, superseded by a single shared cursor.
LEGACY_CHECKPOINT_COLUMNS = {
    "last_processed_block": "bigint",
    "last_transaction_block": "bigint",
    "processing_checkpoint": "string",
    "state_validation_hash": "string",
}

# The leaderboard export schema narrows totals to the amount type and adds the legacy columns.
EXPORTED_LEADERBOARD = Table(
    "leaderboard",
    {
        **LEADERBOARD.columns,
        "total_usdc_received": AMOUNT_TYPE,
        **LEGACY_CHECKPOINT_COLUMNS,
    },
)

GLOBAL_STATE = Table(
    "global_state", {"last_processed_block": "bigint", "updated_at": TIMESTAMP_TYPE}
)

RUN_LOG = Table(
    "run_log",
    {
        "run_id": "bigint",
        "started_at": TIMESTAMP_TYPE,
        "finished_at": TIMESTAMP_TYPE,
        "error_message": "string",
    },
)

TYPED_TRANSFER_COLUMNS = {
    "tx_hash": "string",
    "block_number": "bigint",
    "block_time": TIMESTAMP_TYPE,
    "from_address": "string",
    "to_address": "string",
    "value_usdc": AMOUNT_TYPE,
    "gas_used": "bigint",
}

REJECTED_TRANSFERS = Table(
    "rejected_transfers",
    {**TRANSFERS.columns, "reject_reason": "string"},
    key="seq",
    is_raw=True,
)

CHECKED_TRANSFERS = Table(
    "checked_transfers",
    {
        "seq": "bigint",
        "tracked": "boolean",
        **TYPED_TRANSFER_COLUMNS,
        "rejected": f"struct<{REJECTED_TRANSFERS.ddl}>",
    },
    sorted_by="block_number",
)

# Transfers from processed responses that are still awaiting confirmation.
PENDING_ELEMENTS = Table(
    "pending_response_elements",
    {
        "seq": "struct<response_id: bigint, element_index: int>",
        **TYPED_TRANSFER_COLUMNS,
    },
)

REJECTED_ELEMENTS = Table(
    "rejected_response_elements",
    {
        "response_id": "bigint",
        "element_index": "int",
        **RAW_TRANSFER_COLUMNS,
        "reject_reason": "string",
    },
)

REJECTED_WALLETS = Table("rejected_wallets", PROVIDER_COLUMNS, is_raw=True)

FAILED_RANGES = Table(
    "failed_ranges",
    {
        "wallet": "string",
        "contract_address": "string",
        "from_block": "bigint",
        "to_block": "bigint",
        "answer_count": "bigint",
        "last_outcome": "string",
        "last_fetched_at": TIMESTAMP_TYPE,
    },
)
