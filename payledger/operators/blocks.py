"""Resolve the chain head, the cursor, and the range of confirmed blocks between them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    lower,
    when,
)

from payledger.errors import NoUsableHead
from payledger.functions.numbers import or_zero
from payledger.functions.parsing import (
    hex_number,
    parse_json_strict,
    once,
    get_string_field,
)
from payledger.operators.joins import (
    FILTER_FROM_KEYS,
    lookup_join,
    union_by_name,
    prefilter_by_keys,
)
from payledger.operators.ordering import preceding_max, with_running_aggregates
from payledger.operators.responses import http_succeeded
from payledger.sources.scratch import WriteResult, write_scratch


@dataclass(frozen=True)
class BlockRange:
    """The blocks a run processes: after the cursor and at least `safety_buffer` below the head."""

    cursor: int
    head: int
    safety_buffer: int

    @property
    def safe_height(self) -> int:
        """The highest confirmed block."""
        return self.head - self.safety_buffer

    @property
    def up_to_date(self) -> bool:
        """Whether there is no confirmed block beyond the cursor."""
        return self.cursor >= self.safe_height

    @property
    def from_block(self) -> int | None:
        """The first block of the range, or None if the range is empty."""
        return None if self.up_to_date else self.cursor + 1

    @property
    def to_block(self) -> int | None:
        """The last block of the range, or None if the range is empty."""
        return None if self.up_to_date else self.safe_height

    @property
    def next_cursor(self) -> int:
        """The cursor after the run. It never decreases, even if the head regresses."""
        return max(self.cursor, self.safe_height)

    def select(self, transfers: DataFrame) -> DataFrame:
        """Filter typed transfers to this block range."""
        if self.up_to_date:
            return transfers.limit(0)
        return transfers.filter(
            col("block_number").between(self.from_block, self.to_block)
        )


def filter_valid_heads(head_responses: DataFrame) -> DataFrame:
    """Return the successful responses that have a valid `height` and no error."""
    document = col("document")
    height = hex_number(get_string_field(document, "result"))
    return (
        head_responses.filter(http_succeeded())
        .withColumn(
            "document",
            once(parse_json_strict(col("body"), "result variant, error string")),
        )
        .filter(document["error"].isNull())
        .select("poll_id", "fetched_at", once(height).alias("height"))
        .dropna(subset="height")
    )


def get_latest_head(head_responses: DataFrame) -> DataFrame:
    """Return the latest valid response, even if an earlier one reported a greater height."""
    return (
        filter_valid_heads(head_responses)
        .orderBy(desc("fetched_at"), desc("poll_id"))
        .limit(1)
    )


def get_chain_height(head_responses: DataFrame) -> int:
    """Return the chain height from the latest valid response."""
    latest = get_latest_head(head_responses).first()
    if latest is None:
        raise NoUsableHead("no answer to the chain height poll is usable")
    return latest.height


def get_stored_cursor(global_state: DataFrame) -> int:
    """Return the highest processed block, or 0 before the first run."""
    cursor_row = global_state.orderBy(desc("last_processed_block")).first()
    return cursor_row.last_processed_block if cursor_row else 0


def describe_next_range(
    global_state: DataFrame, head: int, safety_buffer: int
) -> DataFrame:
    """Return the next run's `BlockRange` from the stored cursor as a single-row DataFrame."""
    cursor = col("cursor_block")
    safe_height = lit(head - safety_buffer).cast("bigint")
    has_new_blocks = cursor < safe_height
    return global_state.agg(
        or_zero(F.max("last_processed_block")).alias("cursor_block")
    ).select(
        lit(head).cast("bigint").alias("head_block"),
        safe_height.alias("safe_height"),
        cursor,
        (~has_new_blocks).alias("up_to_date"),
        when(has_new_blocks, cursor + 1).alias("from_block"),
        when(has_new_blocks, safe_height).alias("to_block"),
        greatest(cursor, safe_height).alias("next_cursor"),
    )


def compute_wallet_cursors(ledger: DataFrame, wallets: DataFrame) -> WriteResult:
    """Compute each wallet's `from_block`: the block after its last stored payment, or 0 if none."""
    last_blocks = ledger.groupBy(lower("to_address").alias("wallet_address")).agg(
        F.max("block_number").alias("last_block")
    )
    cursors = wallets.join(last_blocks, "wallet_address", "left").select(
        "wallet_address", or_zero(col("last_block") + 1).alias("from_block")
    )
    return write_scratch(cursors, earliest=F.min("from_block"))


def filter_by_wallet_cursors(transfers: DataFrame, cursors: WriteResult) -> DataFrame:
    """Return each wallet's incoming transfers at or after its `from_block`. Duplicates may remain.

    A small cursor table is broadcast to avoid a shuffle. Otherwise, transfers are prefiltered by
    wallet and by the earliest cursor, then deduplicated before the join.
    """
    wallet_cursors = cursors.rows.withColumnRenamed("wallet_address", "to_address")
    if cursors.count <= FILTER_FROM_KEYS:
        incoming = transfers.join(broadcast(wallet_cursors), "to_address")
    else:
        recent = transfers.filter(col("block_number") >= cursors.measures["earliest"])
        candidates = prefilter_by_keys(
            recent, wallet_cursors.select("to_address"), cursors.count
        )
        incoming = lookup_join(candidates.distinct(), wallet_cursors, "to_address")
    return incoming.filter(col("block_number") >= col("from_block")).select(
        *transfers.columns
    )


def filter_by_wallet_ranges(transfers: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the distinct transfers to each `wallet` that fall within any of its block ranges.

    A range join would compare every transfer with every range for the same wallet. This sweep-line
    approach sorts both by block and keeps a transfer if a preceding range ends at or after it.
    """
    range_starts = ranges.select(
        col("wallet").alias("to_address"),
        col("from_block").alias("block_number"),
        "to_block",
    )
    wallets = range_starts.select("to_address").distinct()
    candidates = lookup_join(transfers.distinct(), wallets, "to_address", "semi")
    with_max_range_end = with_running_aggregates(
        union_by_name(candidates, range_starts),
        "to_address",
        ["block_number", desc_nulls_last("to_block"), "seq"],
        reach=preceding_max(col("to_block")),
    )
    is_in_range = col("to_block").isNull() & (col("block_number") <= col("reach"))
    return with_max_range_end.filter(is_in_range).select(*transfers.columns)
