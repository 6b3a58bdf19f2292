"""Block explorer fetch audits: coverage gaps, API usage and late-arriving transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    try_add,
    try_subtract,
    when,
)

from payledger.functions.times import day_of
from payledger.operators.head_history import HeadHistory
from payledger.operators.joins import union_by_name
from payledger.operators.ordering import preceding_max, with_running_aggregates
from payledger.operators.responses import fetch_succeeded
from payledger.operators.transfers import is_token
from payledger.sources.scratch import write_scratch


def coverage_gaps(responses: DataFrame, token: str) -> DataFrame:
    """Return each wallet's block ranges with no successful fetch, within the span of all requests."""
    from_block = col("from_block")
    to_block = col("to_block")
    token_requests = responses.filter(is_token(token) & (from_block <= to_block))
    requests = write_scratch(
        token_requests.select(
            "wallet", from_block, to_block, fetch_succeeded().alias("covered")
        ).distinct(),
        start=F.min(from_block),
        end=F.max(to_block),
    )
    span_start, span_end = (
        lit(requests.measures[bound]).cast("bigint") for bound in ("start", "end")
    )
    # Add a sentinel row with a null range per wallet. It sorts last and closes the trailing gap.
    coverage = with_running_aggregates(
        union_by_name(
            requests.rows.filter("covered"), requests.rows.select("wallet").distinct()
        ),
        "wallet",
        [from_block.asc_nulls_last(), to_block],
        reach=preceding_max(to_block),
    )
    gap_from = when(isnull("reach"), span_start).otherwise(try_add("reach", lit(1)))
    gap_to = when(from_block.isNull(), span_end).otherwise(
        try_subtract(from_block, lit(1))
    )
    return coverage.filter(gap_from <= gap_to).select(
        "wallet",
        gap_from.alias("gap_from"),
        gap_to.alias("gap_to"),
        (gap_to - gap_from + 1).alias("block_count"),
    )


def daily_usage(responses: DataFrame) -> DataFrame:
    """Aggregate calls, retries, distinct wallets and data volume by day and outcome."""
    return responses.groupBy(day_of("fetched_at").alias("fetch_date"), "outcome").agg(
        count("*").alias("call_count"),
        count_if(col("attempt") > 1).alias("retry_count"),
        count_distinct("wallet").alias("wallet_count"),
        F.sum("body_bytes").alias("body_bytes"),
        F.sum("transfer_count").alias("transfer_count"),
    )


def late_transfers(
    transfers: DataFrame, heads: DataFrame, safety_buffer: int
) -> DataFrame:
    """Return transfers that arrived after their block was already considered confirmed.

    `needed_buffer` is the minimum safety buffer that would have made a run wait for the transfer.
    """
    arrivals = transfers.select("seq", "tx_hash", "block_number", "landed_at")
    needed_buffer = col("known_head") - col("block_number") + 1
    return (
        HeadHistory(heads)
        .with_known_head(arrivals)
        .withColumn("needed_buffer", needed_buffer)
        .filter(col("needed_buffer") > safety_buffer)
        .distinct()
    )
