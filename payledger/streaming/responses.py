"""Streaming jobs over raw explorer API responses: transfer ingestion and failure rate monitoring."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from payledger.jobs.state import append_missing
from payledger.operators.joins import lookup_join
from payledger.operators.ordering import first_per_group
from payledger.operators.responses import (
    fetch_succeeded,
    parse_responses,
    explode_response_elements,
)
from payledger.operators.transfers import rejected_transfers, tracked_transfers
from payledger.session import run_concurrently
from payledger.settings import Settings
from payledger.sources.schemas import (
    REJECTED_ELEMENTS,
    TIMESTAMP_TYPE,
    TRANSFER_RESPONSES,
    TYPED_TRANSFER_COLUMNS,
    Table,
)
from payledger.sources.scratch import materialize
from payledger.sources.store import Draft, Store
from payledger.streaming.batches import deduplicate_stream, start_job

# Transfers in API responses have no sequence number, so they are identified by a composite key.
TRANSFER_KEYS = ["tx_hash", "block_number", "from_address", "to_address", "value_usdc"]

FAILURE_WINDOW = "1 hour"
FAILURE_SLIDE = "10 minutes"
MIN_CALLS_FOR_ALERT = 5


def _aggregate_by_transfer(transfers: DataFrame, answer_count: Column) -> DataFrame:
    return transfers.groupBy(*TRANSFER_KEYS).agg(
        F.min("block_time").alias("block_time"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        answer_count.alias("answer_count"),
    )


FETCHED_TRANSFERS = Table(
    "fetched_transfers",
    {
        **{name: TYPED_TRANSFER_COLUMNS[name] for name in TRANSFER_KEYS},
        "block_time": TIMESTAMP_TYPE,
        "first_fetched_at": TIMESTAMP_TYPE,
        "answer_count": "bigint",
    },
    resolve=lambda transfers: _aggregate_by_transfer(transfers, F.sum("answer_count")),
)

INGESTED_RESPONSES = Table(
    "ingested_answers", {"response_id": "bigint"}, sorted_by="response_id"
)

FAILED_RESPONSES = Table(
    "failed_answers", {**TRANSFER_RESPONSES.columns, "outcome": "string"}
)

FAILURE_WINDOWS = Table(
    "api_failure_windows",
    {
        "window_start": TIMESTAMP_TYPE,
        "call_count": "bigint",
        "failed_count": "bigint",
        "rate_limited_count": "bigint",
        "alert": "boolean",
    },
    resolve=lambda versions: first_per_group(
        versions, "window_start", [desc("call_count")]
    ),
)


def _ingest_batch(token: str, draft: Draft, answers: DataFrame) -> None:
    failed_body = when(~fetch_succeeded(), col("body"))
    parsed = materialize(parse_responses(answers).withColumn("body", failed_body))
    ids = parsed.select("response_id").distinct()
    new_ids = append_missing(draft, INGESTED_RESPONSES, ids, "response_id").rows
    new_responses = lookup_join(parsed, new_ids, "response_id", "semi")

    elements = explode_response_elements(new_responses).withColumnRenamed(
        "fetched_at", "first_fetched_at"
    )
    transfers = _aggregate_by_transfer(
        tracked_transfers(elements, token), count_distinct("response_id")
    )
    failed = FAILED_RESPONSES.conform(
        new_responses.filter(~fetch_succeeded())
    ).distinct()
    run_concurrently(
        draft.spark,
        lambda: draft.append(FETCHED_TRANSFERS, transfers),
        lambda: draft.append(FAILED_RESPONSES, failed),
        lambda: draft.append(
            REJECTED_ELEMENTS, rejected_transfers(elements).distinct()
        ),
    )


def start_response_ingest(
    answers: DataFrame, settings: Settings, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Merge the token's transfers into `FETCHED_TRANSFERS`, quarantining failed or malformed input."""
    return start_job(
        answers, store, "response_ingest", partial(_ingest_batch, settings.token), every
    )


def start_failure_rate(
    answers: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update `FAILURE_WINDOWS` over sliding one-hour windows.

    A window raises an alert if it has at least `MIN_CALLS_FOR_ALERT` calls and half or more failed.
    """
    calls = parse_responses(answers).select("response_id", "fetched_at", "outcome")
    call_count = col("call_count")
    windows = (
        deduplicate_stream(calls, "response_id")
        .groupBy(window("fetched_at", FAILURE_WINDOW, FAILURE_SLIDE))
        .agg(
            count("*").alias("call_count"),
            count_if(~fetch_succeeded()).alias("failed_count"),
            count_if(col("outcome") == "rate_limited").alias("rate_limited_count"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn(
            "alert",
            (call_count >= MIN_CALLS_FOR_ALERT)
            & (2 * col("failed_count") >= call_count),
        )
    )

    def upsert(draft: Draft, updated_windows: DataFrame) -> None:
        draft.append(FAILURE_WINDOWS, updated_windows)

    return start_job(windows, store, "api_failure_rate", upsert, every)
