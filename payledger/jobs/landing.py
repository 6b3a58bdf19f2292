"""Validate the raw transfer log once, so later runs can read typed rows and skip old blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from payledger.jobs.state import append_missing
from payledger.operators.joins import split_duplicate_candidates, union_by_name
from payledger.operators.transfers import checked_transfers, extract_rejected_transfers
from payledger.sources.files import escape_glob
from payledger.sources.schemas import (
    CHECKED_TRANSFERS,
    PENDING_ELEMENTS,
    REJECTED_TRANSFERS,
    TYPED_TRANSFER_COLUMNS,
    Table,
)
from payledger.sources.scratch import HEX_CODEC, WriteResult, write_scratch
from payledger.sources.store import Draft, Snapshot

PROCESSED_FILES = Table(
    "read_files", {"path": "string", "length": "bigint", "modified": "bigint"}
)
LANDED_TOKEN_KEY = "landed_token"


def reset_landing_state(draft: Draft) -> None:
    """Drop the landing state so the next run reprocesses all raw files."""
    for table in (PROCESSED_FILES, CHECKED_TRANSFERS, PENDING_ELEMENTS):
        draft.drop(table.name)


def read_new_files(draft: Draft, table: Table, folder: str, token: str) -> DataFrame:
    """Read the files in `folder` that no committed run has processed for this token.

    The files are marked as processed in the draft. Modified files are treated as new.
    """
    if draft.properties.get(LANDED_TOKEN_KEY) != token.lower():
        reset_landing_state(draft)
        draft.properties[LANDED_TOKEN_KEY] = token.lower()
    listing = (
        draft.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    files = listing.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )
    new_files = append_missing(draft, PROCESSED_FILES, files, files.columns).rows
    return table.read(
        draft.spark, *(escape_glob(file.path) for file in new_files.collect())
    )


def quarantine_malformed(draft: Draft, validated: DataFrame) -> WriteResult:
    """Deduplicate and quarantine malformed transfers with their raw text and reject reason."""
    return append_missing(
        draft,
        REJECTED_TRANSFERS,
        extract_rejected_transfers(validated).distinct(),
        "seq",
    )


def land_transfers(draft: Draft, raw: DataFrame, token: str) -> WriteResult:
    """Validate raw transfers in one pass and append the new ones to the typed table.

    Only rows that share a `seq` can be duplicates, so the rest are never shuffled.
    """
    validated = write_scratch(
        CHECKED_TRANSFERS.conform(checked_transfers(raw, token)), HEX_CODEC
    )
    if not validated.count:
        return draft.append(CHECKED_TRANSFERS, validated.rows)
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        validated.rows, "seq"
    )
    deduplicated = union_by_name(duplicate_candidates.distinct(), unique_rows)
    return append_missing(
        draft, CHECKED_TRANSFERS, deduplicated, "seq", drawn_from=validated.rows
    )


def read_landed_transfers(state: Snapshot) -> DataFrame:
    """Read the landed transfers of the tracked token. Block filters are pushed down to the scan."""
    return (
        state.read(CHECKED_TRANSFERS)
        .filter("tracked")
        .select("seq", *TYPED_TRANSFER_COLUMNS)
    )


def landing_report(state: Snapshot) -> DataFrame:
    """Return one row per landed transfer with its typed values or reject reason."""
    report_columns = [
        "seq",
        "rejected.reject_reason",
        "tracked",
        *TYPED_TRANSFER_COLUMNS,
    ]
    return state.read(CHECKED_TRANSFERS).select(*report_columns)
