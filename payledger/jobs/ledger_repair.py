"""Repair the ledger from the transfer log after late-arriving rows and chain reorganizations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, lower, when

from payledger.audits.ledger import find_mismatches
from payledger.functions.numbers import or_zero
from payledger.functions.times import timestamp
from payledger.jobs.state import reset_wallet_stats, read_cursor
from payledger.operators.joins import anti_join_history, lookup_join, union_by_name
from payledger.operators.leaderboard import (
    refresh_leaderboard,
    reset_metrics,
    wallet_stats,
)
from payledger.operators.payments import PAYMENT_COLUMNS, as_ledger_rows
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.sources.schemas import (
    METRIC_COLUMNS,
    LEADERBOARD,
    LEDGER,
    TIMESTAMP_TYPE,
    Table,
)
from payledger.sources.scratch import materialize, write_scratch
from payledger.sources.store import Draft

# Previous versions of the ledger rows that a repair `corrected` or `removed`.
REPLACED_ROWS = Table(
    "replaced_ledger_rows",
    {**LEDGER.columns, "change": "string", "changed_at": TIMESTAMP_TYPE},
)

CHANGE_TYPES = ("added", "corrected", "removed")
# Each provider's metrics after the latest repair, with changed row counts for its wallet.
LAST_REPAIR = Table(
    "last_repair",
    {ENTRY_KEY: "string", "wallet_address": "string", **METRIC_COLUMNS}
    | {f"{change_type}_rows": "bigint" for change_type in CHANGE_TYPES},
)


def repair_from_log(
    draft: Draft, raw: DataFrame, registry: Registry, first_block: int, run_at: datetime
) -> DataFrame:
    """Stage a ledger and leaderboard reconciled with the log from `first_block` to the cursor.

    Missing payments are inserted unless their hash already exists in another block. Mismatched rows
    are updated from the log. Unexpected rows are deleted only if their hash is no longer in the log,
    as the registry may have changed since they were recorded. Returns the rows of `LAST_REPAIR`.
    """
    ledger = draft.read(LEDGER)
    last_block = read_cursor(draft).block
    change_type = (
        when(col("finding") == "missing", "added")
        .when(col("finding") == "differs", "corrected")
        .when(~col("in_log"), "removed")
    )
    mismatches = find_mismatches(
        ledger, raw, registry, first_block, last_block, PAYMENT_COLUMNS
    )
    pending_changes = materialize(
        mismatches.select("tx_hash", "expected", change_type.alias("change"))
    )

    missing = pending_changes.filter("change = 'added'").select("expected.*")
    added = as_ledger_rows(anti_join_history(missing, ledger, "tx_hash"), run_at)
    stale = ledger.join(pending_changes.filter("change != 'added'"), "tx_hash")
    replaced = draft.append(
        REPLACED_ROWS, stale.withColumn("changed_at", timestamp(run_at))
    ).rows
    audit_timestamps = replaced.selectExpr(
        "tx_hash", "created_at", "changed_at AS updated_at"
    )
    corrected = pending_changes.filter("change = 'corrected'").join(
        audit_timestamps, "tx_hash"
    )
    changes = write_scratch(
        union_by_name(
            added.withColumn("change", lit("added")),
            corrected.select("expected.*", "created_at", "updated_at", "change"),
            replaced.filter("change = 'removed'"),
        )
    )
    if changes.count:
        unchanged = ledger.join(replaced.select("tx_hash"), "tx_hash", "anti")
        upserts = LEDGER.conform(changes.rows.filter("change != 'removed'"))
        ledger = draft.replace(LEDGER, unchanged.unionByName(upserts)).rows
        reset_wallet_stats(draft)
    zeroed_leaderboard = reset_metrics(draft.read(LEADERBOARD), run_at)
    leaderboard = draft.replace(
        LEADERBOARD,
        refresh_leaderboard(zeroed_leaderboard, wallet_stats(ledger), run_at),
    )
    return draft.replace(
        LAST_REPAIR, _with_change_counts(leaderboard.rows, changes.rows)
    ).rows


def _with_change_counts(leaderboard: DataFrame, changes: DataFrame) -> DataFrame:
    change_counts = changes.groupBy(lower("to_address").alias("wallet")).agg(
        *(
            count_if(col("change") == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        )
    )
    providers = leaderboard.withColumn("wallet", lower("wallet_address"))
    joined = lookup_join(providers, change_counts, "wallet", "left")
    return joined.withColumns(
        {f"{change_type}_rows": or_zero(change_type) for change_type in CHANGE_TYPES}
    )
