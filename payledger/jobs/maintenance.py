"""Jobs to initialize, repair and reset a store."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from payledger.jobs.landing import reset_landing_state
from payledger.jobs.state import reset_wallet_stats, has_cursor, write_cursor
from payledger.operators.leaderboard import (
    refresh_leaderboard,
    reset_metrics,
    wallet_stats,
)
from payledger.operators.payments import lowercase_addresses
from payledger.session import run_concurrently
from payledger.sources.files import escape_glob
from payledger.sources.inputs import InputTables
from payledger.sources.schemas import GLOBAL_STATE, LEADERBOARD, LEDGER, Table
from payledger.sources.store import Draft

STATE_TABLES = (LEDGER, LEADERBOARD, GLOBAL_STATE)

# Per-block progress and run counter tables, superseded by the cursor and the run log.
LEGACY_TABLES = ("block_processing_log", "tracker_state")

MIN_FOLDERS_TO_COMPACT = 24


def _load_cursor(draft: Draft, global_state: DataFrame) -> None:
    cursor = global_state.orderBy(desc("last_processed_block")).first()
    if cursor:
        write_cursor(draft, cursor.last_processed_block, cursor.updated_at)


def load_state(
    draft: Draft,
    inputs: InputTables,
    tables: Sequence[Table] = STATE_TABLES,
    copy: bool = True,
) -> None:
    """Import the tables that exist in the input folder but not yet in the store.

    With `copy=False`, the existing files are registered in place, so loading is fast for a ledger
    of any size. Those files must not be modified afterwards. Files added later are ignored.
    """
    for table in tables:
        is_present = has_cursor(draft) if table is GLOBAL_STATE else draft.has(table)
        path = inputs.path(table)
        if is_present or not draft.store.files.exists(path):
            continue
        if table is GLOBAL_STATE:
            _load_cursor(draft, table.read(draft.spark, path))
        elif copy:
            draft.replace(table, table.read(draft.spark, path))
        else:
            files = table.read(draft.spark, path).inputFiles()
            draft.adopt(table, *(escape_glob(unquote(file)) for file in sorted(files)))


def set_up(draft: Draft, run_at: datetime) -> None:
    """Create the ledger, leaderboard and cursor if missing, leaving existing state unchanged."""
    for table in (LEDGER, LEADERBOARD):
        if not draft.has(table):
            draft.clear(table)
    if not has_cursor(draft):
        write_cursor(draft, 0, run_at)


def repair_address_case(draft: Draft, run_at: datetime) -> None:
    """Lowercase all stored addresses and recompute the leaderboard directly from the ledger."""
    ledger = draft.read(LEDGER)
    leaderboard = lowercase_addresses(draft.read(LEADERBOARD), ["wallet_address"])
    leaderboard = refresh_leaderboard(leaderboard, wallet_stats(ledger), run_at)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(LEDGER, lowercase_addresses(ledger)),
        lambda: draft.replace(LEADERBOARD, leaderboard),
    )
    reset_wallet_stats(draft)


def migrate_and_reset(draft: Draft, run_at: datetime, rewind: bool = False) -> None:
    """Drop legacy tables and columns, truncate the ledger and reset the leaderboard metrics.

    By default the cursor is unchanged, so payments up to it are permanently lost. Set `rewind` to
    reset the cursor to block 0 so the next run reprocesses them.
    """
    for name in LEGACY_TABLES:
        draft.drop(name)
    # Only columns in the declared schema are written, which drops any legacy columns.
    draft.replace(LEADERBOARD, reset_metrics(draft.read(LEADERBOARD), run_at))
    draft.clear(LEDGER)
    reset_wallet_stats(draft)
    if rewind or not has_cursor(draft):
        write_cursor(draft, 0, run_at)
        reset_landing_state(draft)


def compact(
    draft: Draft, tables: Iterable[Table], min_folders: int = MIN_FOLDERS_TO_COMPACT
) -> list[str]:
    """Compact each table with at least `min_folders` folders into one, and return their names."""
    fragmented_tables = [
        t for t in tables if len(draft.folders.get(t.name, [])) >= min_folders
    ]
    for table in fragmented_tables:
        df = draft.read(table)
        if table.sorted_by:
            draft.replace(table, df.repartitionByRange(table.sorted_by))
        else:
            draft.replace(table, df.hint("rebalance"))
    return [table.name for table in fragmented_tables]
