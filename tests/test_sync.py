"""Tests for the sync job against a small dataset with hand-calculated expected metrics."""

import os
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from payledger.errors import NamespaceNotFound
from payledger.jobs import landing, sync
from payledger.jobs.state import WALLET_STATS, read_cursor
from payledger.sources import schemas
from payledger.sources.files import escape_glob
from payledger.sources.run_log import logged_run
from payledger.sources.schemas import LEADERBOARD, LEDGER, TRANSFER_RESPONSES, TRANSFERS
from payledger.sources.scratch import write_table
from payledger.sources.store import Store
from tests.rows import (
    RUN_AT,
    TOKEN,
    address,
    make_response,
    at,
    make_response_body,
    write_input_file,
    make_df,
    make_note,
    make_transfer,
    values,
)
from tests.small_market import (
    EXPECTED_METRICS_AT_HEAD_100,
    EXPECTED_METRICS_AT_HEAD_101,
    NOTE_ROWS,
    TRANSFER_ROWS,
    registry,
    run,
    collect_provider_metrics,
    tracked,
)


def test_payment_is_added_to_ledger_after_ten_confirmations(spark, store):
    assert run(store, head=100).added_count == 4
    first = store.snapshot()
    assert read_cursor(first) == (90, RUN_AT)
    assert (
        collect_provider_metrics(first.read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_100
    )

    for stale_head in (100, 50):
        assert run(store, head=stale_head).blocks.up_to_date
    assert store.latest_version() == first.version

    assert values(run(store, head=101).added, "block_number", "value_usdc") == [(91, 3)]
    second = store.snapshot()
    assert (
        collect_provider_metrics(second.read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )
    assert second.read(LEDGER).count() == 5
    rejected_df = second.read(schemas.REJECTED_TRANSFERS)
    assert values(rejected_df, "seq", "raw_value", "reject_reason") == [
        (11, "1.5", "amount")
    ]
    assert values(second.read(schemas.REJECTED_WALLETS), "provider_id") == ["idle.node"]


@settings(max_examples=3, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    heads=st.lists(st.integers(15, 100), min_size=1, max_size=2),
    transfers=st.permutations(TRANSFER_ROWS * 2),
)
def test_metrics_are_independent_of_run_boundaries_row_order_and_duplicates(
    spark, tmp_path_factory, heads, transfers
):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    for head in [*heads, 101]:
        run(store, head, transfers)
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )


def test_cursor_advances_past_duplicate_tx_hash_in_later_block(store):
    run(store, head=101)
    duplicate_transfer = {**TRANSFER_ROWS[0], "seq": 50, "block_number": "150"}
    assert run(store, 200, [duplicate_transfer]).added_count == 0
    assert read_cursor(store.snapshot()).block == 190


def test_any_write_failure_rolls_back_the_run(store, monkeypatch):
    run(store, head=100)
    for table in (LEDGER, LEADERBOARD, schemas.REJECTED_TRANSFERS):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(
                "payledger.sources.store.write_table", make_write_failing_after(table)
            )
            run(store, head=101)
        assert store.latest_version() == 1
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_100
    )

    assert run(store, head=101).added_count == 1
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )


def make_write_failing_after(table):
    def failing_write(df, path, **metrics):
        written = write_table(df, path, **metrics)
        if f"/{table.name}/" in path:
            raise OSError("disk full")
        return written

    return failing_write


def test_missing_namespace_raises_without_committing(store):
    with pytest.raises(NamespaceNotFound):
        run(store, head=100, namespace="grid.lab")
    assert store.latest_version() == 0


def test_existing_provider_keeps_original_wallet(store):
    run(store, head=101)
    updated_notes = [
        make_note("alpha.grid.hub", "~wallet", address("new")),
        *NOTE_ROWS[1:],
    ]
    result = run(
        store, 200, [make_transfer(20, 150, "ann", "new")], notes=updated_notes
    )
    assert values(result.added, "provider_entry_name") == ["alpha.grid.hub"]
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )


def test_sync_after_landing_overlapping_batches_matches_direct_sync(spark, store):
    with store.transaction() as txn:
        for batch in (TRANSFER_ROWS[:4], TRANSFER_ROWS):
            landing.land_transfers(txn, make_df(spark, TRANSFERS, batch), TOKEN)
        sync.sync_transfers(
            txn, landing.read_landed_transfers(txn), registry(spark), 101, RUN_AT
        )
    assert values(landing.landing_report(store.snapshot()), "seq") == list(range(1, 14))
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )


def test_run_scans_new_files_once_and_skips_processed_files(
    spark, store, tmp_path, monkeypatch
):
    scanned_files = []

    def write_spy(df, path, **metrics):
        is_listing = "modified" in df.columns
        scanned_files.extend(
            f for f in df.inputFiles() if "transfers.parquet" in f and not is_listing
        )
        return write_table(df, path, **metrics)

    for module in ("scratch", "store"):
        monkeypatch.setattr(f"payledger.sources.{module}.write_table", write_spy)
    for rows, head in [(TRANSFER_ROWS[:-1], 40), (TRANSFER_ROWS[-1:], 101)]:
        log_dir = write_input_file(tmp_path / "odd [name] %20", TRANSFERS, rows)
        with logged_run(store) as txn:
            sync.sync_transfer_log(
                txn, escape_glob(log_dir), registry(spark), head, RUN_AT
            )
        corrupt_files(log_dir)
    assert len(scanned_files) == len(set(scanned_files)) == 2
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )


def corrupt_files(directory: str) -> None:
    """Zero out every file, preserving size and timestamps so the file listing is unchanged."""
    for file in Path(directory).iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_responses_are_parsed_once_and_unconfirmed_transfers_stay_pending(
    spark, store, tmp_path
):
    body = make_response_body(
        row for row in TRANSFER_ROWS if row["contract_address"] == TOKEN
    )
    batches = [
        (
            40,
            [make_response(1, body), make_response(2, body, wallet=address("shared"))],
        ),
        (101, [make_response(3, None, attempt=2)]),
    ]
    for head, responses in batches:
        responses_dir = write_input_file(tmp_path, TRANSFER_RESPONSES, responses)
        with logged_run(store) as txn:
            sync.sync_responses(txn, responses_dir, registry(spark), head, RUN_AT)
        corrupt_files(responses_dir)
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )
    assert store.snapshot().read(schemas.FAILED_RANGES).count() == 0


def test_run_writes_stats_only_for_wallets_with_new_payments(spark, store):
    for head in (100, 101):
        run(store, head)
    latest_df = WALLET_STATS.read(
        spark, store.snapshot().folders[WALLET_STATS.name][-1]
    )
    assert values(latest_df, "wallet_address", "transaction_count") == [
        (address("shared"), 1)
    ]


def test_failed_fetch_is_recorded_and_replayed_idempotently(spark, store, tmp_path):
    responses = [
        make_response(
            1,
            make_response_body(
                row for row in TRANSFER_ROWS if row["contract_address"] == TOKEN
            ),
        ),
        make_response(2, None, wallet=address("shared"), http_status=503),
    ]
    with logged_run(store) as txn:
        responses_dir = write_input_file(tmp_path, TRANSFER_RESPONSES, responses)
        assert (
            sync.sync_responses(
                txn, responses_dir, registry(spark), 100, RUN_AT
            ).added_count
            == 3
        )
    failed_df = store.snapshot().read(schemas.FAILED_RANGES)
    assert values(failed_df, "wallet", "last_outcome") == [
        (address("shared"), "http_error")
    ]

    for expected_count in (1, 0):
        with logged_run(store) as txn:
            added = sync.replay_ranges(
                txn, failed_df, tracked(spark), registry(spark), at(days=90)
            )
        assert added.count == expected_count
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_100
    )
    assert read_cursor(store.snapshot()) == (90, RUN_AT)


def test_failed_range_is_retained_until_same_request_succeeds(spark, store):
    batches = [
        [make_response(1, None, to_block=10), make_response(2, None, to_block=20)],
        [make_response(3, make_response_body([]), to_block=20)],
    ]
    with store.transaction() as txn:
        for responses in batches:
            failed = sync.record_failed_ranges(
                txn, make_df(spark, TRANSFER_RESPONSES, responses)
            )
    assert values(failed.rows, "to_block") == [10]


def test_sync_by_wallet_upserts_only_providers_with_new_payments(spark, store):
    def run_by_wallet(transfers):
        with logged_run(store) as txn:
            accounts = registry(spark, sender_prefix="")
            upserted_df = sync.sync_by_wallet(
                txn, tracked(spark, transfers), accounts, RUN_AT
            )
        return values(upserted_df, "provider_id", "inserted")

    assert run_by_wallet(TRANSFER_ROWS[:-1]) == [
        ("alpha.node", True),
        ("beta.node", True),
        ("gamma.node", True),
    ]
    transfers_between_cursors = [
        make_transfer(20, 50, "bob", "alpha"),
        make_transfer(21, 50, "bob", "shared"),
    ]
    assert run_by_wallet(transfers_between_cursors) == [
        ("beta.node", False),
        ("gamma.node", False),
    ]
    assert collect_provider_metrics(store.snapshot().read(LEADERBOARD)) == {
        "alpha.grid.hub": (Decimal("5.750001"), 4, 3),
        "beta.grid.hub": (Decimal("2.000001"), 2, 2),
        "gamma.grid.hub": (Decimal("2.000001"), 2, 2),
    }
