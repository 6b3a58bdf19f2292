"""Tests for the setup, repair, migration and backup jobs on stored tables with edge-case data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import upper

from payledger.audits.leaderboard import figure_drift
from payledger.errors import BackupMismatch
from payledger.jobs import backup, maintenance
from payledger.jobs.state import read_cursor
from payledger.sources.inputs import InputTables
from payledger.sources.schemas import LEADERBOARD, LEDGER, Table
from tests.comparing import assert_same_rows
from tests.odd_market import CURSOR, EdgeCaseDataset
from tests.rows import RUN_AT, at, write_input_file, make_payment, write_tables
from tests.small_market import (
    EXPECTED_METRICS_AT_HEAD_101,
    run,
    collect_provider_metrics,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return InputTables(
        spark, write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseDataset(2).tables())
    )


@pytest.fixture
def loaded(store, inputs):
    with store.transaction() as txn:
        maintenance.load_state(txn, inputs)
    return store


def get_single_folder(store, table) -> str:
    (folder,) = store.snapshot().folders[table.name]
    return folder


def test_setup_creates_missing_tables_and_is_idempotent(spark, store, tmp_path):
    for _ in range(2):
        with store.transaction() as txn:
            maintenance.load_state(txn, InputTables(spark, str(tmp_path / "nothing")))
            maintenance.set_up(txn, RUN_AT)
    assert store.latest_version() == 1
    assert read_cursor(store.snapshot()) == (0, RUN_AT)
    for table in (LEDGER, LEADERBOARD):
        assert (
            dict(spark.read.parquet(get_single_folder(store, table)).dtypes)
            == table.columns
        )


def test_setup_is_noop_on_initialized_store(loaded, inputs):
    with loaded.transaction() as txn:
        maintenance.load_state(txn, inputs)
        maintenance.set_up(txn, RUN_AT)
    assert loaded.latest_version() == 1
    assert read_cursor(loaded.snapshot()) == (CURSOR, None)


def test_copied_ledger_does_not_depend_on_input_files(store, inputs):
    with store.transaction() as txn:
        maintenance.load_state(txn, inputs)
    ledger_df = store.snapshot().read(LEDGER)
    assert get_single_folder(store, LEDGER).startswith(store.root)
    assert_same_rows(ledger_df.collect(), inputs.ledger.collect())


@pytest.mark.parametrize("copy", [True, False])
def test_input_file_added_after_setup_does_not_change_state(
    spark, store, tmp_path, copy
):
    write_input_file(
        tmp_path / "in puts", LEDGER, [make_payment(1, at(), "cy", "alpha")]
    )
    with store.transaction() as txn:
        maintenance.load_state(
            txn, InputTables(spark, str(tmp_path / "in puts")), copy=copy
        )
    run(store, head=100)
    write_input_file(
        tmp_path / "in puts", LEDGER, [make_payment(2, at(), "di", "alpha")]
    )
    run(store, head=101)

    assert [store.snapshot(version).read(LEDGER).count() for version in (1, 2, 3)] == [
        1,
        5,
        6,
    ]
    snapshot = store.snapshot()
    assert figure_drift(snapshot.read(LEADERBOARD), snapshot.read(LEDGER)).count() == 0


def test_repair_lowercases_addresses_and_preserves_other_ledger_columns(loaded, inputs):
    expected = [
        row.asDict()
        | {column: row[column].lower() for column in ("from_address", "to_address")}
        for row in inputs.ledger.collect()
    ]
    with loaded.transaction() as txn:
        maintenance.repair_address_case(txn, RUN_AT)
    snapshot = loaded.snapshot()
    assert_same_rows(
        snapshot.read(LEDGER).collect(), [row.values() for row in expected]
    )

    recipient_wallets = {row["to_address"] for row in expected}
    for row in snapshot.read(LEADERBOARD).collect():
        assert row.wallet_address == row.wallet_address.lower()
        assert row.updated_at == (
            RUN_AT if row.wallet_address in recipient_wallets else None
        )


def test_migration_drops_legacy_state_and_preserves_cursor(spark, loaded, inputs):
    with loaded.transaction() as txn:
        txn.append(Table("tracker_state", {"id": "bigint"}), spark.range(1))
    for _ in range(2):
        with loaded.transaction() as txn:
            maintenance.migrate_and_reset(txn, RUN_AT)
    assert set(loaded.snapshot().folders) == {"ledger", "leaderboard"}
    assert spark.read.parquet(get_single_folder(loaded, LEADERBOARD)).columns == list(
        LEADERBOARD.columns
    )
    assert spark.read.parquet(get_single_folder(loaded, LEDGER)).count() == 0
    assert read_cursor(loaded.snapshot()).block == CURSOR
    assert inputs.ledger.count() == 500


def test_run_after_rewind_reprocesses_all_payments(store):
    run(store, head=101)
    with store.transaction() as txn:
        maintenance.migrate_and_reset(txn, RUN_AT, rewind=True)
    assert run(store, head=101).added_count == 5
    assert (
        collect_provider_metrics(store.snapshot().read(LEADERBOARD))
        == EXPECTED_METRICS_AT_HEAD_101
    )


def test_repeated_backup_to_same_destination_does_not_duplicate_rows(store, inputs):
    manifests = []
    for _ in range(2):
        with store.transaction() as txn:
            manifests.append(
                sorted(backup.back_up_ledger(txn, inputs.ledger).collect())
            )
    assert manifests[0] == manifests[1]
    backup_df = LEDGER.conform(store.snapshot().read(backup.LEDGER_BACKUP))
    assert_same_rows(backup_df.collect(), inputs.ledger.collect())

    backup_dir = Path(urlparse(get_single_folder(store, backup.LEDGER_BACKUP)).path)
    expected_partitions = {f"block_bucket={row.block_bucket}" for row in manifests[0]}
    assert {
        child.name for child in backup_dir.iterdir() if child.is_dir()
    } == expected_partitions


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("block_number >= 0"),
        lambda df: df.withColumn("from_name", upper("from_name")),
        lambda df: df.toDF(*df.columns[:-2], "updated_at", "created_at"),
    ],
    ids=["a lost bucket", "a changed name", "a value swapped with a null"],
)
def test_corrupted_backup_fails_verification(inputs, damage):
    manifest_df = backup.build_backup_manifest(
        backup.with_block_bucket(damage(inputs.ledger))
    )
    with pytest.raises(BackupMismatch):
        backup.verify_backup(manifest_df, inputs.ledger)
