"""End-to-end CLI tests covering the lifecycle of a small deployment."""

from pathlib import Path
from uuid import uuid4

import pytest

from payledger import cli
from payledger.jobs.state import read_cursor
from payledger.plans.catalog import all_queries
from payledger.plans.deployment import Deployment
from payledger.sources.schemas import ENTRIES, HEAD_RESPONSES, LEDGER, NOTES, TRANSFERS
from payledger.sources.store import Store
from payledger.streaming.payments import LIVE_PAYMENTS
from tests.rows import (
    RUN_AT,
    address,
    at,
    write_input_file,
    head,
    make_transfer,
    upper,
    values,
    write_tables,
)
from tests.small_market import (
    EXPECTED_METRICS_AT_HEAD_101,
    ENTRY_ROWS,
    NOTE_ROWS,
    TRANSFER_ROWS,
    collect_provider_metrics,
)


@pytest.fixture
def data_dir(tmp_path):
    tables = {ENTRIES: ENTRY_ROWS, NOTES: NOTE_ROWS, TRANSFERS: TRANSFER_ROWS}
    return write_tables(tmp_path / "data", {**tables, HEAD_RESPONSES: [head(1, 100)]})


@pytest.fixture
def command(spark, data_dir, capsys, monkeypatch):
    """Provide a helper that runs a CLI command, checks its exit status and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line: str, status: int = 0) -> str:
        assert cli.main([*command_line.split(), "--data", data_dir]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_jobs_and_queries_share_state(spark, command, data_dir, tmp_path):
    assert "run the setup first" in command("sync", status=1)
    command("setup")
    assert "Landed 12 transfers and quarantined 1." in command("land")
    assert "no entry 'lab'" in command("sync --namespace grid.lab", status=1)
    assert "blocks 1 to 90. Payments added: 4." in command("sync")
    assert "Nothing to do" in command("sync")
    command("sync --source landed --safety-buffer 9 --run-time 2025-05-01T02:00+02:00")

    deployment = Deployment(spark, data_dir)
    assert read_cursor(deployment.store.snapshot()) == (91, RUN_AT)
    assert "ledger" in command("compact --min-folders 2")
    assert "5.000000" in command("repair")
    command(f"query leaderboard_report --to {tmp_path}/report")
    assert (
        collect_provider_metrics(spark.read.parquet(f"{tmp_path}/report"))
        == EXPECTED_METRICS_AT_HEAD_101
    )
    assert "6.750001" in command(f"backup --to {tmp_path}/backup")
    command(f"health --to {tmp_path}/health")
    run_health_df = spark.read.parquet(f"{tmp_path}/health/run_health")
    assert values(run_health_df, "total_runs", "failed_runs") == [(4, 1)]

    command("migrate --rewind")
    assert read_cursor(deployment.store.snapshot()).block == 0


def test_streams_read_from_deployment_directories(spark, command, data_dir, tmp_path):
    command("setup")
    command("daemon --once")
    assert values(Deployment(spark, data_dir).ledger, "block_number") == [
        10,
        20,
        30,
        90,
    ]
    command(f"stream verified-payments --once --to {tmp_path}/live")
    live_payments_df = Store(spark, f"{tmp_path}/live").snapshot().read(LIVE_PAYMENTS)
    assert values(live_payments_df, "seq") == [1, 2, 3, 4, 12, 13]


def test_daemon_respects_completeness_markers_and_repair_backfills_late_transfers(
    spark, command, data_dir
):
    command("setup")
    assert "Payments added: 2." in command("daemon --complete-through 30")
    write_input_file(Path(data_dir), TRANSFERS, [make_transfer(20, 15, "ann", "alpha")])
    assert "added: 0. Too late to be booked: 1." in command("daemon --once")
    assert "Payments added: 2." in command("daemon --complete-through 500")
    command("repair-from-log --first-block 1")
    assert values(Deployment(spark, data_dir).ledger, "block_number") == [
        10,
        15,
        20,
        30,
        90,
    ]


def test_queries_apply_settings_and_query_specific_parameters(spark, command, data_dir):
    def run_query(query_args: str, *columns: str) -> list:
        command(f"query {query_args} --to {data_dir}/{(output_name := uuid4().hex)}")
        return values(spark.read.parquet(f"{data_dir}/{output_name}"), *columns)

    def write_transfer(seq: int, block: int) -> None:
        row = make_transfer(
            seq, block, "ann", "elsewhere", 2_000_000, contract_address="0xOther"
        )
        write_input_file(Path(data_dir), TRANSFERS, [row])

    write_transfer(20, 97)
    settings = "--token 0xother --namespace grid.node --safety-buffer 3"
    command("setup")
    assert run_query("run_summary", "to_block", "inserted_rows") == [(90, 4)]
    assert run_query(f"run_summary {settings}", "to_block", "inserted_rows") == [
        (97, 1)
    ]

    command(f"sync {settings}")
    write_transfer(21, 40)
    findings = run_query(
        "ledger_reconciliation --first-block 1", "finding", "expected_block"
    )
    assert findings == [("missing", 40)]
    stale_query = f"stale_providers --checked-at {at(hours=100).isoformat()} --hours"
    assert [run_query(f"{stale_query} {hours}", "age_seconds") for hours in (2, 3)] == [
        [10_800],
        [],
    ]
    assert run_query("stale_providers", "provider_id") == ["elsewhere.node"]
    wallet_query = f"single_wallet_stats --wallets {upper(address('elsewhere'))}"
    assert run_query(wallet_query, "total_usdc_received") == [2]


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_starts_with_empty_input_directories(command, tmp_path, name):
    for table in cli.STREAMS[name][1]:
        (tmp_path / f"inbox/{table.name}.parquet").mkdir(parents=True)
    command(f"stream {name} --once --inbox {tmp_path}/inbox --to {tmp_path}/out")


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
