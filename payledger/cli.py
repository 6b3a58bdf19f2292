"""Track token payments from registered senders to registered providers."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame

from payledger.errors import PayledgerError
from payledger.functions.times import utc_now
from payledger.jobs import (
    backup,
    database_state,
    landing,
    ledger_repair,
    maintenance,
    monitoring,
    state,
    sync,
)
from payledger.jobs.database_sync import DatabaseSync
from payledger.jobs.state import state_status
from payledger.operators.blocks import BlockRange
from payledger.operators.registry import ENTRY_KEY
from payledger.operators.reports import active_leaderboard, run_health
from payledger.options import (
    add_query_parameters,
    add_settings,
    query_arguments,
    session_settings,
    get_doc_summary,
)
from payledger.plans.catalog import all_queries
from payledger.plans.deployment import PER_WALLET_SETTINGS, Deployment
from payledger.session import build_session, configured
from payledger.settings import POLL_SECONDS, Settings
from payledger.sources import schemas
from payledger.sources.database import Database
from payledger.sources.inputs import InputTables
from payledger.sources.run_log import logged_run
from payledger.sources.store import Store
from payledger.streaming import (
    confirmations,
    daemon,
    payments,
    responses,
    sessions,
    wallets,
)
from payledger.streaming.batches import read_file_stream

Options = argparse.Namespace
Command = Callable[[Deployment, Options], DataFrame | str | None]

# Stream name -> (start function, input tables, required Deployment attributes).
STREAMS = {
    "verified-payments": (
        payments.start_verified_payments,
        [schemas.TRANSFERS],
        ["read_registry"],
    ),
    "revenue-windows": (
        payments.start_revenue_windows,
        [schemas.TRANSFERS],
        ["read_registry"],
    ),
    "confirmations": (
        confirmations.start_confirmations,
        [schemas.TRANSFERS, schemas.HEAD_RESPONSES],
        ["settings"],
    ),
    "response-ingest": (
        responses.start_response_ingest,
        [schemas.TRANSFER_RESPONSES],
        ["settings"],
    ),
    "api-failure-rate": (
        responses.start_failure_rate,
        [schemas.TRANSFER_RESPONSES],
        [],
    ),
    "wallet-stats": (wallets.start_wallet_stats, [schemas.LEDGER], []),
    "silence-alerts": (wallets.start_silence_alerts, [schemas.LEDGER], []),
    "sender-sessions": (sessions.start_sender_sessions, [schemas.LEDGER], []),
}


# Modules that declare the tables appended to by sync runs or micro-batches.
TABLE_MODULES = (
    *(schemas, state, landing, sync, ledger_repair),
    *(confirmations, daemon, payments, responses, sessions, wallets),
)


def _resolve_head(data: Deployment, options: Options) -> int:
    return data.read_head() if options.head is None else options.head


def _format_block_range(blocks: BlockRange) -> str:
    if blocks.up_to_date:
        return f"Nothing to do: the cursor is at block {blocks.cursor}."
    return f"Covered blocks {blocks.from_block} to {blocks.to_block}."


def _read_input_stream(
    data: Deployment,
    options: Options,
    table: schemas.Table,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    input_dir = InputTables(data.spark, options.inbox or data.folder).path(table)
    return read_file_stream(data.spark, table, input_dir, max_batch_bytes)


def _setup(data: Deployment, options: Options) -> DataFrame:
    """Import existing state tables from the data directory and create any that are missing."""
    with data.store.transaction() as txn:
        tables = (*maintenance.STATE_TABLES, schemas.RUN_LOG)
        maintenance.load_state(txn, data, tables, copy=not options.in_place)
        maintenance.set_up(txn, options.run_time)
        data.remember_settings(txn)
    return state_status(data.store.snapshot())


def _status(data: Deployment, options: Options) -> DataFrame:
    """Show the cursor and the ledger and leaderboard row counts."""
    return state_status(data.prepared_store().snapshot())


def _land(data: Deployment, options: Options) -> str:
    """Validate new raw transfer files and load them into the typed table before a sync."""
    token = data.settings.token
    with data.prepared_store().transaction() as txn:
        raw = landing.read_new_files(
            txn, schemas.TRANSFERS, data.path(schemas.TRANSFERS), token
        )
        landed = landing.land_transfers(txn, raw, token)
        rejected = landing.quarantine_malformed(txn, landed.rows)
    return f"Landed {landed.count - rejected.count} transfers and quarantined {rejected.count}."


def _sync(data: Deployment, options: Options) -> str:
    """Record newly confirmed payments, refresh the leaderboard and advance the cursor."""
    with logged_run(data.prepared_store()) as txn:
        sync_args = (data.registry, _resolve_head(data, options), options.run_time)
        if options.source == "responses":
            result = sync.sync_responses(
                txn, data.path(schemas.TRANSFER_RESPONSES), *sync_args
            )
        elif options.source == "landed":
            result = sync.sync_transfers(
                txn, landing.read_landed_transfers(txn), *sync_args
            )
        else:
            result = sync.sync_transfer_log(
                txn, data.path(schemas.TRANSFERS), *sync_args
            )
        data.remember_settings(txn)
    return f"{_format_block_range(result.blocks)} Payments added: {result.added_count}."


def _sync_by_wallet(data: Deployment, options: Options) -> DataFrame:
    """Record payments with one cursor per wallet, updating only the providers that were paid."""
    with logged_run(data.prepared_store()) as txn:
        return sync.sync_by_wallet(txn, data.tracked, data.registry, options.run_time)


def _build_database_sync(data: Deployment, options: Options) -> DatabaseSync:
    databases = (
        Database(data.spark, url)
        for url in (options.registry_url, options.payments_url)
    )
    sources = (lambda: data.transfers, lambda: _resolve_head(data, options))
    return DatabaseSync(*databases, data.settings, *sources)


def _sync_databases(data: Deployment, options: Options) -> str:
    """Run a single sync with the registry and state stored in relational databases."""
    return _format_block_range(
        _build_database_sync(data, options).run(options.run_time)
    )


def _daemon_databases(data: Deployment, options: Options) -> None:
    """Sync the payments database at startup and then at a fixed interval."""
    _build_database_sync(data, options).serve(Event(), timedelta(seconds=options.every))


def _replay(data: Deployment, options: Options) -> str:
    """Backfill payments behind the cursor that were missed because of failed fetches."""
    with logged_run(data.prepared_store()) as txn:
        failed = sync.record_failed_ranges(txn, data.transfer_responses).rows
        added = sync.replay_ranges(
            txn, failed, data.tracked, data.registry, options.run_time
        )
    return f"Payments added: {added.count}."


def _daemon(data: Deployment, options: Options) -> str | None:
    """Sync transfer files as they arrive, with completion markers or in ascending block order."""
    sources = (data.read_registry, data.read_head)
    service = daemon.Daemon(
        data.prepared_store(), data.settings, *sources, marked=options.marked
    )
    deliveries = _read_input_stream(data, options, daemon.DELIVERIES)
    if not options.once and options.complete_through is None:
        return service.serve(deliveries, timedelta(seconds=options.every))
    counts = service.catch_up(deliveries, options.complete_through)
    return f"Payments added: {counts.added}. Too late to be booked: {counts.late}."


def _stream(data: Deployment, options: Options) -> None:
    """Run a streaming job over incoming files, writing its tables to a dedicated store."""
    start_stream, tables, required_attrs = STREAMS[options.name]
    start_stream(
        *(
            _read_input_stream(data, options, table, options.max_batch_bytes)
            for table in tables
        ),
        *(getattr(data, attr) for attr in required_attrs),
        Store(data.spark, options.to),
        None if options.once else timedelta(seconds=options.every),
    ).awaitTermination()


def _repair(data: Deployment, options: Options) -> DataFrame:
    """Lowercase all stored addresses and recompute the leaderboard."""
    if options.payments_url:
        database = Database(data.spark, options.payments_url)
        database_state.repair_address_case(database, options.run_time)
        return active_leaderboard(
            database.read(schemas.LEADERBOARD, split_by=ENTRY_KEY)
        )
    with data.prepared_store().transaction() as txn:
        maintenance.repair_address_case(txn, options.run_time)
    return active_leaderboard(data.store.snapshot().read(schemas.LEADERBOARD))


def _repair_from_log(data: Deployment, options: Options) -> DataFrame:
    """Insert, update and delete payments behind the cursor to match the transfer log."""
    with data.prepared_store().transaction() as txn:
        repair_args = (
            data.transfers,
            data.registry,
            options.first_block,
            options.run_time,
        )
        report = ledger_repair.repair_from_log(txn, *repair_args)
    return report.filter("added_rows + corrected_rows + removed_rows > 0")


def _compact(data: Deployment, options: Options) -> str:
    """Compact tables that are fragmented across many small directories."""
    members = (value for module in TABLE_MODULES for value in vars(module).values())
    tables = {
        table.name: table for table in members if isinstance(table, schemas.Table)
    }
    store = Store(data.spark, options.store) if options.store else data.prepared_store()
    with store.transaction() as txn:
        compacted = maintenance.compact(
            txn, tables.values(), max(2, options.min_folders)
        )
    return f"Rewritten: {', '.join(compacted) or 'nothing'}."


def _migrate(data: Deployment, options: Options) -> DataFrame:
    """Drop legacy state, truncate the ledger and reset the leaderboard to zero."""
    if options.payments_url:
        database = Database(data.spark, options.payments_url)
        database_state.migrate_and_reset(database, options.run_time, options.rewind)
        return database.read(schemas.GLOBAL_STATE)
    with data.prepared_store().transaction() as txn:
        maintenance.migrate_and_reset(txn, options.run_time, options.rewind)
    return state_status(data.store.snapshot())


def _backup(data: Deployment, options: Options) -> DataFrame:
    """Back up the ledger, partitioned by block range, and verify the backup."""
    with Store(data.spark, options.to).transaction() as txn:
        return backup.back_up_ledger(txn, data.ledger)


def _health(data: Deployment, options: Options) -> DataFrame:
    """Write the four health reports to a new directory and show a summary."""
    if options.payments_url:
        database = Database(data.spark, options.payments_url)
        return database_state.check_health(database, options.run_time, options.to)
    tables = (run_health(data.run_log), data.ledger, data.leaderboard)
    return monitoring.health_check(*tables, options.run_time, options.to)


def _query(data: Deployment, options: Options) -> DataFrame | None:
    """Run a named query, and show its result or write it as Parquet."""
    result = options.query(
        data.spark, data.folder, **query_arguments(options, options.query)
    )
    return result.write.parquet(options.to) if options.to else result


def _add_command(
    subparsers, name: str, run: Command, help_text: str
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(name, help=help_text, description=help_text)
    command.set_defaults(run=run, defaults=Settings())
    command.add_argument(
        "--data", required=True, help="folder of the deployment's tables"
    )
    add_settings(command)
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="payledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )

    def register(name: str, run: Command) -> argparse.ArgumentParser:
        return _add_command(subparsers, name, run, get_doc_summary(run))

    setup = register("setup", _setup)
    setup.add_argument(
        "--in-place", action="store_true", help="use the files without copying them"
    )
    register("status", _status)
    register("land", _land)
    batch_sync = register("sync", _sync)
    batch_sync.add_argument(
        "--source", choices=["log", "responses", "landed"], default="log"
    )
    wallet_sync = register("sync-by-wallet", _sync_by_wallet)
    wallet_sync.set_defaults(defaults=PER_WALLET_SETTINGS)
    db_sync = register("sync-databases", _sync_databases)
    replay = register("replay", _replay)
    service = register("daemon", _daemon)
    service.add_argument(
        "--marked", action="store_true", help="move the cursor by marks alone"
    )
    service.add_argument(
        "--complete-through",
        type=int,
        metavar="BLOCK",
        help="catch up once, with this mark",
    )
    db_service = register("daemon-databases", _daemon_databases)
    db_service.set_defaults(head=None)
    stream = register("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--max-batch-bytes", type=int, help="split a backlog into several batches"
    )
    repair = register("repair", _repair)
    log_repair = register("repair-from-log", _repair_from_log)
    log_repair.add_argument(
        "--first-block", type=int, required=True, help="where the log starts"
    )
    compact = register("compact", _compact)
    compact.add_argument(
        "--store", help="the store of a stream; default: the deployment's state"
    )
    compact.add_argument(
        "--min-folders", type=int, default=maintenance.MIN_FOLDERS_TO_COMPACT
    )
    migrate = register("migrate", _migrate)
    migrate.add_argument(
        "--rewind", action="store_true", help="also set the cursor to block 0"
    )
    back_up = register("backup", _backup)
    health = register("health", _health)

    for command in (
        setup,
        batch_sync,
        wallet_sync,
        db_sync,
        replay,
        repair,
        log_repair,
        migrate,
        health,
    ):
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="default: now",
        )
    for command in (batch_sync, db_sync):
        command.add_argument(
            "--head", type=int, help="chain height; default: the last usable poll"
        )
    for command in (db_sync, db_service):
        command.add_argument(
            "--registry-url", required=True, help="JDBC URL of the registry"
        )
        command.add_argument(
            "--payments-url", required=True, help="JDBC URL of the state"
        )
    for command in (repair, migrate, health):
        command.add_argument(
            "--payments-url", help="JDBC URL, if the state is in a database"
        )
    for command in (service, db_service, stream):
        command.add_argument(
            "--every", type=float, default=POLL_SECONDS, metavar="SECONDS"
        )
    for command in (service, stream):
        command.add_argument(
            "--inbox", help="files arrive in INBOX/TABLE.parquet/; default: DATA"
        )
        command.add_argument(
            "--once", action="store_true", help="stop after catching up"
        )
    for command in (stream, back_up, health):
        command.add_argument("--to", required=True, help="folder to write to")

    query_parser = subparsers.add_parser("query", help=get_doc_summary(_query))
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        command = _add_command(query_subparsers, name, _query, get_doc_summary(query))
        command.set_defaults(query=query)
        command.add_argument("--to", help="folder to write to")
        add_query_parameters(command, query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    if options.run is None:
        for name, query in all_queries().items():
            print(f"{name:28} {get_doc_summary(query)}")
        return 0

    spark = build_session()
    try:
        with configured(spark, session_settings(options)):
            result = options.run(
                Deployment(spark, options.data, options.defaults), options
            )
    except PayledgerError as error:
        print(f"payledger: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        (result.orderBy("place") if "place" in result.columns else result).show(
            truncate=False
        )
    elif result:
        print(result)
    return 0
