"""Jobs for deployments backed by relational databases, each run on its own temporary tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from payledger.errors import InjectedFailure
from payledger.functions.numbers import or_zero, sum_amounts
from payledger.jobs import database_state
from payledger.jobs.database_state import RUN_COUNTERS, load_tables
from payledger.jobs.database_sync import DatabaseSync
from payledger.jobs.maintenance import STATE_TABLES
from payledger.operators.joins import combine_summaries, union_by_name
from payledger.operators.payments import LEDGER_ADDRESS_COLUMNS
from payledger.operators.registry import ENTRY_KEY
from payledger.plans.deployment import RUN_TIME, Deployment
from payledger.session import run_concurrently
from payledger.settings import POLL_SECONDS
from payledger.sources.database import Database
from payledger.sources.schemas import (
    ENTRIES,
    GLOBAL_STATE,
    LEADERBOARD,
    LEDGER,
    NOTES,
    Table,
)
from payledger.sources.scratch import materialize, new_scratch_folder
from payledger.sources.trial_database import trial_database

REGISTRY_URL_SETTING = "spark.payledger.registryUrl"
PAYMENTS_URL_SETTING = "spark.payledger.paymentsUrl"


@contextmanager
def _temporary_deployment(
    data: Deployment, state: Sequence[Table]
) -> Iterator[DatabaseSync]:
    with (
        trial_database(data.spark, REGISTRY_URL_SETTING) as registry_db,
        trial_database(data.spark, PAYMENTS_URL_SETTING) as payments_db,
    ):
        run_concurrently(
            data.spark,
            lambda: load_tables(registry_db, data, (ENTRIES, NOTES)),
            lambda: load_tables(payments_db, data, state),
        )
        sources = (lambda: data.transfers, data.read_head)
        yield DatabaseSync(registry_db, payments_db, data.settings, *sources)


def sync_with_databases(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Run one sync against the registry and payments databases and return the new leaderboard."""
    with _temporary_deployment(Deployment(spark, data_dir), STATE_TABLES) as job:
        job.run(run_at)
        return materialize(job.payments.read(LEADERBOARD, split_by=ENTRY_KEY))


def _read_state_summary(payments_db: Database, checked_at: datetime) -> DataFrame:
    mixed_case_filter = " OR ".join(
        f'"{name}" <> LOWER("{name}")' for name in LEDGER_ADDRESS_COLUMNS
    )
    with payments_db.transaction() as transaction:
        ledger_count = transaction.count(payments_db.name(LEDGER))
        mixed_case_count = transaction.count(
            payments_db.name(LEDGER), mixed_case_filter
        )
    report_dir = new_scratch_folder(payments_db.spark, "health")
    metrics = combine_summaries(
        database_state.check_health(payments_db, checked_at, report_dir),
        database_state.read_run_counters(payments_db).select("successful_runs"),
        payments_db.read(GLOBAL_STATE).agg(
            F.max("last_processed_block").alias("cursor_block")
        ),
        payments_db.read(LEADERBOARD, ENTRY_KEY).agg(
            sum_amounts("total_usdc_received").alias("board_total")
        ),
    )
    return metrics.select(
        lit(ledger_count).cast("bigint").alias("ledger_rows"),
        lit(mixed_case_count).cast("bigint").alias("mixed_case_rows"),
        or_zero("cursor_block").alias("cursor_block"),
        *("board_total", "total_runs", "successful_runs", "failed_runs", "last_error"),
        *("newest_tx_hash", "provider_count", "top_provider", "stale_count"),
    )


def operate_database_deployment(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Run a repair, a failed sync, two successful syncs and a migration on a database deployment.

    Returns state and health metrics read back after the initial load and after each stage.
    """
    with _temporary_deployment(
        Deployment(spark, data_dir), (*STATE_TABLES, RUN_COUNTERS)
    ) as job:

        def simulate_failed_run(stage_time: datetime) -> None:
            with suppress(InjectedFailure), job.uncommitted_run(stage_time):
                raise InjectedFailure("connection lost")

        repair = partial(database_state.repair_address_case, job.payments)
        migrate = partial(database_state.migrate_and_reset, job.payments)
        summaries = []
        for stage_no, stage in enumerate(
            [None, repair, simulate_failed_run, job.run, job.run, migrate]
        ):
            stage_time = run_at + timedelta(seconds=stage_no * POLL_SECONDS)
            if stage:
                stage(stage_time)
            summary = _read_state_summary(job.payments, stage_time)
            summaries.append(
                materialize(summary.select(lit(stage_no).alias("stage_no"), "*"))
            )
        return union_by_name(*summaries)
