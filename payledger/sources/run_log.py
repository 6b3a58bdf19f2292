"""A store's run log, written outside transactions so that failed runs are also recorded."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.times import utc_now
from payledger.sources.schemas import RUN_LOG
from payledger.sources.store import Draft, Snapshot, Store


def _log_folder(store: Store) -> str:
    return f"{store.root}/runs"


@contextmanager
def logged_run(store: Store) -> Iterator[Draft]:
    """Open a transaction and log its start, end and any error. A killed run logs only its start."""
    run_id = time.time_ns()

    def log_event(event: str, **fields: str | None) -> None:
        line = json.dumps({"run_id": run_id, event: utc_now().isoformat(), **fields})
        store.files.publish_text(f"{_log_folder(store)}/{run_id}-{event}.json", line)

    log_event("started_at")
    try:
        with store.transaction() as draft:
            yield draft
    except Exception as error:
        log_event("finished_at", error_message=str(error))
        raise
    log_event("finished_at")


def read_run_log(state: Snapshot) -> DataFrame:
    """Return one row per run, combining runs imported at store setup with those logged since."""
    imported_runs_df = state.read(RUN_LOG)
    folder = _log_folder(state.store)
    if not state.store.files.exists(folder):
        return imported_runs_df
    events_df = state.spark.read.schema(RUN_LOG.ddl).json(folder)
    agg_exprs = [
        F.max(name).alias(name) for name in RUN_LOG.columns if name != "run_id"
    ]
    return events_df.groupBy("run_id").agg(*agg_exprs).unionByName(imported_runs_df)
