"""Intermediate tables in the folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts a plan's lineage and outlives any executor. Unlike a cached or checkpointed
one it also tells the optimizer its true size, so the next join is broadcast if and only if it fits.
"""

import atexit
import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payledger.errors import NoSharedFolder
from payledger.sources.files import HadoopFiles

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# A busy session may drop the observed metrics event. On timeout, recompute them from the files.
MEASURE_WAIT_SECONDS = 60
# For tables that are mostly hex hashes and addresses, which the default codec cannot compress.
HEX_CODEC = "zstd"

_lock = Lock()
_process_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame backed by the written files, with the write's row count and metrics."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]


def _is_observation_ready(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + MEASURE_WAIT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False


def write_table(
    rows: DataFrame, path: str, codec: str | None = None, **measures: Column
) -> WriteResult:
    """Write rows to a new folder, evaluating the aggregates in `measures` in the same pass."""
    observation = Observation()
    measures["row_count"] = F.count("*")
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    rows.observe(observation, *agg_exprs).write.parquet(path, compression=codec)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if _is_observation_ready(observation):
        metrics = dict(observation.get)
    else:
        metrics = written_df.agg(*agg_exprs).first().asDict()
    return WriteResult(written_df, metrics.pop("row_count"), metrics)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise NoSharedFolder(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_process_folder(spark: SparkSession) -> str:
    """Return this process's checkpoint subfolder, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if checkpoint_dir not in _process_folders:
            _process_folders[checkpoint_dir] = (
                f"{checkpoint_dir}/payledger-{uuid4().hex}"
            )
            atexit.register(
                _remove_at_exit, HadoopFiles(spark), _process_folders[checkpoint_dir]
            )
        return _process_folders[checkpoint_dir]


def _remove_at_exit(files: HadoopFiles, folder: str) -> None:
    # The JVM may have already shut down.
    with suppress(Py4JError, ConnectionError):
        files.remove(folder)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or the process exits."""
    path = f"{_get_process_folder(spark)}/{purpose}-{uuid4().hex}"
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created within the block and delete them on exit."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        files = HadoopFiles(spark)
        for folder in created_folders:
            files.remove(folder)


def write_scratch(
    rows: DataFrame, codec: str | None = None, **measures: Column
) -> WriteResult:
    """Write rows to a scratch table and return them with their count and any requested metrics."""
    return write_table(
        rows, new_scratch_folder(rows.sparkSession, "table"), codec=codec, **measures
    )


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back to avoid recomputation."""
    return write_scratch(rows, codec).rows


class Generations:
    """The successive states of an iterative job. Each write deletes the previous state."""

    def __init__(self) -> None:
        self._current: str | None = None

    def write(self, rows: DataFrame, **measures: Column) -> WriteResult:
        """Write the next state, which may be computed from the current one."""
        previous_path, self._current = self._current, new_scratch_folder(
            rows.sparkSession, "generation"
        )
        result = write_table(rows, self._current, **measures)
        if previous_path:
            HadoopFiles(rows.sparkSession).remove(previous_path)
        return result
