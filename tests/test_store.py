"""Tests for store transactions, the commit log and scratch directories."""

from pathlib import Path
from shutil import copytree
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from payledger.errors import ConcurrentCommit, NoSharedFolder
from payledger.jobs.maintenance import compact
from payledger.sources import scratch
from payledger.sources.schemas import Table
from payledger.sources.store import Store
from tests.rows import write_input_file, values

IDS = Table("ids", {"id": "bigint"})
COUNTS = Table(
    "tallies",
    {"id": "bigint", "n": "bigint"},
    resolve=lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
)


def test_uncommitted_writes_are_visible_only_within_transaction(spark, store):
    with store.transaction() as txn:
        txn.append(IDS, spark.range(3))
        assert values(txn.read(IDS), "id") == [0, 1, 2]
        assert values(store.snapshot().read(IDS), "id") == []
    assert values(store.snapshot().read(IDS), "id") == [0, 1, 2]


def test_previous_versions_remain_readable(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.properties["number"] = version
        assert store.latest_version() == version
    assert store.snapshot(7).properties == {"number": 7}


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.append(IDS, spark.range(3))
    copied_snapshot = Store(
        spark, copytree(tmp_path / "store", tmp_path / "copy")
    ).snapshot()
    assert all("/copy/" in file for file in copied_snapshot.read(IDS).inputFiles())
    assert values(copied_snapshot.read(IDS), "id") == [0, 1, 2]


def test_empty_transaction_does_not_commit(store):
    with store.transaction():
        pass
    assert store.latest_version() == 0


def test_first_committer_wins_between_concurrent_transactions(store):
    with pytest.raises(ConcurrentCommit), store.transaction() as slow_txn:
        slow_txn.properties["winner"] = "slow"
        with store.transaction() as fast_txn:
            fast_txn.properties["winner"] = "fast"
    assert store.snapshot().properties == {"winner": "fast"}


def test_only_compaction_rewrites_directories_and_rows_are_preserved(
    spark, store, tmp_path
):
    with store.transaction() as txn:
        txn.adopt(COUNTS, write_input_file(tmp_path, COUNTS, [{"id": 0, "n": 100}]))
        txn.append(COUNTS, spark.range(50).withColumn("n", lit(10)))
        txn.append(IDS, spark.range(3))
        for _ in range(6):
            txn.append(COUNTS, spark.range(2).withColumn("n", lit(1)))
    with store.transaction() as txn:
        assert compact(txn, [IDS, COUNTS], min_folders=4) == ["tallies"]

    for version, expected_dir_count in [(1, 8), (2, 1)]:
        snapshot = store.snapshot(version)
        assert len(snapshot.folders["tallies"]) == expected_dir_count
        assert values(snapshot.read(COUNTS), "n") == [10] * 48 + [16, 116]


def test_metrics_are_computed_from_files_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MEASURE_WAIT_SECONDS", 0)
    result = scratch.write_scratch(spark.range(5), greatest=F.max("id"))
    assert (result.count, result.measures) == (5, {"greatest": 4})


def folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_dir = folder(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        inner_dir = folder(scratch.materialize(spark.range(1)))
    assert outer_dir.is_relative_to(urlparse(scratch.get_checkpoint_dir(spark)).path)
    assert outer_dir.exists()
    assert not inner_dir.exists()


def test_new_generation_reads_and_replaces_previous_generation(spark):
    generations = scratch.Generations()
    first_df = generations.write(spark.range(2)).rows
    second_df = generations.write(first_df.selectExpr("id + 10 AS id")).rows
    assert values(second_df, "id") == [10, 11]
    assert not folder(first_df).exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(NoSharedFolder):
        scratch.get_checkpoint_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
