"""Tests for corpus queries: reference SQL parity, query plans and recovery from shuffle loss."""

import re

import pytest

from payledger.llm import __main__ as command_line
from payledger.llm import frames, queries
from payledger.sources import scratch
from tests.llm.corpus import assert_matches_reference_sql
from tests.test_recovery import losing_shuffle_output

QUERIES_WITH_SQL = {
    "benchmark_contamination": queries.benchmark_contamination,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "common_line_removal": queries.common_line_removal,
    "base_quality_measures": queries.quality_verdicts,
    "fitting_url_rules": queries.url_verdicts,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_reference_sql(
        QUERIES_WITH_SQL[name](spark, str(data_dir)), name, data_dir
    )


def test_cli_writes_query_result(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    name = "common_line_removal"
    data_dir = data_root / "sf0.001"
    path = str(tmp_path / "result")
    command_line.main([name, "--data", str(data_dir), "--to", path])
    assert_matches_reference_sql(spark.read.parquet(path), name, data_dir)


@pytest.mark.parametrize("name", ["near_duplicate_groups", "common_line_removal"])
def test_stage_retries_do_not_change_results(spark, wide_cluster, data_root, name):
    data_dir = data_root / "sf0.001"
    with losing_shuffle_output(spark):
        assert_matches_reference_sql(
            QUERIES_WITH_SQL[name](spark, str(data_dir)), name, data_dir
        )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.common_line_removal]
)
def test_plans_avoid_python_udfs_and_nested_loop_joins(
    spark, data_root, monkeypatch, query
):
    dfs = []
    original_write_table = scratch.write_table

    def record_write(rows, path, **metrics):
        dfs.append(rows)
        return original_write_table(rows, path, **metrics)

    for module in (scratch, frames):
        monkeypatch.setattr(module, "write_table", record_write)
    dfs.append(query(spark, str(data_root / "sf0.001")))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert len(dfs) > 2 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )
