"""Tests that compare approximate results with exact results."""

from math import ceil, floor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from payledger.analytics import hash_filter
from tests.comparing import connect_duckdb
from tests.odd_market import EdgeCaseDataset
from tests.rows import write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseDataset(4).tables())


def pair_with_exact_results(result_df, sql: str, data_dir: str) -> list[tuple]:
    """Pair each result row with its exact DuckDB values, using the first column as the join key."""
    with connect_duckdb(data_dir) as connection:
        exact_by_key = {
            key: exact_values for key, *exact_values in connection.sql(sql).fetchall()
        }
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == sorted(exact_by_key)
    return [(row, *exact_by_key[row[0]]) for row in rows]


def test_hash_filter_uses_under_four_bytes_per_hash(spark, store):
    hashes_df = spark.range(200_000).selectExpr(
        "id < 100000 AS stored", "md5(string(id)) AS tx_hash"
    )
    with store.transaction() as txn:
        hash_filter.write_hash_filter(txn, hashes_df.filter("stored"))
    snapshot = store.snapshot()
    files = snapshot.read(hash_filter.HASH_FILTER).inputFiles()
    assert sum(Path(urlparse(file).path).stat().st_size for file in files) < 4 * 100_000
    positive_count = (
        hash_filter.probe_hash_filter(snapshot, hashes_df)
        .filter("maybe_stored")
        .count()
    )
    assert 100_000 <= positive_count < 100_300
