"""Builders for small test corpora. All text, including malformed or offensive text, is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payledger.llm.statements import load_sql
from tests.comparing import SPARK_TYPE_NAMES, assert_same_rows

SYLLABLES = ["ba", "ne", "lo", "tur", "mi", "sa", "ren", "do", "ki", "val", "po", "est"]
STOP_WORDS = ["the", "of", "and", "a", "to", "in"]

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = [
    "key",
    "_key_hash",
    "match",
    "c0",
    "words",
    "block",
    "node",
    "ticket",
    "a.b",
    "x y",
]


def words(seed: object, word_count: int) -> list[str]:
    rng = Random(str(seed))
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(word_count)
    ]


def make_prose(seed: object, word_count: int = 60) -> str:
    """Generate clean text of `word_count` words, with one sentence per line."""
    tokens = words(seed, word_count)
    return "\n".join(
        " ".join(tokens[n : n + 15]).capitalize() + "."
        for n in range(0, word_count, 15)
    )


def numbered_words(prefix: str, first: int, last: int) -> str:
    """Return a string of distinct numbered words, so that overlaps can be computed by hand."""
    return " ".join(f"{prefix}{number}" for number in range(first, last + 1))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r"),
    (904, "\n\n"),
    (905, "ÉCOLE École école İ ΟΔΟΣ 漢字\u00a0かな\u2003😀 \x00\x1c\x85 end"),
    (906, "x" * 70_000),
    (907, make_prose("very long", 60_000)),
    (None, make_prose("no id")),
    (None, make_prose("no id either")),
    (None, None),
    (908, make_prose("repeated row")),
    (908, make_prose("repeated row")),
    (909, make_prose("reused id")),
    (909, make_prose("reused id, other text")),
    (-(2**63), make_prose("least id")),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) tuples."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_columns`, each with its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMNS, *extra_columns]}
    )


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that `rows` is non-empty and that `CLASHING_COLUMNS` are unchanged in every row."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: Path
) -> None:
    """Assert that `result` matches the reference query's types and rows, ignoring extra columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_sql(query_name))
        dtypes = [str(dtype).lower() for dtype in expected.types]
        actual = result.select(*expected.columns)
        assert [dtype for _, dtype in actual.dtypes] == [
            SPARK_TYPE_NAMES.get(t, t) for t in dtypes
        ]
        assert_same_rows(actual.collect(), expected.fetchall())
