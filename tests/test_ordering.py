"""Compare ordering operators with a Python reference, using a hot key that spans partitions."""

from collections import defaultdict
from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from payledger.operators import ordering
from payledger.session import configured
from payledger.sources.schemas import Table
from tests.rows import make_df, values
from tests.sessions import WIDE_CLUSTER_CONFIG

NUMBERS = Table(
    "numbers", {"id": "bigint", "key": "string", "value": "bigint", "rare": "bigint"}
)


@pytest.fixture(autouse=True, params=["1", "11"], ids=["one slice", "many slices"])
def slices(request, spark):
    with configured(
        spark, {**WIDE_CLUSTER_CONFIG, "spark.sql.shuffle.partitions": request.param}
    ):
        yield int(request.param)


@pytest.fixture(scope="module")
def numbers():
    rng = Random(0)
    return [
        {
            "id": row_id,
            "key": "m" if rng.random() < 0.6 else rng.choice("abcxyz"),
            "value": rng.randint(-5, 20),
            "rare": rng.randint(0, 99) if rng.random() < 0.03 else None,
        }
        for row_id in range(300)
    ]


def test_running_aggregates_cover_exactly_the_preceding_rows_in_group(spark, numbers):
    expected, values_by_key = [], defaultdict(list)
    for row in sorted(numbers, key=lambda row: (-row["value"], row["id"])):
        preceding = values_by_key[row["key"]]
        last = preceding[-1] if preceding else None
        expected.append((row["id"], sum(preceding), max(preceding, default=None), last))
        if row["rare"] is not None:
            preceding.append(row["rare"])

    result = ordering.with_running_aggregates(
        make_df(spark, NUMBERS, numbers),
        "key",
        [desc("value"), "id"],
        total=ordering.preceding_sum(col("rare")),
        greatest=ordering.preceding_max(col("rare")),
        last=ordering.preceding_last(col("rare")),
    )
    assert values(result, "id", "total", "greatest", "last") == sorted(expected)


def test_hot_key_is_split_into_balanced_partitions(spark, numbers, slices):
    result = ordering.with_row_number(make_df(spark, NUMBERS, numbers), ["id"], "key")
    sizes = values(
        spark.read.parquet(*result.inputFiles()).groupBy("_slice").count(), "count"
    )
    assert len(sizes) == slices
    assert max(sizes) <= 1.5 * len(numbers) / slices


def test_global_row_numbers_have_no_gaps(spark, numbers):
    sorted_rows = sorted(numbers, key=lambda row: (row["value"], -row["id"]))
    result = ordering.with_row_number(
        make_df(spark, NUMBERS, numbers), ["value", desc("id")]
    )
    assert values(result, "place", "id") == [
        (n, row["id"]) for n, row in enumerate(sorted_rows, 1)
    ]


def test_equal_values_share_a_rank(spark, numbers):
    def rank(row):
        return 1 + sum(
            r["key"] == row["key"] and r["value"] > row["value"] for r in numbers
        )

    result = ordering.with_rank(make_df(spark, NUMBERS, numbers), "key", "value")
    assert values(result, "id", "place") == [(row["id"], rank(row)) for row in numbers]


def test_exact_quantiles_use_nearest_rank(spark, numbers):
    probabilities = {
        "median": Fraction(1, 2),
        "high": Fraction(95, 100),
        "most": Fraction(1),
    }
    expected = []
    for key in sorted({row["key"] for row in numbers}):
        group = sorted(row["value"] for row in numbers if row["key"] == key)
        quantiles = [group[ceil(p * len(group)) - 1] for p in probabilities.values()]
        expected.append((key, len(group), *quantiles))

    result = ordering.exact_quantiles(
        make_df(spark, NUMBERS, numbers), "key", "value", **probabilities
    )
    assert values(result, "key", "row_count", *probabilities) == expected


def test_row_number_handles_empty_input(spark):
    assert (
        ordering.with_row_number(make_df(spark, NUMBERS, []), ["id"], "key").count()
        == 0
    )
