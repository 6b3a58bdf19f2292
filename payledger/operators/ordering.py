"""Ordered computations over groups of any size, up to a whole table.

A window function processes each group in a single task. `with_running_aggregates` instead uses
range partitioning to split large groups into evenly sized sorted partitions (slices). Each slice is
processed independently, then combined with a broadcast summary of the preceding slices that has at
most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from payledger.functions.numbers import or_zero
from payledger.operators.joins import Keys, normalize_keys, lookup_join
from payledger.sources.scratch import write_scratch

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of preceding values, or zero if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum preceding value, or null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def preceding_last(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value."""
    indexed_value = when(
        value.isNotNull(), struct("_slice", "_row", value.alias("value"))
    )
    return RunningAggregate(
        indexed_value, F.max, lambda left, right: greatest(left, right)["value"]
    )


def _preceding_window(group_by: list[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_slices(
    sliced: DataFrame, keys: list[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over all preceding slices for each group at a slice boundary."""
    if keys:
        boundary_groups = sliced.filter(col("_row") == 0).select(*keys)
        sliced = sliced.join(broadcast(boundary_groups), keys, "semi")
    per_slice = sliced.groupBy("_slice", *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    prefix_aggs = [
        agg.aggregate(col(name)).over(_preceding_window(keys, "_slice")).alias(name)
        for name, agg in aggs.items()
    ]
    return per_slice.select("_slice", *keys, struct(*prefix_aggs).alias("_carried"))


def with_running_aggregates(
    df: DataFrame, group_by: Keys, order: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in each row's group.

    Grouping columns must be non-null. If none are given, the whole table is one group. Rows that
    tie on `order` stay in the same slice, so the sort order should end with a unique tiebreaker.
    """
    keys = normalize_keys(group_by)
    sorted_df = df.orderBy(*keys, *order).withColumns(
        {
            "_slice": spark_partition_id(),
            "_row": monotonically_increasing_id().bitwiseAND(_ROW_MASK),
        }
    )
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced = write_scratch(sorted_df, last_slice=F.max("_slice"))
    slice_window = _preceding_window(["_slice", *keys], "_row")
    result = sliced.rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(slice_window)
            for name, agg in aggs.items()
        }
    )
    prefix_aggs = dict.fromkeys(aggs, lit(None))
    if sliced.measures["last_slice"]:
        summary = _aggregate_preceding_slices(sliced.rows, keys, aggs)
        result = result.join(broadcast(summary), ["_slice", *keys], "left")
        prefix_aggs = {name: col("_carried")[name] for name in aggs}
    return result.select(
        *df.columns,
        *(
            aggs[name].combine(prefix_aggs[name], col(name)).alias(name)
            for name in aggs
        ),
    )


def with_row_number(
    df: DataFrame, order: Order, group_by: Keys = (), output_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table."""
    numbered = with_running_aggregates(
        df, group_by, order, **{output_col: preceding_sum(lit(1))}
    )
    return numbered.withColumn(output_col, col(output_col) + 1)


def _histogram(df: DataFrame, keys: list[str], value: str, order: Column) -> DataFrame:
    """Return the row count and the number of preceding rows for each group and value."""
    counts = df.groupBy(*keys, value).agg(count("*").alias("_rows"))
    return with_running_aggregates(
        counts, keys, [order], _ahead=preceding_sum(col("_rows"))
    )


def with_rank(
    df: DataFrame, group_by: Keys, value: str, output_col: str = "place"
) -> DataFrame:
    """Rank rows within each group by descending `value`, with gaps after ties as in SQL `RANK`."""
    keys = normalize_keys(group_by)
    ranks = _histogram(df, keys, value, desc(value)).select(
        *keys, value, (col("_ahead") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [*keys, value], "left")


def exact_quantiles(
    df: DataFrame, group_by: Keys, value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's `row_count` n and, per quantile q, the value at position ceil(q * n)."""
    keys = normalize_keys(group_by)
    histogram = _histogram(df, keys, value, asc(value))
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_rows").alias("row_count"))
    cumulative_count = col("_ahead") + col("_rows")

    def build_quantile_expr(q: Fraction) -> Column:
        reaches_quantile = (
            cumulative_count * q.denominator >= col("row_count") * q.numerator
        )
        return F.min(when(reaches_quantile, col(value)))

    return (
        lookup_join(histogram, group_sizes, keys)
        .groupBy(*keys, "row_count")
        .agg(*(build_quantile_expr(q).alias(name) for name, q in quantiles.items()))
    )


def top_n_per_group(
    df: DataFrame, group_by: Keys, order: Order, n: int, output_col: str = "place"
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so this scales to very large groups.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*normalize_keys(group_by)).orderBy(*order)
    )
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def first_per_group(df: DataFrame, group_by: Keys, order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order, 1, "_place").drop("_place")
