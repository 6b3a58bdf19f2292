"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from payledger.analytics import overlap
from payledger.jobs import landing
from payledger.operators import blocks, joins
from payledger.operators.blocks import BlockRange
from payledger.operators.ordering import first_per_group
from payledger.operators.payments import verified_payments
from payledger.plans.catalog import all_queries
from payledger.session import configured
from payledger.sources.schemas import LEDGER, TRANSFERS
from payledger.sources.scratch import materialize
from tests import small_market
from tests.comparing import assert_same_rows
from tests.rows import (
    START,
    TOKEN,
    address,
    at,
    make_df,
    make_note,
    make_payment,
    values,
)

# Spark's broadcast and skewed partition thresholds, scaled down to a few thousand rows.
SMALL_EXECUTORS_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.shuffle.partitions": "48",
}


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df: DataFrame) -> str:
        with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with configured(spark, SMALL_EXECUTORS_CONFIG):
        df = spark.range(30_000, numPartitions=8)
        yield df.selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_splits_hot_key_when_plain_join_does_not(skewed, final_plan, how):
    lookup_df = skewed.filter("key % 2 = 0").groupBy("key").count()

    def aggregate_by_key(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))

    assert "skew=true" not in final_plan(
        aggregate_by_key(skewed.join(lookup_df, "key", how))
    )
    assert "skew=true" in final_plan(
        aggregate_by_key(joins.lookup_join(skewed, lookup_df, "key", how))
    )


def test_skew_is_detected_with_thousands_of_partitions(spark, skewed, final_plan):
    with configured(spark, {"spark.sql.shuffle.partitions": "2048"}):
        assert "skew=true" in final_plan(
            joins.lookup_join(skewed, skewed.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_salts_hot_key_when_aqe_is_disabled(spark, skewed, how):
    hot_key_matches = how != "anti"
    lookup_df = (
        skewed.filter((col("key") % 2 == 0) == hot_key_matches).groupBy("key").count()
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(skewed, lookup_df, "key", how)
        rows_per_task = values(joined_df.groupBy(spark_partition_id()).count(), "count")
        assert_same_rows(
            joined_df.collect(), skewed.join(lookup_df, "key", how).collect()
        )
    assert max(rows_per_task) < 3_000


def test_small_batch_anti_join_does_not_shuffle_history(spark, skewed, final_plan):
    new_df = spark.range(1, 7, numPartitions=1).toDF("key")
    unmatched_df = joins.anti_join_history(new_df, materialize(skewed), "key")
    history_side = re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi.*", final_plan(unmatched_df), re.DOTALL
    )
    assert "hashpartitioning" not in history_side[0]
    assert values(unmatched_df, "key") == [3, 6]


@pytest.mark.parametrize(
    "most_blocks", [1, 1_000], ids=["overfull filter", "roomy filter"]
)
def test_large_batch_anti_join_filters_history_before_shuffle(
    spark, skewed, final_plan, monkeypatch, most_blocks
):
    monkeypatch.setattr(joins, "FILTER_FROM_KEYS", 100)
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", most_blocks)
    plans = []

    def capture_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(joins, "materialize", capture_plan_and_materialize)
    unmatched_df = joins.anti_join_history(
        spark.range(0, 30_000, 7).toDF("key"), materialize(skewed), "key"
    )
    operator_patterns = [
        r"hashpartitioning\(key",
        "Project",
        "Filter",
        r"BroadcastHashJoin \[filter_block",
    ]
    assert re.search(r".*\n.*".join(operator_patterns), plans[0])
    assert values(unmatched_df, "key") == list(range(21, 30_000, 21))


def test_first_per_group_limits_each_group_before_shuffle(skewed, final_plan):
    plan = final_plan(first_per_group(skewed, "key", ["payload"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_long_range_is_expanded_across_partitions(spark):
    range_end = 20 * joins.RANGE_CHUNK_SIZE + 3
    expanded_df = joins.expand_range(
        spark.range(2), lit(1), col("id") * range_end, "number"
    )
    partition_sums_df = expanded_df.groupBy(spark_partition_id()).agg(
        F.sum("number").alias("sum")
    )
    sums = values(partition_sums_df, "sum")
    assert len(sums) > 1
    assert sum(sums) == range_end * (range_end + 1) // 2


def test_senders_paying_all_wallets_generate_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def record_pair_count(*args):
        pairs = generate_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    generate_pairs = overlap._meetings
    monkeypatch.setattr(overlap, "_meetings", record_pair_count)
    ledger = [
        make_payment((sender, wallet), START, sender, f"wallet {wallet}")
        for wallet in range(200)
        for sender in ("crawler", "monitor", f"customer {wallet // 2}")
    ]
    assert overlap.sender_overlap(make_df(spark, LEDGER, ledger)).count() == 100
    assert pair_counts == [100]


def test_transfers_are_deduplicated_before_first_shuffle(spark, data_root, final_plan):
    with configured(spark, SMALL_EXECUTORS_CONFIG):
        plan = final_plan(
            all_queries()["first_payment_per_hash"](spark, str(data_root / "sf0.01"))
        )
    first_stage = plan[: plan.index("FileScan parquet [seq")].rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage


@pytest.mark.parametrize("broadcast_keys", [joins.FILTER_FROM_KEYS, 0])
def test_wallet_and_cursor_filters_apply_before_deduplication(
    spark, final_plan, monkeypatch, broadcast_keys
):
    for module in (joins, blocks):
        monkeypatch.setattr(module, "FILTER_FROM_KEYS", broadcast_keys)
    registry = small_market.registry(spark)
    ledger = make_df(spark, LEDGER, [make_payment(1, at(hours=20), "ann", "alpha")])
    cursors = blocks.compute_wallet_cursors(ledger, registry.wallets())
    pending_transfers = blocks.filter_by_wallet_cursors(
        materialize(small_market.tracked(spark)), cursors
    )
    payments = verified_payments(pending_transfers, registry)

    plan = final_plan(payments)
    first_stage = plan[: plan.index("FileScan parquet [seq")].rpartition(
        "Exchange hash"
    )[2]
    filter_pattern = (
        r"Join \[to_address.*from_block" if broadcast_keys else r"Join \[filter_block"
    )
    assert re.search(
        f"HashAggregate.*BroadcastHash{filter_pattern}", first_stage, re.DOTALL
    )
    assert values(payments, "seq") == [4, 12, 13]


def test_single_entry_fan_out_is_spread_across_partitions(spark):
    notes = [make_note("alpha.grid.hub", "~wallet", address(n)) for n in range(300)]
    notes += [
        make_note("alpha.grid.hub", "~provider-id", f"{n}.node") for n in range(300)
    ]
    providers = small_market.registry(spark, notes).providers
    rows_per_task = values(providers.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 30_000


def test_block_range_filter_is_pushed_down_to_landed_transfers_scan(
    spark, store, final_plan
):
    with store.transaction() as txn:
        landing.land_transfers(
            txn, make_df(spark, TRANSFERS, small_market.TRANSFER_ROWS), TOKEN
        )
    plan = final_plan(
        BlockRange(30, 100, 10).select(landing.read_landed_transfers(store.snapshot()))
    )
    assert (
        "GreaterThanOrEqual(block_number,31), LessThanOrEqual(block_number,90)" in plan
    )


@pytest.mark.parametrize(
    ("name", "expected", "unwanted"),
    [
        ("wallet_stats", "partial_sum", r"ReadSchema:.*tx_hash"),
        ("sender_directory", r"StringStartsWith\(full_name", r"ReadSchema:.*namehash"),
        ("recent_payments", "TakeOrderedAndProject", "Exchange"),
        ("classify_responses", "HashAggregate", r"hashpartitioning\(.*\bbody#"),
        ("late_transfers", "BroadcastHashJoin", "rangepartitioning|Window"),
        ("verified_payments", "BroadcastHashJoin", "SinglePartition"),
    ],
)
def test_plan_shape(spark, data_root, final_plan, name, expected, unwanted):
    plan = final_plan(all_queries()[name](spark, str(data_root / "sf0.001")))
    assert re.search(expected, plan)
    assert not re.search(f"{unwanted}|Cartesian|NestedLoop|Python", plan)
