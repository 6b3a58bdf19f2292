"""Weighted PageRank over the transfer network.

Each iteration gives every address an equal share on top of what its payers pass to it. That share
depends on a sum over all addresses, which would take a job of its own between any two iterations.
Instead it is kept as the value of one extra node, the pool, and an address holds only what it was
passed. With links to and from the pool, an iteration is nothing but a join and a sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    floor,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from payledger.functions.numbers import or_zero
from payledger.operators.joins import lookup_join, union_by_name
from payledger.session import estimate_partitions
from payledger.sources.scratch import (
    Generations,
    WriteResult,
    materialize,
    write_scratch,
)

DAMPING = 0.85
DANGLING_POOL_ID = -1
LINKS_PER_SHARD = 100_000
CHECKPOINT_INTERVAL = 5


def _build_nodes(pairs: DataFrame, links_per_shard: int) -> DataFrame:
    """Each address with its number of transfers sent, and as a node: an id and a shard count."""
    ends = union_by_name(
        pairs.select(col("from_address").alias("address"), "transfers"),
        pairs.select(col("to_address").alias("address")),
    )
    shards = floor(count("transfers") / links_per_shard) + 1
    node = struct(monotonically_increasing_id().alias("id"), "shards")
    return (
        ends.groupBy("address")
        .agg(F.sum("transfers").alias("sent"), shards.alias("shards"))
        .select("address", "sent", node.alias("node"))
    )


def _build_weighted_links(
    pairs: DataFrame, addresses: WriteResult, pool: Column
) -> DataFrame:
    """The weight with which each node's value enters each other node's next value.

    The links of the pool and of a busy payer are spread over shards, so that neither is a hot key.
    """
    link = ["source", "target", "weight"]
    payers = addresses.rows.toDF("from_address", "sent", "source")
    recipients = addresses.rows.drop("sent").toDF("to_address", "target")
    paid = lookup_join(
        lookup_join(pairs, payers, "from_address"), recipients, "to_address"
    )
    # What an address does not pass on is shared out among all.
    unspent = when(isnull("sent"), 1.0).otherwise(1 - DAMPING) / addresses.count
    from_addresses = union_by_name(
        paid.select("source", "target", DAMPING * col("transfers") / col("sent")).toDF(
            *link
        ),
        addresses.rows.select("node", pool, unspent).toDF(*link),
    )
    from_addresses = materialize(from_addresses)
    # Every address also holds the equal share, which goes wherever the rest of its score goes.
    from_pool = from_addresses.groupBy("target").agg(F.sum("weight").alias("weight"))
    return union_by_name(from_addresses, from_pool.withColumn("source", pool)).select(
        "source.id",
        (pmod(xxhash64("target.id"), "source.shards") + 1).alias("shard"),
        col("target.id").alias("target_id"),
        col("target.shards").alias("target_shards"),
        "weight",
    )


def _power_iteration_step(links: DataFrame, values: DataFrame) -> DataFrame:
    per_shard = values.selectExpr(
        "id", "explode(sequence(1, shards)) AS shard", "value"
    )
    return (
        links.join(per_shard, ["id", "shard"])
        .groupBy("target_id", "target_shards")
        .agg(expr("sum(value * weight)"))
        .toDF("id", "shards", "value")
    )


def flow_rank(
    transfers: DataFrame, iterations: int = 20, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Each address's PageRank, where a link weighs as much as its number of transfers.

    An address that sent nothing spreads its score over all addresses. The scores sum to 1.
    """
    pairs = write_scratch(
        transfers.filter("value_usdc > 0 AND from_address != to_address")
        .groupBy("from_address", "to_address")
        .agg(count_distinct("seq").alias("transfers"))
    )
    addresses = write_scratch(_build_nodes(pairs.rows, links_per_shard))
    if not addresses.count:
        return addresses.rows.select("address", lit(0.0).alias("score"))
    pool = expr(
        f"struct({DANGLING_POOL_ID}L AS id, {addresses.count // links_per_shard + 1}L AS shards)"
    )
    start = transfers.sparkSession.range(1, numPartitions=1)
    values = start.select(inline(array(pool)), lit(1 / addresses.count).alias("value"))

    # The links are laid out for the join once, and only the values move after that.
    layout = ["id", "shard"]
    partitions = estimate_partitions(
        transfers.sparkSession, pairs.count + 2 * addresses.count
    )
    links = _build_weighted_links(pairs.rows, addresses, pool).repartition(
        partitions, *layout
    )
    links = links.sortWithinPartitions(*layout).cache()
    states = Generations()
    try:
        for left in reversed(range(iterations)):
            values = _power_iteration_step(links, values)
            if left % CHECKPOINT_INTERVAL == 0:
                values = states.write(values).rows
    finally:
        links.unpersist()

    equal_share = values.filter(col("id") == DANGLING_POOL_ID).select("value").scalar()
    return (
        addresses.rows.select("address", "node.id")
        .join(values, "id", "left")
        .select("address", (or_zero("value") + equal_share).alias("score"))
    )
