"""Connected groups of addresses and of providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
    xxhash64,
)

from payledger.functions.numbers import sum_amounts
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.registry import ENTRY_KEY, Registry
from payledger.sources.scratch import materialize, write_scratch


def _relabel(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace the nodes in a column by their groups. A node that has none stays as it is."""
    renamed = groups.select(col("node").alias(column), col("group").alias("_group"))
    joined = lookup_join(rows, renamed, column, "left")
    return joined.withColumn(column, coalesce("_group", column)).drop("_group")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Group each node with its leader's leader.

    A node's leader is the first, in a random order, of itself and its neighbours.
    """
    a, b = (struct(xxhash64(lit(seed), end), col(end).alias("node")) for end in "ab")
    # The join implies this filter on one side only. With it on both, they share one shuffle.
    leaders = (
        edges.select(
            explode(array("a", "b")).alias("node"), least(a, b).alias("leader")
        )
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("group"))
    )
    return _relabel(leaders, "group", leaders)


def connected_components(edges: DataFrame) -> DataFrame:
    """Every `node` of the undirected edges `a`-`b`, with a `group` that its component shares.

    This is randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges neighbours
    and is expected to remove a fixed share of the nodes, so even one long chain takes only a
    logarithmic number of passes, each smaller than the last. No node's neighbours are ever listed.
    """
    passes = []
    while True:
        # Keeping the order for two passes lets a hub's group take in all the hub's neighbours.
        groups = materialize(_assign_leaders(edges, seed=len(passes) // 2))
        passes.append(groups)
        merged = _relabel(_relabel(edges.select("a", "b"), "a", groups), "b", groups)
        remaining = write_scratch(
            merged.filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        if not remaining.count:
            break
        edges = remaining.rows
    final = passes.pop()
    while passes:
        final = _relabel(passes.pop(), "group", final)
    return materialize(final)


def payment_communities(ledger: DataFrame) -> DataFrame:
    """Every address of the ledger with the community of all it is linked to by payments."""
    links = materialize(
        ledger.groupBy(
            lower("from_address").alias("a"), lower("to_address").alias("b")
        ).agg(sum_amounts("value_usdc").alias("paid"))
    )
    members = connected_components(links)
    spent = links.groupBy(col("a").alias("node")).agg(sum_amounts("paid").alias("paid"))
    communities = (
        members.join(spent, "node", "left")
        .groupBy("group")
        .agg(
            F.min("node").alias("community_id"),
            count("*").alias("community_size"),
            sum_amounts("paid").alias("community_usdc"),
        )
    )
    return (
        lookup_join(members, communities, "group")
        .drop("group")
        .withColumnRenamed("node", "address")
    )


def operator_groups(registry: Registry, ledger: DataFrame) -> DataFrame:
    """Every provider with the group it forms through shared wallets and ids, and its revenue."""
    wallets = registry.provider_wallets.select(
        col(ENTRY_KEY).alias("node"), "wallet_address"
    )
    providers = wallets.select("node").distinct()
    ids = lookup_join(
        registry.provider_ids.withColumnRenamed(ENTRY_KEY, "node"),
        providers,
        "node",
        "semi",
    )
    claims = union_by_name(
        wallets.selectExpr("node", "'wallet' AS kind", "wallet_address AS text"),
        ids.selectExpr("node", "'id' AS kind", "provider_id AS text"),
    ).filter(col("text") != "")

    # Those who share a value are all linked to the first of them, and so never to each other.
    first_claims = claims.groupBy("kind", "text").agg(F.min("node").alias("b"))
    links = lookup_join(claims, first_claims, ["kind", "text"]).select(
        col("node").alias("a"), "b"
    )
    linked = connected_components(materialize(links.filter(col("a") != col("b"))))

    members = _relabel(providers.withColumn("group", col("node")), "group", linked)
    group_wallets = _relabel(
        wallets.withColumnRenamed("node", "group"), "group", linked
    ).distinct()
    received = ledger.groupBy(lower("to_address").alias("wallet_address")).agg(
        sum_amounts("value_usdc").alias("received")
    )
    groups = (
        union_by_name(members, lookup_join(group_wallets, received, "wallet_address"))
        .groupBy("group")
        .agg(
            F.min("node").alias("group_id"),
            count("node").alias("group_size"),
            sum_amounts("received").alias("group_usdc"),
        )
    )
    return (
        lookup_join(members, groups, "group")
        .drop("group")
        .withColumnRenamed("node", ENTRY_KEY)
    )
