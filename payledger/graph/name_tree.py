"""Name tree traversal using pointer doubling.

Every entry holds a pointer to an ancestor, which each iteration replaces with that ancestor's
pointer. A tree of depth d takes about log2(d) iterations, and ancestor lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    lower,
    struct,
)

from payledger.functions.numbers import TOTAL_TYPE, or_zero, sum_amounts
from payledger.graph.components import connected_components
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.registry import ROOT_HASH, build_account_lookup
from payledger.sources.scratch import Generations, materialize, write_scratch

SPEND_COLUMNS = ["payment_count", "total_usdc", "sender_count"]


def resolve_paths(entries: DataFrame) -> DataFrame:
    """Resolve each entry's depth and full name from the tree, or nulls if it has no root path."""
    is_resolved = col("ancestor") == ROOT_HASH
    paths = entries.select(
        "namehash",
        col("parent_hash").alias("ancestor"),
        lit(1).alias("depth"),
        col("label").alias("top_label"),
        col("label").alias("resolved_name"),
    )
    resolved = []
    while True:
        ancestor_paths = union_by_name(paths, *resolved).select(
            col("namehash").alias("ancestor"), struct(*paths.columns[1:]).alias("above")
        )
        resolved.append(paths.filter(is_resolved))
        # The join drops entries with a missing ancestor; later iterations drop their descendants.
        extended = write_scratch(
            lookup_join(paths.filter(~is_resolved), ancestor_paths, "ancestor").select(
                "namehash",
                "above.ancestor",
                (col("depth") + col("above.depth")).alias("depth"),
                "above.top_label",
                concat_ws(".", "resolved_name", "above.resolved_name").alias(
                    "resolved_name"
                ),
            ),
            resolved=count_if(is_resolved),
        )
        paths = extended.rows
        # Depths are contiguous, so if an iteration resolves nothing, only cycles and orphans remain.
        if extended.measures["resolved"] in (0, extended.count):
            break
    names = union_by_name(paths.filter(is_resolved), *resolved)
    return entries.join(names, "namehash", "left").select(
        "namehash",
        "depth",
        "top_label",
        "resolved_name",
        (col("resolved_name") == col("full_name")).alias("name_matches"),
    )


def _pointer_doubling_step(tree: DataFrame) -> DataFrame:
    """Extend each entry's subtree sums from k levels to 2k levels.

    `is_ancestor` flags the entries referenced by an ancestor pointer in the input.
    """
    pointers = tree.select(
        col("namehash").alias("ancestor"), col("ancestor").alias("next")
    )
    joined = lookup_join(tree.dropna(subset="ancestor"), pointers, "ancestor")
    return (
        union_by_name(
            tree.select("namehash", *SPEND_COLUMNS),
            joined.select("namehash", "next"),
            joined.selectExpr(
                "ancestor AS namehash", *SPEND_COLUMNS, "true AS pointed"
            ),
        )
        .groupBy("namehash")
        .agg(
            F.max("next").alias("ancestor"),
            *(F.sum(name).alias(name) for name in SPEND_COLUMNS),
            bool_or("pointed").alias("is_ancestor"),
        )
    )


def _cycle_sums(tree: DataFrame, direct_spend: DataFrame) -> DataFrame:
    """For each entry on a cycle, sum over the cycle and its descendants, counting each once."""
    on_cycle = direct_spend.join(tree.filter("is_ancestor"), "namehash", "semi")
    cycles = connected_components(on_cycle.selectExpr("namehash AS a", "ancestor AS b"))
    entry_points = tree.select("namehash", col("ancestor").alias("node"))
    sums = (
        lookup_join(direct_spend.join(entry_points, "namehash"), cycles, "node")
        .groupBy("group")
        .agg(*(F.sum(name).alias(name) for name in SPEND_COLUMNS))
    )
    return lookup_join(cycles, sums, "group").select(
        col("node").alias("namehash"), *SPEND_COLUMNS
    )


def _subtree_sums(direct_spend: DataFrame) -> DataFrame:
    tree = direct_spend
    prev_ancestor_count = None
    checkpoints = Generations()
    while True:
        state = checkpoints.write(
            _pointer_doubling_step(tree),
            pointers=count("ancestor"),
            ancestors=count("is_ancestor"),
        )
        tree = state.rows
        ancestor_count = state.measures["ancestors"]
        if not state.measures["pointers"]:
            return tree
        # Once the set of referenced ancestors stops shrinking, it is exactly the entries on cycles.
        if ancestor_count == prev_ancestor_count:
            return union_by_name(
                tree.filter(isnull("is_ancestor")), _cycle_sums(tree, direct_spend)
            )
        prev_ancestor_count = ancestor_count


def spend_rollup(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Roll up spend for each entry over its own account and all descendant accounts.

    An address belongs to only one entry, so distinct sender counts are additive too.
    """
    spend = ledger.groupBy(lower("from_address").alias("address")).agg(
        count("*").alias("payment_count"),
        sum_amounts("value_usdc").alias("total_usdc"),
        lit(1).cast("bigint").alias("sender_count"),
    )
    payers = spend.join(build_account_lookup(entries), "address").select(
        "namehash", *SPEND_COLUMNS
    )
    direct_spend = materialize(
        entries.select("namehash", "full_name", col("parent_hash").alias("ancestor"))
        .replace(ROOT_HASH, None, "ancestor")
        .join(payers, "namehash", "left")
    )
    entry_details = direct_spend.select(
        "namehash", "full_name", or_zero("total_usdc").alias("own_usdc")
    )
    return (
        _subtree_sums(direct_spend)
        .dropna(subset="payment_count")
        .join(entry_details, "namehash")
        .select(
            "namehash",
            "full_name",
            "payment_count",
            col("total_usdc").cast(TOTAL_TYPE),
            "sender_count",
            "own_usdc",
        )
    )
