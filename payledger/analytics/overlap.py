"""Find wallet pairs with shared senders using an exact set-overlap join.

A naive self-join on sender is quadratic in the number of wallets if one sender pays them all.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this. Each wallet's senders are sorted
by frequency (number of wallets paid) and split into a prefix and a suffix of the `k - 1` most
frequent. Two wallets that share `k` senders always have the least frequent one in both prefixes, so
joining on prefixes finds every candidate pair. Suffix senders are looked up only for those pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from payledger.operators.joins import lookup_join
from payledger.operators.ordering import top_n_per_group
from payledger.sources.scratch import materialize

WALLETS_PER_TILE = 200


def _sender_frequency_key() -> Column:
    return struct("wallet_count", "sender")


def _get_sender_suffixes(links: DataFrame, min_shared: int) -> DataFrame:
    """Return the sender count and suffix (by ascending frequency) of wallets with enough senders."""
    sender_counts = links.groupBy("wallet").agg(count("*").alias("senders"))
    suffixes = (
        top_n_per_group(
            links, "wallet", [desc("wallet_count"), desc("sender")], min_shared - 1
        )
        .groupBy("wallet")
        .agg(sort_array(collect_list(_sender_frequency_key())).alias("held"))
    )
    return sender_counts.filter(col("senders") >= min_shared).join(suffixes, "wallet")


def _meetings(prefixes: DataFrame, tile_wallets: int) -> DataFrame:
    """Return candidate wallet pairs with the number of senders their prefixes share.

    To limit skew, each sender's wallets are hashed into tiles and each tile pair is its own join key.
    """
    tile_counts = (
        prefixes.groupBy("sender")
        .count()
        .filter(col("count") > 1)
        .select("sender", ceil(col("count") / tile_wallets).alias("tiles"))
    )
    tiled = lookup_join(prefixes, tile_counts, "sender").select(
        "sender",
        "wallet",
        pmod(xxhash64("wallet"), "tiles").alias("own_tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("other_tile"),
    )
    left = tiled.toDF("sender", "wallet_a", "tile_a", "tile_b")
    right = tiled.toDF("sender", "wallet_b", "tile_b", "tile_a")
    return (
        left.join(right.hint("merge"), ["sender", "tile_a", "tile_b"])
        .filter(col("wallet_a") < col("wallet_b"))
        .groupBy("wallet_a", "wallet_b")
        .agg(count("*").alias("met"))
    )


def sender_overlap(
    ledger: DataFrame, min_shared: int = 3, tile_wallets: int = WALLETS_PER_TILE
) -> DataFrame:
    """Return wallet pairs with at least `min_shared` shared senders, and their Jaccard index."""
    if min_shared < 2:
        raise ValueError("an overlap takes at least two senders")
    wallet_senders = ledger.select(
        lower("to_address").alias("wallet"), lower("from_address").alias("sender")
    ).distinct()
    wallet_counts = wallet_senders.groupBy("sender").agg(
        count("*").alias("wallet_count")
    )
    links = materialize(lookup_join(wallet_senders, wallet_counts, "sender"))
    suffixes = materialize(_get_sender_suffixes(links, min_shared))
    prefixes = lookup_join(links, suffixes, "wallet").filter(
        _sender_frequency_key() < col("held")[0]
    )

    candidates = _meetings(prefixes.select("wallet", "sender"), tile_wallets)
    for side in "ab":
        renamed = suffixes.toDF(*(f"{name}_{side}" for name in suffixes.columns))
        candidates = lookup_join(candidates, renamed, f"wallet_{side}")

    # Any shared sender not yet counted is in the suffix of the wallet whose prefix ends first.
    a_ends_first = col("held_a")[0] <= col("held_b")[0]
    suffix_senders = when(a_ends_first, col("held_a.sender")).otherwise(
        col("held_b.sender")
    )
    other_wallet = when(a_ends_first, col("wallet_b")).otherwise(col("wallet_a"))
    pair_columns = ["wallet_a", "wallet_b", "senders_a", "senders_b", "met"]
    probes = candidates.select(
        *pair_columns,
        other_wallet.alias("wallet"),
        explode(suffix_senders).alias("sender"),
    )

    shared_count = col("shared_senders")
    return (
        lookup_join(probes, links, ["wallet", "sender"], "left")
        .groupBy(*pair_columns)
        .agg((col("met") + count("wallet_count")).alias("shared_senders"))
        .filter(shared_count >= min_shared)
        .select(
            "wallet_a",
            "wallet_b",
            shared_count,
            "senders_a",
            "senders_b",
            (shared_count / (col("senders_a") + col("senders_b") - shared_count)).alias(
                "jaccard"
            ),
        )
    )
