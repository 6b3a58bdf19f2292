"""Recommend wallets to each sender based on other senders' wallet-to-wallet transitions.

Each wallet has a candidate list of the wallets its senders paid immediately before or after it,
scored by the fraction of its senders who did so. A global popularity list scores every wallet by
its share of all senders. A wallet's score for a sender is its maximum across the global list and
the lists of all wallets the sender has paid.

Using consecutive payments keeps the model to at most two rows per payment without sampling.
Generating all wallet pairs would be quadratic in the number of wallets per sender.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, lower

from payledger.operators.joins import expand_range, lookup_join, union_by_name
from payledger.operators.ordering import (
    preceding_last,
    with_running_aggregates,
    with_row_number,
    top_n_per_group,
)
from payledger.sources.scratch import materialize

# Smoothing pseudo-count that prevents inflated scores in lists with very few senders.
PRIOR_MEMBERS = 5
# Addresses are lowercased here, so this cannot collide with a wallet's list key.
GLOBAL_LIST = "EVERYONE"

_SENDER_WALLET_KEYS = ["from_address", "wallet_address"]
_PAYMENT_ORDER = ["block_time", "tx_hash"]


def _wallet_transitions(payments: DataFrame) -> DataFrame:
    """Return each sender's distinct pairs of consecutively paid wallets, in both directions."""
    previous_wallet = preceding_last(col("wallet_address"))
    lagged = with_running_aggregates(
        payments, "from_address", _PAYMENT_ORDER, previous=previous_wallet
    )
    symmetric_pairs_expr = (
        "stack(2, previous, wallet_address, wallet_address, previous)"
    )
    transitions = lagged.filter("previous != wallet_address").selectExpr(
        "from_address", symmetric_pairs_expr
    )
    return transitions.toDF("from_address", "list", "wallet_address").distinct()


def _rank_candidates(
    payments: DataFrame, paid_wallets: DataFrame, sender_lists: DataFrame
) -> DataFrame:
    """Return the candidate wallets in each `list` with their `score` and `rank`."""
    interactions = union_by_name(
        _wallet_transitions(payments), paid_wallets.withColumn("list", lit(GLOBAL_LIST))
    )
    sender_counts = sender_lists.groupBy("list").agg(F.count("*").alias("members"))
    scored = lookup_join(
        interactions.groupBy("list", "wallet_address").count(), sender_counts, "list"
    ).select(
        "list",
        "wallet_address",
        (col("count") / (col("members") + PRIOR_MEMBERS)).alias("score"),
    )
    return materialize(
        with_row_number(scored, [desc("score"), "wallet_address"], "list", "rank")
    )


def recommend_wallets(ledger: DataFrame, count: int = 5) -> DataFrame:
    """Return up to `count` top-scoring wallets per sender, excluding wallets it has already paid.

    Fetches the top `count` candidates from each of a sender's lists, then fetches more only from
    lists that could still improve the result. This is equivalent to scoring every wallet.
    """
    payments = ledger.select(
        lower("from_address"), lower("to_address"), *_PAYMENT_ORDER
    )
    payments = payments.toDF(*_SENDER_WALLET_KEYS, *_PAYMENT_ORDER)
    paid_wallets = materialize(payments.select(*_SENDER_WALLET_KEYS).distinct())
    wallet_counts = paid_wallets.groupBy("from_address").agg(
        F.count("*").alias("wallets_paid")
    )
    wallet_lists = lookup_join(
        paid_wallets.withColumnRenamed("wallet_address", "list"),
        wallet_counts,
        "from_address",
    )
    sender_lists = union_by_name(
        wallet_lists, wallet_counts.withColumn("list", lit(GLOBAL_LIST))
    )
    ranked_candidates = _rank_candidates(payments, paid_wallets, sender_lists)

    def fetch_candidates(
        sender_lists: DataFrame, first_rank: int, last_rank: Column
    ) -> DataFrame:
        requested_ranks = expand_range(
            sender_lists, lit(first_rank).cast("bigint"), last_rank, "rank"
        )
        return lookup_join(requested_ranks, ranked_candidates, ["list", "rank"], "left")

    def select_top_unpaid(candidates: DataFrame) -> DataFrame:
        scored = (
            candidates.groupBy(*_SENDER_WALLET_KEYS)
            .agg(F.max("score").alias("score"))
            .dropna(subset="score")
        )
        unpaid = scored.join(paid_wallets, _SENDER_WALLET_KEYS, "anti")
        return top_n_per_group(
            unpaid, "from_address", [desc("score"), "wallet_address"], count
        )

    first_pass = materialize(fetch_candidates(sender_lists, 1, lit(count)))
    thresholds = (
        select_top_unpaid(first_pass)
        .filter(f"place = {count}")
        .selectExpr("from_address", "score AS bar")
    )
    lists_to_expand = lookup_join(
        first_pass.filter(col("rank") == count), thresholds, "from_address", "left"
    )
    lists_to_expand = lists_to_expand.filter("score >= coalesce(bar, 0)").select(
        *sender_lists.columns
    )
    # This depth leaves enough candidates even if the sender has paid all of a list's top wallets.
    second_pass = fetch_candidates(
        lists_to_expand, count + 1, col("wallets_paid") + count
    )
    return select_top_unpaid(union_by_name(first_pass, second_pass)).select(
        "from_address", "place", "wallet_address", "score"
    )
