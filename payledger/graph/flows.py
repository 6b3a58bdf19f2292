"""Trace funds through the transfer graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, when

from payledger.functions.numbers import sum_amounts
from payledger.graph.components import connected_components
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.ordering import first_per_group
from payledger.operators.registry import Registry
from payledger.sources.scratch import Generations, materialize, write_scratch

# A valid address has at most 42 characters, so a frontier of this many rows is a few megabytes.
MAX_BROADCAST_FRONTIER = 100_000
PASSES_PER_POINTER_JUMP = 12
# Pruning repeats while an iteration retains less than this fraction of the transfers.
PRUNE_RATIO_THRESHOLD = 0.95


def _to_arrivals(edges: DataFrame) -> DataFrame:
    """Map each transfer to a candidate `arrival` at its recipient, sortable by earliest block."""
    arrival = (
        "struct(block_number AS first_block, from_address AS via_address) AS arrival"
    )
    return edges.selectExpr("to_address AS address", arrival)


def _prune_transfers(
    edges: DataFrame, reached: DataFrame, earliest_news: int
) -> DataFrame:
    """Keep only the transfers that could still match or improve their recipient's best arrival.

    Every unexplored path passes through the frontier, so it ends after `earliest_news`, the
    frontier's earliest arrival block. Its last payer must have been reached, or have received
    another candidate transfer, in an earlier block. Dropping transfers from unfunded payers can
    leave other payers unfunded, so pruning is iterative.
    """
    known = reached.selectExpr("address AS to_address", "known_block")
    later = lookup_join(
        edges.filter(col("block_number") > earliest_news), known, "to_address", "left"
    )
    candidates = write_scratch(
        later.filter("block_number <= coalesce(known_block, block_number)")
    )
    while True:
        inflows = union_by_name(
            candidates.rows, known.withColumnRenamed("known_block", "block_number")
        )
        payers = inflows.groupBy(col("to_address").alias("from_address")).agg(
            F.min("block_number").alias("funded_in")
        )
        funded = lookup_join(candidates.rows, payers, "from_address").filter(
            "funded_in < block_number"
        )
        prev_count = candidates.count
        candidates = write_scratch(funded.select(*edges.columns))
        if candidates.count >= prev_count * PRUNE_RATIO_THRESHOLD:
            return candidates.rows


def _follow_first_funding_chains(
    edges: DataFrame, reached: DataFrame, source: str
) -> DataFrame:
    """Return arrivals for addresses whose earliest candidate inflows chain back to a reached one.

    Funds move through relays along such chains, often for thousands of hops. Earliest inflows form
    a forest, so the component containing the reached addresses covers chains of any length.
    """
    earliest = materialize(
        _to_arrivals(edges).groupBy("address").agg(F.min("arrival").alias("arrival"))
    )
    funders = union_by_name(
        reached.withColumn("b", lit(source)), earliest.withColumn("b", col("address"))
    ).selectExpr("address AS via_address", "arrival.first_block AS funded_in", "b")
    chain_edges = lookup_join(
        earliest.selectExpr("address AS a", "arrival.*"), funders, "via_address"
    )
    # Keep one edge per address; a second could connect its funder's unverified chain to the source.
    chain_edges = first_per_group(
        chain_edges.filter("funded_in < first_block"), "a", [col("b") != source]
    )
    components = connected_components(materialize(chain_edges))
    source_component = components.filter(col("node") == source).select("group").scalar()
    reachable = components.filter(col("group") == source_component).selectExpr(
        "node AS address"
    )
    return earliest.join(reachable, "address", "semi")


def payout_trace(
    transfers: DataFrame, source: str, passes_per_leap: int = PASSES_PER_POINTER_JUMP
) -> DataFrame:
    """Return each address reachable from `source`, with its earliest arrival block and sender.

    Funds can only be forwarded in a strictly later block. Each iteration expands the frontier:
    the addresses that were newly reached, or reached earlier, in the previous iteration. Every
    `passes_per_leap` iterations, irrelevant transfers are pruned and funding chains are followed
    to their ends, so long chains do not need one iteration per hop.
    """
    source = source.lower()
    edges = materialize(
        transfers.filter(
            (col("value_usdc") > 0) & (col("to_address") != source)
        ).select("from_address", "to_address", "block_number")
    )
    min_arrival = F.min("arrival")
    is_updated = ~min_arrival["first_block"].eqNullSafe(F.min("known_block"))
    arrivals = _to_arrivals(edges.filter(col("from_address") == source))
    arrivals = arrivals.withColumn("known_block", lit(None).cast("bigint"))
    checkpoints = Generations()
    for iteration in count(1):
        state = checkpoints.write(
            arrivals.groupBy("address").agg(
                min_arrival.alias("arrival"), is_updated.alias("is_news")
            ),
            news=count_if("is_news"),
            earliest_news=F.min(when(col("is_news"), col("arrival.first_block"))),
        )
        if not state.measures["news"]:
            break
        reached = state.rows.withColumn("known_block", col("arrival.first_block"))
        frontier = reached.filter("is_news").selectExpr(
            "address AS from_address", "known_block"
        )
        if state.measures["news"] <= MAX_BROADCAST_FRONTIER:
            outgoing = edges.join(broadcast(frontier), "from_address")
        else:
            outgoing = lookup_join(edges, frontier, "from_address")
        arrivals = union_by_name(
            reached, _to_arrivals(outgoing.filter("block_number > known_block"))
        )
        if iteration % passes_per_leap == 0:
            edges = _prune_transfers(edges, reached, state.measures["earliest_news"])
            arrivals = union_by_name(
                arrivals, _follow_first_funding_chains(edges, reached, source)
            )
    return state.rows.select("address", "arrival.*")


def self_funded_revenue(
    transfers: DataFrame, registry: Registry, max_relays: int = 3, max_fan_out: int = 20
) -> DataFrame:
    """Aggregate payments to each wallet from senders that it funded through a chain of relays.

    A relay is an address that is neither a provider wallet nor a sender, and that pays at most
    `max_fan_out` addresses. Addresses with a higher fan-out count as exchanges and end the trace.
    """
    pairs = materialize(
        transfers.select("seq", "from_address", "to_address", "value_usdc")
        .distinct()
        .groupBy("from_address", "to_address")
        .agg(
            F.count("*").alias("payment_count"),
            sum_amounts("value_usdc").alias("total_usdc"),
        )
    )
    senders = registry.senders.select("from_address")
    edges = pairs.filter("total_usdc > 0 AND from_address != to_address").select(
        "from_address", "to_address"
    )
    relays = (
        edges.groupBy("from_address")
        .count()
        .filter(col("count") <= max_fan_out)
        .join(senders.union(registry.wallets("from_address")), "from_address", "anti")
    )
    relay_edges = materialize(
        lookup_join(edges, relays, "from_address", "semi").toDF("holder", "next")
    )

    frontier = lookup_join(
        edges, registry.wallets("from_address"), "from_address", "semi"
    )
    frontier = frontier.toDF("wallet_address", "holder")
    reached_by_hop = []
    for relay_count in range(1, max_relays + 1):
        next_hops = lookup_join(frontier, relay_edges, "holder")
        frontier = next_hops.select(
            "wallet_address", col("next").alias("holder")
        ).distinct()
        reached_by_hop.append(frontier.withColumn("relay_count", lit(relay_count)))
    shortest_paths = (
        union_by_name(*reached_by_hop)
        .groupBy("wallet_address", col("holder").alias("from_address"))
        .agg(F.min("relay_count").alias("relay_count"))
    )
    payments = lookup_join(pairs, senders, "from_address", "semi")
    return shortest_paths.join(
        payments.withColumnRenamed("to_address", "wallet_address"),
        ["wallet_address", "from_address"],
    )
