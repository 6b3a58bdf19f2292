"""Test graph jobs against pure-Python references on topologies the sample data lacks: long chains, hubs, cycles."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest.mock import Mock

import pytest

from payledger.analytics.overlap import sender_overlap
from payledger.graph import components, flows, name_tree, rank
from payledger.sources.schemas import ENTRIES, LEDGER, Table
from tests.comparing import assert_same_rows
from tests.rows import (
    START,
    address,
    entry,
    make_df,
    hash_of,
    make_payment,
    make_transfer,
    values,
)
from tests.small_market import registry, tracked

EDGES = Table("edges", {"a": "bigint", "b": "bigint"})


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_001, 1_200)]
    edges += [(2_000, 2_000), (1_001, 1_000)]
    nodes_by_component = defaultdict(set)
    edges_df = make_df(spark, EDGES, [{"a": a, "b": b} for a, b in edges])
    for node, component_id in components.connected_components(edges_df).collect():
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(301)),
        set(range(1_000, 1_200)),
        {2_000},
    ]


def compute_page_rank(edge_weights: Counter, iterations: int) -> dict:
    nodes = {node for edge in edge_weights for node in edge}
    out_degree = Counter(payer for payer, _ in edge_weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (payer, recipient), weight in edge_weights.items():
            contributions[recipient] += scores[payer] * weight / out_degree[payer]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize(("iterations", "links_per_shard"), [(20, 1_000), (2, 3)])
def test_flow_rank_matches_reference_page_rank(spark, iterations, links_per_shard):
    rng = Random(0)
    transfer_specs = [
        (rng.choice([0, rng.randint(0, 25)]), rng.randint(5, 40), rng.randint(0, 3))
        for _ in range(200)
    ]
    rows = [make_transfer(seq, 1, *spec) for seq, spec in enumerate(transfer_specs)]
    edge_weights = Counter(
        (address(a), address(b)) for a, b, units in transfer_specs if units and a != b
    )
    scores_df = rank.flow_rank(
        tracked(spark, rows + rows[:50]), iterations, links_per_shard
    )
    assert_same_rows(
        scores_df.collect(), compute_page_rank(edge_weights, iterations).items()
    )


def test_resolve_paths_handles_deep_branch_and_leaves_cycle_unresolved(spark):
    names = ["top"]
    for level in range(69):
        names.append(f"{level}.{names[-1]}")
    cycle_entries = [
        entry(f"ring{n}", parent_hash=hash_of(f"ring{(n + 1) % 4}")) for n in range(4)
    ]
    paths_df = name_tree.resolve_paths(
        make_df(spark, ENTRIES, [*map(entry, names), *cycle_entries])
    )
    assert values(paths_df, "depth", "resolved_name") == [(None, None)] * 4 + list(
        enumerate(names, 1)
    )


def test_spend_rollup_counts_descendant_spend_once_per_cycle_entry(spark):
    parents = {f"ring{n}": f"ring{(n + 1) % 6}" for n in range(6)}
    parents |= {"twig": "ring2", "leaf": "twig"}
    entries = [
        entry(name, parent_hash=hash_of(parent), tba=address(name))
        for name, parent in parents.items()
    ]
    ledger_rows = [
        make_payment(1, START, "leaf", "alpha", "1"),
        make_payment(2, START, "ring5", "alpha", "10"),
    ]
    rollup_df = name_tree.spend_rollup(
        make_df(spark, LEDGER, ledger_rows), make_df(spark, ENTRIES, entries)
    )
    assert values(rollup_df, "full_name", "total_usdc", "sender_count") == [
        ("leaf", 1, 1),
        *((f"ring{n}", 11, 2) for n in range(6)),
        ("twig", 1, 1),
    ]


def test_payout_trace_reaches_more_addresses_via_longer_but_earlier_path(spark):
    edges = [
        (9, "source", "hub"),
        (1, "source", "detour"),
        (2, "detour", "hub"),
        (2, "hub", "same block"),
        (3, "hub", "onward"),
        (4, "onward", "source"),
    ]
    transfers_df = tracked(
        spark, [make_transfer(seq, *edge) for seq, edge in enumerate(edges)]
    )
    trace_df = flows.payout_trace(transfers_df, address("source").upper())
    assert values(trace_df, "first_block", "address", "via_address") == [
        (1, address("detour"), address("source")),
        (2, address("hub"), address("detour")),
        (3, address("onward"), address("hub")),
    ]


def compute_earliest_arrivals(edges: list[tuple], source: str) -> list[tuple]:
    """Compute the earliest arrival at each address reachable from `source` in one pass in block order."""
    arrivals = {source: (-1, None)}
    for block, payer, recipient in sorted(
        (b, address(p), address(r)) for b, p, r in edges
    ):
        if payer in arrivals and arrivals[payer][0] < block:
            arrivals.setdefault(recipient, (block, payer))
    return [(node, *arrival) for node, arrival in arrivals.items() if node != source]


def test_payout_trace_converges_quickly_on_chain_of_new_addresses(spark, monkeypatch):
    rng = Random(0)
    edges = [(rng.randint(1, 30), *rng.sample(range(60), 2)) for _ in range(150)]
    edges += [(100, 0, "hop 0"), (100 + 400, "hop 400", "too early")]
    for hop in range(500):
        edges += [
            (101 + hop, f"hop {hop}", recipient)
            for recipient in (f"hop {hop + 1}", f"change {hop}")
        ]
    generations_spy = Mock(wraps=flows.Generations())
    monkeypatch.setattr(flows, "Generations", lambda: generations_spy)

    transfers_df = tracked(
        spark, [make_transfer(seq, *edge) for seq, edge in enumerate(edges)]
    )
    trace_df = flows.payout_trace(transfers_df, address(0), passes_per_leap=2)
    assert_same_rows(trace_df.collect(), compute_earliest_arrivals(edges, address(0)))
    assert generations_spy.write.call_count < 12


def test_payout_trace_converges_quickly_on_chain_of_previously_funded_addresses(
    spark, monkeypatch
):
    edges = [(1_000, 0, "hop 0"), (1, "bank", "exchange")]
    for hop in range(200):
        block, relay = 1_010 + 10 * hop, f"hop {hop + 1}"
        edges += [(block, f"hop {hop}", relay), (block - 5, "exchange", relay)]
        edges += [(5, "stranger", relay)] + [(9_000, 0, relay)] * (hop % 7 == 0)
    generations_spy = Mock(wraps=flows.Generations())
    monkeypatch.setattr(flows, "Generations", lambda: generations_spy)

    transfers_df = tracked(
        spark, [make_transfer(seq, *edge) for seq, edge in enumerate(edges)]
    )
    trace_df = flows.payout_trace(transfers_df, address(0), passes_per_leap=2)
    assert_same_rows(trace_df.collect(), compute_earliest_arrivals(edges, address(0)))
    assert generations_spy.write.call_count < 8


def test_payout_trace_matches_reference_when_shortcutting_every_iteration(spark):
    rng = Random(1)
    edges = [(rng.randint(1, 40), *rng.sample(range(70), 2)) for _ in range(400)]
    transfers_df = tracked(
        spark, [make_transfer(seq, *edge) for seq, edge in enumerate(edges)]
    )
    trace_df = flows.payout_trace(transfers_df, address(0), passes_per_leap=1)
    assert_same_rows(trace_df.collect(), compute_earliest_arrivals(edges, address(0)))


def test_self_funded_revenue_traverses_relays_but_not_exchanges(spark):
    edges = [("alpha", "relay"), ("relay", "ann"), ("ann", "alpha")]
    edges += [
        ("alpha", "exchange"),
        ("exchange", "bob"),
        ("alpha", "bob"),
        ("bob", "alpha"),
    ]
    edges += [("relay", n) for n in range(19)] + [("exchange", n) for n in range(20)]
    transfers_df = tracked(
        spark, [make_transfer(seq, 1, *edge) for seq, edge in enumerate(edges)]
    )
    self_funded_df = flows.self_funded_revenue(transfers_df, registry(spark))
    assert values(self_funded_df, "from_address", "relay_count") == [
        (address("ann"), 1)
    ]


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_sender_overlap_with_small_tiles_matches_brute_force(spark, min_shared):
    rng = Random(min_shared)
    senders_by_wallet = {
        wallet: {int(rng.expovariate(1 / 6)) for _ in range(rng.randint(1, 14))}
        for wallet in range(40)
    }
    expected = [
        (
            address(a),
            address(b),
            len(shared),
            len(shared) / len(senders_by_wallet[a] | senders_by_wallet[b]),
        )
        for a, b in combinations(sorted(senders_by_wallet, key=address), 2)
        if len(shared := senders_by_wallet[a] & senders_by_wallet[b]) >= min_shared
    ]
    ledger_rows = [
        make_payment((s, w), START, s, w)
        for w, senders in senders_by_wallet.items()
        for s in senders
    ]
    overlap_df = sender_overlap(
        make_df(spark, LEDGER, ledger_rows), min_shared, tile_wallets=3
    )
    assert expected
    assert_same_rows(overlap_df.drop("senders_a", "senders_b").collect(), expected)
