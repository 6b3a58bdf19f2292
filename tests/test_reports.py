"""Edge case tests for reports and previews, with hand-computed expected rows."""

from decimal import Decimal

import pytest

from payledger.jobs.state import state_status
from payledger.operators import leaderboard, payments, previews
from payledger.operators.blocks import BlockRange
from payledger.operators.registry import build_account_lookup
from payledger.operators.transfers import wallet_statements
from payledger.sources.schemas import ENTRIES, LEADERBOARD, LEDGER
from tests.rows import (
    RUN_AT,
    address,
    at,
    entry,
    make_df,
    hash_of,
    make_leaderboard_row,
    make_payment,
    make_transfer,
    upper,
    values,
)
from tests.small_market import registry, run, tracked


@pytest.fixture
def board(spark):
    def make_row(name, total, count, **last_paid_offset):
        paid_at = at(**last_paid_offset) if last_paid_offset else None
        metrics = {"transaction_count": count, "last_transaction_at": paid_at}
        return make_leaderboard_row(
            name, total_usdc_received=total and Decimal(total), **metrics
        )

    rows = [
        make_row("unknown", None, None),
        make_row("tied-b", "5", 1, hours=0),
        make_row("tied-a", "5", 2, microseconds=-1),
        make_row("first", "5.000001", 1, hours=-3),
        make_row("unpaid", "0", 0),
        make_row("paid-nothing", "0", 3, hours=1),
        make_row("lost-total", None, 4, hours=-3),
    ]
    return make_df(spark, LEADERBOARD, rows)


def get_names_by_rank(df, column: str = "provider_entry_name") -> list[str]:
    ranked = values(df, "place", column)
    assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
    return [name.partition(".")[0] for _, name in ranked]


def test_wallet_stats_are_case_insensitive_and_zero_for_unpaid_wallets(spark):
    uppercase_addresses = {
        "from_address": upper(address("ann")),
        "to_address": upper(address("alpha")),
    }
    ledger = [
        make_payment(1, at(hours=2), "ann", "alpha", "1.5"),
        make_payment(2, at(hours=1), "ann", "alpha", "0.25", **uppercase_addresses),
        make_payment(3, at(hours=3), "bob", "other"),
    ]
    requested_wallets = [upper(address("alpha")), address("idle")]
    stats = leaderboard.compute_stats_for_wallets(
        make_df(spark, LEDGER, ledger), requested_wallets
    )
    assert set(stats.collect()) == {
        (address("alpha"), Decimal("1.75"), 2, 1, at(hours=1), at(hours=2)),
        (address("idle"), 0, 0, 0, None, None),
    }


def test_account_lookup_picks_lexicographically_greatest_name(spark):
    entries = [entry("a.node", tba="0xAB"), entry("b.node", tba="0xab")]
    entries += [
        entry("Z.node", tba="0xaB"),
        entry("empty.node", tba=""),
        entry("unbound.node"),
    ]
    assert sorted(build_account_lookup(make_df(spark, ENTRIES, entries)).collect()) == [
        ("", "empty.node", hash_of("empty.node"), 1),
        ("0xab", "b.node", hash_of("b.node"), 3),
    ]


def test_statement_lists_both_directions_and_self_transfers_once(spark):
    specs = [
        (5, "alpha", "alpha"),
        (4, "alpha", "idle"),
        (4, "ann", "alpha"),
        (1, "ann", "bob"),
    ]
    transfers = tracked(
        spark, [make_transfer(seq, *spec) for seq, spec in enumerate(specs)] * 2
    )
    statements = wallet_statements(transfers, registry(spark).wallets())
    assert values(
        statements, "seq", "direction", "place", "wallet_address", "counterparty"
    ) == [
        (0, "self", 3, address("alpha"), address("alpha")),
        (1, "in", 1, address("idle"), address("alpha")),
        (1, "out", 1, address("alpha"), address("idle")),
        (2, "in", 2, address("alpha"), address("ann")),
    ]


def test_shared_wallet_is_attributed_to_provider_with_lowest_hash(spark):
    incoming = payments.incoming_payments(tracked(spark), registry(spark))
    expected_provider = min("beta.grid.hub", "gamma.grid.hub", key=hash_of)
    assert dict(values(incoming, "seq", "provider_entry_name")) == {
        **dict.fromkeys([1, 2, 3, 6, 7, 12], "alpha.grid.hub"),
        **dict.fromkeys([4, 13], expected_provider),
    }
    assert incoming.count() == 8


def test_each_strict_format_check_flags_its_invalid_field(spark):
    invalid_cases = {
        "hash_format": {"tx_hash": "0x" + "g" * 64},
        "hash_case": {"tx_hash": "0x" + "A" * 64},
        "sender_format": {"from_address": "0x1"},
        "wallet_format": {"to_address": ""},
        "zero_amount": {"raw_value": "000"},
        "no_gas": {"gas_used": "many"},
    }
    rows = [
        make_transfer(n, 1, "ann", "alpha", **overrides)
        for n, overrides in enumerate([*invalid_cases.values(), {}])
    ]
    result = tracked(spark, rows).select("seq", payments.format_problems())
    assert [problems for _, problems in sorted(result.collect())] == [
        *([check] for check in invalid_cases),
        [],
    ]


def test_funnel_counts_fetched_incoming_and_verified_transfers(spark):
    confirmed = BlockRange(0, 100, 10).select(tracked(spark))
    funnel = previews.provider_funnel(confirmed, registry(spark))
    assert values(
        funnel, "provider_id", "fetched_count", "incoming_count", "verified_count"
    ) == [
        ("alpha.node", 7, 6, 4),
        ("beta.node", 1, 1, 1),
        ("gamma.node", 1, 1, 1),
        ("idle.node", 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("cursor", "expected"),
    [
        (10, (11, 90, 4, 2, 4, 2, Decimal("0.250001"), 3, 3)),
        (90, (None, None, *[0] * 7)),
    ],
)
def test_preview_counts_candidates_and_inserts_separately(spark, cursor, expected):
    ledger_df = make_df(
        spark, LEDGER, [make_payment(1, at(), "ann", "shared", tx_hash=hash_of(4))]
    )
    leaderboard_df = make_df(spark, LEADERBOARD, [make_leaderboard_row("idle")])
    block_range = BlockRange(cursor, 100, 10)
    summary = previews.run_summary(
        tracked(spark), ledger_df, leaderboard_df, registry(spark), block_range
    )
    assert summary.collect() == [expected]


def test_state_status_before_and_after_run(store):
    assert state_status(store.snapshot()).collect() == [(0, 0, 0, None)]
    run(store, head=100)
    assert state_status(store.snapshot()).collect() == [(4, 4, 90, RUN_AT)]
