"""Boundary tests for each audit, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from payledger.audits import fetches, leaderboard, ledger, payments, runs
from payledger.audits.registry import note_problems, unverified_payers
from payledger.jobs.ledger_repair import REPLACED_ROWS, repair_from_log
from payledger.jobs.state import write_cursor
from payledger.operators.blocks import BlockRange, filter_valid_heads
from payledger.operators.payments import verified_payments
from payledger.operators.responses import classify_responses
from payledger.sources import schemas
from payledger.sources.schemas import LEADERBOARD, LEDGER, RUN_LOG, TRANSFERS
from tests.rows import (
    RUN_AT,
    TOKEN,
    address,
    make_response,
    at,
    make_response_body,
    make_df,
    hash_of,
    head,
    make_leaderboard_row,
    make_note,
    make_payment,
    make_transfer,
    upper,
    values,
)
from tests.small_market import (
    NOTE_ROWS,
    TRANSFER_ROWS,
    registry,
    run,
    collect_provider_metrics,
    tracked,
)


def make_ledger_row(seq: int, block: int, payer: str, wallet: str, amount: str) -> dict:
    """Build a ledger row for a `small_market` transfer. Values may deliberately differ from the source."""
    timestamps = {"created_at": at(days=9), "updated_at": at(days=9)}
    return make_payment(
        seq, at(hours=block), payer, wallet, amount, tx_hash=hash_of(seq), **timestamps
    )


CORRUPTED_LEDGER_ROWS = [
    make_ledger_row(1, 10, "ann", "alpha", "1.5")
    | {"to_address": upper(address("alpha"))},
    make_ledger_row(2, 20, "bob", "alpha", "0.250001"),
    make_ledger_row(7, 33, "stranger", "alpha", "0.000001"),
    make_ledger_row(99, 50, "ann", "idle", "7"),
    make_ledger_row(12, 9, "ann", "alpha", "0.000001"),
]


def test_reconciliation_block_range_is_inclusive(spark):
    tables = make_df(spark, LEDGER, CORRUPTED_LEDGER_ROWS), make_df(
        spark, TRANSFERS, TRANSFER_ROWS
    )
    assert set(ledger.reconcile(*tables, registry(spark), 10, 90).collect()) == {
        (hash_of(2), "differs", 20, 20, Decimal("0.25"), Decimal("0.250001"), True),
        (hash_of(4), "missing", 30, None, 2, None, True),
        (hash_of(12), "missing", 90, None, Decimal("0.000001"), None, True),
        (hash_of(7), "unexpected", None, 33, None, Decimal("0.000001"), True),
        (hash_of(99), "unexpected", None, 50, None, 7, False),
    }


def test_repair_is_idempotent_and_next_run_resumes_from_repaired_state(spark, store):
    leaderboard_rows = [
        make_leaderboard_row("alpha"),
        make_leaderboard_row("beta", wallet_address=address("shared")),
        make_leaderboard_row("idle"),
    ]
    with store.transaction() as txn:
        txn.replace(LEDGER, make_df(spark, LEDGER, CORRUPTED_LEDGER_ROWS))
        txn.replace(LEADERBOARD, make_df(spark, LEADERBOARD, leaderboard_rows))
        write_cursor(txn, 90, None)

    def run_repair() -> list[tuple]:
        with store.transaction() as txn:
            transfers_df = make_df(spark, TRANSFERS, TRANSFER_ROWS)
            report_df = repair_from_log(txn, transfers_df, registry(spark), 10, RUN_AT)
        return values(
            report_df,
            "total_usdc_received",
            "added_rows",
            "corrected_rows",
            "removed_rows",
        )

    assert run_repair() == [(0, 0, 0, 1), (Decimal("1.750002"), 0, 1, 0), (2, 1, 0, 0)]
    assert run_repair() == [(0, 0, 0, 0), (Decimal("1.750002"), 0, 0, 0), (2, 0, 0, 0)]
    snapshot = store.snapshot()
    replaced_rows = values(snapshot.read(REPLACED_ROWS), "change", "value_usdc")
    assert replaced_rows == [("corrected", Decimal("0.250001")), ("removed", 7)]
    corrected_df = snapshot.read(LEDGER).filter("block_number = 20")
    assert values(corrected_df, "created_at", "updated_at") == [(at(days=9), RUN_AT)]

    run(store, head=101)
    assert collect_provider_metrics(store.snapshot().read(LEADERBOARD))[
        "beta.grid.hub"
    ] == (5, 2, 2)


def test_diagnose_transfers_assigns_first_matching_verdict(spark):
    transfers_df = make_df(spark, TRANSFERS, TRANSFER_ROWS)
    ledger_rows = [make_ledger_row(4, 30, "ann", "shared", "2")]
    args = make_df(spark, LEDGER, ledger_rows), registry(spark), BlockRange(10, 100, 10)
    assert dict(
        values(ledger.diagnose_transfers(transfers_df, *args), "seq", "verdict")
    ) == {
        1: "behind_cursor",
        **dict.fromkeys([2, 12], "due"),
        3: "hash_taken",
        4: "hash_stored",
        **dict.fromkeys([5, 8, 9], "not_to_provider"),
        **dict.fromkeys([6, 7], "unknown_sender"),
        10: "other_token",
        11: "malformed",
        13: "unconfirmed",
    }


def test_multi_transfer_loss_counts_extra_transfers_but_not_duplicate_rows(spark):
    loss_df = ledger.multi_transfer_loss(
        verified_payments(tracked(spark), registry(spark))
    )
    assert loss_df.collect() == [
        (address("alpha"), 3, Decimal("1.750001"), 1, Decimal("0.000999"))
    ]


def test_ingest_lag_of_620_seconds_is_not_late(spark):
    rows = [
        make_payment(s, at(), "ann", "alpha", created_at=at(seconds=s))
        for s in (-1, 9, 620.9, 621)
    ]
    lag_df = ledger.ingest_lag(
        make_df(spark, LEDGER, [*rows, make_payment("old", at(), "ann", "alpha")])
    )
    assert lag_df.collect() == [(date(2025, 3, 1), 4, 9, 621, 621, 1)]


def test_high_outlier_requires_20_payments_and_amount_over_100x_wallet_median(spark):
    amounts_by_wallet = {
        "known": ["1"] * 17 + ["0", "100", "100.000001"],
        "new": ["1"] * 18 + ["5000"],
    }
    rows = [
        make_payment((wallet, n), at(), "ann", wallet, amount)
        for wallet, amounts in amounts_by_wallet.items()
        for n, amount in enumerate(amounts)
    ]
    outliers_df = payments.amount_outliers(make_df(spark, LEDGER, rows))
    assert values(outliers_df, "value_usdc", "wallet_median", "finding") == [
        (0, 1, "not_positive"),
        (Decimal("100.000001"), 1, "too_high"),
    ]


def test_repeated_charges_uses_inclusive_ten_second_window(spark):
    rows = [
        make_payment(0, at(seconds=s), "ann", "alpha", tx_hash=f"{s}")
        for s in (0, 10, 20.000001)
    ]
    rows += [
        make_payment(1, at(seconds=1), "bob", "alpha"),
        make_payment(2, at(), "ann", "alpha", "2"),
    ]
    rows += [make_payment(n, at(), "ann", "alpha", "0") for n in (3, 4)]
    repeated_df = payments.repeated_charges(make_df(spark, LEDGER, rows))
    assert values(repeated_df, "tx_hash", "previous_tx_hash", "gap_seconds") == [
        ("10", "0", 10)
    ]


def test_refund_matches_earlier_payment_within_43200_blocks(spark):
    payment_rows = [
        make_payment(0, at(hours=block), "ann", "alpha", tx_hash=f"{block}")
        for block in (3, 5)
    ]
    refund_candidates = [
        make_transfer(b, b, "alpha", "ann", 1_000_000) for b in (3, 5, 43_205, 43_206)
    ]
    refund_candidates += [
        make_transfer(1, 6, "alpha", "ann", 999_999),
        make_transfer(2, 6, "alpha", "bob", 1_000_000),
    ]
    refunds_df = payments.refunded_payments(
        tracked(spark, refund_candidates), make_df(spark, LEDGER, payment_rows)
    )
    assert values(refunds_df, "seq", "payment_tx_hash", "blocks_later") == [
        (5, "3", 2),
        (43_205, "5", 43_200),
    ]


def test_null_metric_counts_as_drift_when_zero_is_expected(spark):
    def make_row(name, total, count, paid_at=None):
        counts = dict.fromkeys(["transaction_count", "unique_sender_count"], count)
        timestamps = dict.fromkeys(
            ["first_transaction_at", "last_transaction_at"], paid_at
        )
        return make_leaderboard_row(
            name, total_usdc_received=total and Decimal(total), **counts, **timestamps
        )

    stored_metrics = [
        make_row("right", "1", 1, at()),
        make_row("high", "3", 2, at()),
        make_row("zero", "0", 0),
    ]
    stored_metrics = make_df(
        spark, LEADERBOARD, [*stored_metrics, make_row("null", None, 0)]
    )
    ledger_df = make_df(
        spark, LEDGER, [make_payment(w, at(), "ann", w) for w in ("right", "high")]
    )
    drift_df = leaderboard.figure_drift(stored_metrics, ledger_df)
    assert values(
        drift_df, "provider_entry_name", "wrong_figures", "total_gap", "count_gap"
    ) == [
        ("high.grid.hub", 3, -2, -1),
        ("null.grid.hub", 1, 0, 0),
    ]


def test_identity_drift_reports_each_finding_type(spark):
    leaderboard_rows = [
        make_leaderboard_row("alpha", wallet_address=upper(address("alpha"))),
        make_leaderboard_row("beta", provider_id="old"),
        make_leaderboard_row(
            "gamma", wallet_address=address("shared"), provider_id="Gamma.node"
        ),
        make_leaderboard_row("no-id"),
    ]
    drift_df = leaderboard.identity_drift(
        make_df(spark, LEADERBOARD, leaderboard_rows), registry(spark)
    )
    assert values(drift_df, "finding", "stored_id", "current_id") == [
        ("id_changed", "Gamma.node", "gamma.node"),
        ("not_provider", "no-id.node", None),
        ("unlisted", None, "idle.node"),
        ("wallet_changed", "old", "beta.node"),
    ]


def test_wallet_shared_by_three_providers_is_overcounted_by_twice_its_revenue(spark):
    providers = [
        make_leaderboard_row(name, wallet_address=upper(address("c"))) for name in "ba"
    ]
    providers = make_df(
        spark,
        LEADERBOARD,
        [*providers, make_leaderboard_row("c"), make_leaderboard_row("alone")],
    )
    ledger_df = make_df(
        spark, LEDGER, [make_payment(w, at(), "ann", w, "1.5") for w in ("c", "alone")]
    )
    assert leaderboard.shared_wallet_overcount(providers, ledger_df).collect() == [
        (address("c"), 3, "a.grid.hub", 1, Decimal("1.5"), 3)
    ]


def test_note_problems_reports_missing_malformed_and_multiple_notes(spark):
    notes = [row for row in NOTE_ROWS if row["entry_hash"] != hash_of("gamma.grid.hub")]
    notes += [make_note("alpha.grid.hub", "~wallet", address("alpha"))]
    notes += [make_note("beta.grid.hub", "~provider-id", "beta.node ")]
    assert values(note_problems(registry(spark, notes)), "full_name", "problem") == [
        ("beta.grid.hub", "bad_id"),
        ("beta.grid.hub", "several_ids"),
        ("gamma.grid.hub", "no_id"),
        ("gamma.grid.hub", "no_wallet"),
        ("idle.grid.hub", "bad_wallet"),
        ("idle.grid.hub", "several_wallets"),
        ("no-id.grid.hub", "no_id"),
    ]


def test_reports_payers_that_are_not_verified_senders(spark):
    assert set(unverified_payers(tracked(spark), registry(spark)).collect()) == {
        (address("ann's other account"), "ann.node", 1, 4, 1, at(hours=32)),
        (address("stranger"), None, 1, Decimal("0.000001"), 1, at(hours=33)),
    }


def classify_response_rows(spark, responses):
    return classify_responses(make_df(spark, schemas.TRANSFER_RESPONSES, responses))


def test_coverage_gaps_merges_adjacent_ranges_and_detects_single_block_gap(spark):
    covered_ranges = [(1, 10), (11, 20), (2, 5), (22, 30)]
    responses = [
        make_response(start, make_response_body([]), from_block=start, to_block=end)
        for start, end in covered_ranges
    ]
    responses += [make_response(50, None, from_block=31, to_block=40, wallet="never")]
    gaps_df = fetches.coverage_gaps(classify_response_rows(spark, responses), TOKEN)
    assert sorted(gaps_df.collect()) == [
        (address("alpha"), 21, 21, 1),
        (address("alpha"), 31, 40, 10),
        ("never", 1, 40, 40),
    ]


def test_daily_usage_groups_by_utc_day_and_measures_size_in_bytes(spark):
    ok_response = make_response(
        1, body := make_response_body(TRANSFER_ROWS[:2]), fetched_at=at(microseconds=-1)
    )
    failed_responses = [
        make_response(2, "é"),
        make_response(3, None, attempt=2, wallet=upper(address("alpha"))),
    ]
    assert sorted(
        fetches.daily_usage(
            classify_response_rows(spark, [ok_response, ok_response, *failed_responses])
        ).collect()
    ) == [
        (date(2025, 2, 28), "ok", 1, 0, 1, len(body), 2),
        (date(2025, 3, 1), "api_error", 2, 1, 1, 2, 0),
    ]


def test_transfer_is_late_when_earlier_head_was_ten_blocks_ahead(spark):
    heads_df = filter_valid_heads(
        make_df(spark, schemas.HEAD_RESPONSES, [head(1, 20, at(days=1))])
    )
    arrivals = [(10, at(days=1)), (10, at(days=1, microseconds=1)), (11, at(days=2))]
    rows = [
        make_transfer(n, b, "ann", "alpha", landed_at=t)
        for n, (b, t) in enumerate(arrivals)
    ]
    late_df = fetches.late_transfers(tracked(spark, rows), heads_df, 10)
    assert values(late_df, "seq", "known_head", "needed_buffer") == [(1, 20, 11)]


def run_log(spark, *run_specs):
    rows = [
        dict(
            zip(RUN_LOG.columns, (n, at(minutes=start), end and at(minutes=end), error))
        )
        for n, (start, end, error) in enumerate(run_specs)
    ]
    return make_df(spark, RUN_LOG, rows)


def test_outage_ends_when_next_successful_run_finishes(spark):
    run_specs = [
        (0, 1, None),
        (2, None, "x"),
        (4, 5, ""),
        (6, 7, "b"),
        (8, 9, None),
        (10, 11, "c"),
    ]
    assert sorted(runs.outages(run_log(spark, *run_specs)).collect()) == [
        (1, at(minutes=2), 2, 1, "", at(minutes=9)),
        (5, at(minutes=10), 1, 0, "c", None),
    ]


def test_back_to_back_runs_do_not_overlap(spark):
    run_specs = [
        (0, 10, None),
        (10, 30, "x"),
        (12, 14, None),
        (13, None, None),
        (29, 40, None),
    ]
    assert sorted(runs.overlapping_runs(run_log(spark, *run_specs)).collect()) == [
        (1, 2, at(minutes=12), at(minutes=14)),
        (1, 4, at(minutes=29), at(minutes=30)),
    ]
