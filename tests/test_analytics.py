"""Tests for revenue and sender analytics against hand-computed results. Day 0 is a Saturday."""

from datetime import date, datetime

import pytest

from payledger.analytics import revenue, senders
from payledger.sources.schemas import LEDGER
from tests.comparing import assert_same_rows
from tests.rows import address, at, make_df, make_payment, make_transfer, upper, values
from tests.small_market import registry, tracked

ALPHA, BETA, ANN, BOB = map(address, ["alpha", "beta", "ann", "bob"])
FIRST_WEEK = date(2025, 2, 24)
SECOND_WEEK = date(2025, 3, 3)
THIRD_WEEK = date(2025, 3, 10)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        make_payment(1, at(days=0), "ann", "alpha", "1"),
        make_payment(
            2, at(days=1, microseconds=-1), "ann", "alpha", "2", from_address=upper(ANN)
        ),
        make_payment(3, at(days=2, microseconds=-1), "bob", "beta", "7"),
        make_payment(4, at(days=6), "bob", "alpha", "3", to_address=upper(ALPHA)),
        make_payment(5, at(days=7), "cy", "alpha", "1"),
        make_payment(6, at(days=9), "ann", "beta", "3", from_name="renamed"),
    ]
    return make_df(spark, LEDGER, rows)


def test_daily_revenue_rolling_window_covers_seven_days(ledger):
    daily_rows = [
        row[1:] for row in revenue.daily_revenue(ledger).collect() if row[0] == ALPHA
    ]
    assert sorted(daily_rows) == [
        (date(2025, 3, 1), 2, 3, 1, 3, 3),
        (date(2025, 3, 7), 1, 3, 1, 6, 6),
        (date(2025, 3, 8), 1, 1, 1, 4, 7),
    ]


def test_weekly_ranks_allow_ties_and_include_weeks_without_payments(ledger):
    assert set(revenue.weekly_ranks(ledger).collect()) == {
        (ALPHA, FIRST_WEEK, 3, 3, 2, None),
        (ALPHA, SECOND_WEEK, 4, 7, 1, 1),
        (ALPHA, THIRD_WEEK, 0, 7, 2, -1),
        (BETA, FIRST_WEEK, 7, 7, 1, None),
        (BETA, SECOND_WEEK, 0, 7, 1, 0),
        (BETA, THIRD_WEEK, 3, 10, 1, 0),
    }


def test_self_transfer_counts_as_inflow_and_outflow(spark):
    transfer_specs = [
        (1, "ann", "alpha", 5),
        (23, "alpha", "alpha", 2),
        (24, "alpha", "bob", 8),
    ]
    rows = [
        make_transfer(n, *spec[:3], spec[3] * 1_000_000)
        for n, spec in enumerate(transfer_specs)
    ]
    net_flow_df = revenue.daily_net_flow(
        tracked(spark, rows * 2), registry(spark).wallets()
    )
    assert sorted(net_flow_df.collect()) == [
        (ALPHA, date(2025, 3, 1), 7, 2, 5, 5),
        (ALPHA, date(2025, 3, 2), 0, 8, -8, -3),
    ]


def test_revenue_trend_requires_fourteen_days_and_zero_fills_missing_days(spark):
    rows = [
        make_payment(("up", d), at(days=d), "ann", "rising", f"{1 + 2 * d}")
        for d in range(14)
    ]
    rows += [
        make_payment(("flat", d), at(days=d), "ann", "flat", "5") for d in range(14)
    ]
    rows += [
        make_payment(1, at(days=0), "ann", "once", "35"),
        make_payment(2, at(days=1), "ann", "young"),
    ]
    assert_same_rows(
        revenue.revenue_trend(make_df(spark, LEDGER, rows)).collect(),
        [
            (address("rising"), 14, 2.0, 1.0, 1.0),
            (address("flat"), 14, 0.0, 5.0, None),
            (address("once"), 14, -1.0, 9.0, 0.2),
        ],
    )


def test_revenue_trend_does_not_overflow_on_year_9999(spark):
    far_future = datetime(9999, 12, 31)
    rows = [
        make_payment(1, at(), "ann", "alpha"),
        make_payment(2, far_future, "ann", "alpha"),
    ]
    trend_df = revenue.revenue_trend(make_df(spark, LEDGER, rows))
    assert values(trend_df, "day_count", "slope") == [
        ((far_future - at()).days + 1, 0.0)
    ]


def test_spend_profile_uses_latest_name_and_breaks_wallet_ties_by_lowest_address(
    ledger,
):
    (ann_profile,) = (
        row for row in senders.spend_profile(ledger).collect() if row[0] == ANN
    )
    assert ann_profile == (
        ANN,
        "renamed",
        3,
        6,
        2,
        2,
        at(days=0),
        at(days=9),
        min(ALPHA, BETA),
    )


def test_top_senders_breaks_ties_by_address_and_reports_share_of_total_revenue(ledger):
    top_senders_df = senders.top_senders(ledger, count=2).filter(
        f"wallet_address = '{ALPHA}'"
    )
    assert values(
        top_senders_df, "place", "from_address", "total_usdc", "revenue_share"
    ) == [
        (1, min(ANN, BOB), 3, 3 / 7),
        (2, max(ANN, BOB), 3, 3 / 7),
    ]


def test_cohort_week_ends_on_sunday(ledger):
    assert sorted(senders.cohort_retention(ledger).collect()) == [
        (FIRST_WEEK, 0, 2, 2, 10, 1.0),
        (FIRST_WEEK, 1, 2, 1, 3, 0.5),
        (FIRST_WEEK, 2, 2, 1, 3, 0.5),
        (SECOND_WEEK, 0, 1, 1, 1, 1.0),
    ]
