"""Model tests: holdout accuracy, data leakage and behaviour on small ledgers."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from payledger.functions.times import timestamp
from payledger.models import anomalies, churn, forecast, recommendations, segments
from payledger.plans import models
from payledger.sources.inputs import InputTables
from payledger.sources.schemas import LEDGER
from tests.comparing import assert_same_rows
from tests.odd_market import EdgeCaseDataset
from tests.rows import address, at, make_df, make_payment, values


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def read_ledger_before(spark, data_dir, cutoff):
    return InputTables(spark, data_dir).ledger.where(
        col("block_time") < timestamp(cutoff)
    )


def compute_roc_auc(is_positive: pd.Series, scores: pd.Series) -> float:
    positives = is_positive.sum()
    u_statistic = scores.rank()[is_positive].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(scores) - positives)


def test_forecast_is_comparable_to_naive_baseline_without_leakage(spark, data_dir):
    result = models.payment_volume_forecast(spark, data_dir).toPandas()
    actual = result.actual_count
    naive_error = (result.last_week_count - actual).abs().sum()
    assert (result.forecast_count - actual).abs().sum() <= 1.1 * naive_error
    assert result.forecast_count.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert result.forecast_count.min() >= 0

    cutoff = models.ONE_WEEK_HOLDOUT_CUTOFF
    no_holdout_df = forecast.forecast_volume(
        read_ledger_before(spark, data_dir, cutoff), cutoff
    )
    columns = ["wallet_address", "forecast_count"]
    assert_same_rows(
        no_holdout_df.select(*columns).collect(),
        result[columns].itertuples(index=False),
    )


def test_forecast_uses_inclusive_week_start_and_repeats_short_history(spark):
    offsets = [(-7, 0), (0, -1), (0, 0), (7, -1), (7, -1), (7, 0)]
    ledger = [
        make_payment(n, at(days=days, microseconds=micros), "ann", "alpha")
        for n, (days, micros) in enumerate(offsets)
    ]
    ledger.append(make_payment("late", at(days=1), "ann", "newcomer"))
    result = forecast.forecast_volume(make_df(spark, LEDGER, ledger), at(days=0))
    assert values(result, "last_week_count", "actual_count", "forecast_count") == [
        (2, 3, 2.0)
    ]


def test_forecast_fits_single_wallet_trend_including_oldest_week(spark):
    def forecast_next_week(weekly_counts: list[int]) -> float:
        weeks = [week for week, count in enumerate(weekly_counts) for _ in range(count)]
        ledger = [
            make_payment(n, at(weeks=week), "ann", "alpha")
            for n, week in enumerate(weeks)
        ]
        result = forecast.forecast_volume(make_df(spark, LEDGER, ledger), at(weeks=10))
        return result.first().forecast_count

    linear_counts = list(range(10, 101, 10))
    assert forecast_next_week(linear_counts) == pytest.approx(110)
    assert forecast_next_week([25, *linear_counts[1:]]) != pytest.approx(110)


def test_churn_scores_are_calibrated_and_meet_baseline_auc_without_leakage(
    spark, data_dir
):
    cutoff = models.TWO_WEEK_HOLDOUT_CUTOFF
    result = models.sender_churn(spark, data_dir).toPandas()
    recency_auc = compute_roc_auc(result.churned, cutoff - result.last_payment_at)
    assert compute_roc_auc(result.churned, result.churn_score) >= recency_auc
    assert result.churn_score.mean() == pytest.approx(result.churned.mean(), abs=0.05)

    no_holdout_df = churn.churn_scores(
        read_ledger_before(spark, data_dir, cutoff), cutoff
    )
    columns = ["from_address", "churn_score"]
    assert_same_rows(
        no_holdout_df.select(*columns).collect(),
        result[columns].itertuples(index=False),
    )


def test_churn_excludes_horizon_end_and_handles_empty_training_set(spark):
    payment_days = {"ann": [-1, 0], "bob": [-2, 14], "newcomer": [3]}
    ledger = [
        make_payment((s, d), at(days=d), s, "alpha")
        for s, days in payment_days.items()
        for d in days
    ]
    result = churn.churn_scores(make_df(spark, LEDGER, ledger), at(days=0))
    assert values(result, "last_payment_at", "churned", "churn_score") == [
        (at(days=-2), True, 0.5),
        (at(days=-1), False, 0.5),
    ]


def test_segments_have_low_inertia_and_converge(spark, data_dir):
    result = models.sender_segments(spark, data_dir).toPandas()
    features = np.log1p(result[segments.FEATURE_COLUMNS].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    squared_errors = squared_distances[result.index, result.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert squared_errors.sum() <= 0.3 * (features.to_numpy() ** 2).sum()
    assert (squared_errors <= squared_distances.min(axis=1)).mean() >= 0.98


@pytest.mark.parametrize("senders", [0, 1, 3])
def test_identical_senders_share_a_segment(spark, senders):
    ledger = [
        make_payment(n, at(days=n), f"sender {n}", "alpha", "-1")
        for n in range(senders)
    ]
    segment_ids = values(
        segments.sender_segments(make_df(spark, LEDGER, ledger)), "segment"
    )
    assert segment_ids == [0] * senders


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in InputTables(spark, data_dir).ledger.collect():
        split = train if row.block_time < models.TWO_WEEK_HOLDOUT_CUTOFF else holdout
        split[row.from_address.lower()].add(row.to_address.lower())
    sender_counts = Counter(wallet for paid in train.values() for wallet in paid)
    popular_wallets = sorted(
        sender_counts, key=lambda wallet: (-sender_counts[wallet], wallet)
    )
    baseline_recs = {
        s: [w for w in popular_wallets if w not in paid][:5]
        for s, paid in train.items()
    }
    model_recs = defaultdict(list)
    for row in models.provider_recommendations(spark, data_dir).collect():
        model_recs[row.from_address].append(row.wallet_address)

    def count_hits(recs):
        return sum(not holdout[sender].isdisjoint(recs[sender]) for sender in train)

    assert all(
        len(set(model_recs[sender]) - paid) == 5 for sender, paid in train.items()
    )
    assert count_hits(model_recs) > 1.3 * count_hits(baseline_recs)


def test_recommendations_match_brute_force_top_k(spark, wide_cluster):
    ledger = EdgeCaseDataset(5).tables()[LEDGER][24:]
    wallets_by_sender = defaultdict(set)
    senders_by_pair = defaultdict(set)
    last_wallet = {}
    for row in sorted(ledger, key=lambda row: (row["block_time"], row["tx_hash"])):
        sender, wallet = row["from_address"].lower(), row["to_address"].lower()
        wallets_by_sender[sender].add(wallet)
        senders_by_pair[frozenset([wallet, last_wallet.get(sender)])].add(sender)
        last_wallet[sender] = wallet
    sender_counts = Counter(
        wallet for paid in wallets_by_sender.values() for wallet in paid
    )

    def score(sender, wallet):
        rates = (
            len(senders_by_pair[frozenset([w, wallet])]) / (sender_counts[w] + 5)
            for w in wallets_by_sender[sender]
        )
        return max(sender_counts[wallet] / (len(wallets_by_sender) + 5), *rates)

    expected = []
    for sender, paid in wallets_by_sender.items():
        scored = sorted(
            (-score(sender, w), w)
            for w in set().union(*wallets_by_sender.values()) - set(paid)
        )
        expected += [(sender, rank, w, -s) for rank, (s, w) in enumerate(scored[:5], 1)]
    result = recommendations.recommend_wallets(make_df(spark, LEDGER, ledger))
    assert_same_rows(result.collect(), expected)


def test_least_paid_wallet_affects_recommendations(spark):
    def recommend_for_ann(fourth_wallet: str) -> list[str]:
        histories = {"ann": [*"aaabbbccc", fourth_wallet]}
        histories |= {
            f"{niche}{n}": [niche, f"like {niche}"] for niche in "xy" for n in range(4)
        }
        ledger = [
            make_payment((sender, n), at(hours=n), sender, wallet)
            for sender, wallets in histories.items()
            for n, wallet in enumerate(wallets)
        ]
        top_df = recommendations.recommend_wallets(
            make_df(spark, LEDGER, ledger), count=1
        )
        return values(
            top_df.where(col("from_address") == address("ann")), "wallet_address"
        )

    assert [recommend_for_ann(niche) for niche in "xy"] == [
        [address("like x")],
        [address("like y")],
    ]


def test_injected_anomalies_rank_highest_with_correct_reasons(spark):
    def build_payment(
        sender: int, day: int, hours: int = 0, wallet: str = "", factor: int = 1
    ) -> dict:
        paid_at = at(days=day, hours=3 * sender) + timedelta(hours=hours)
        amount = str((10 + sender + day % 3) * factor)
        return make_payment(
            (sender, day), paid_at, f"{sender}", wallet or f"{sender % 3}", amount
        )

    injected = {
        "amount": build_payment(1, 50, factor=1_000),
        "timing": build_payment(2, 50, hours=13),
        "recipient": build_payment(3, 50, wallet="never seen"),
    }
    ledger = [build_payment(sender, day) for sender in range(8) for day in range(40)]
    scored = anomalies.anomaly_scores(
        make_df(spark, LEDGER, [*ledger, *injected.values()])
    )
    top_anomalies = dict(values(scored.where("place <= 3"), "main_reason", "tx_hash"))
    assert top_anomalies == {reason: row["tx_hash"] for reason, row in injected.items()}


def test_every_edge_case_payment_gets_one_finite_score(spark):
    ledger = EdgeCaseDataset(5).tables()[LEDGER]
    scored = (
        anomalies.anomaly_scores(make_df(spark, LEDGER, ledger))
        .toPandas()
        .sort_values("place")
    )
    assert sorted(scored.tx_hash) == sorted(row["tx_hash"] for row in ledger)
    assert np.isfinite(scored.anomaly_score).all()
    assert scored.anomaly_score.is_monotonic_decreasing
