"""Predict sender churn using logistic regression on recency and frequency features."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, exp, lit, log1p, lower, when

from payledger.functions.times import seconds_between, timestamp
from payledger.sources.scratch import write_scratch

HORIZON = timedelta(days=14)
FEATURES = ["days_silent", "days_known", "payments", "recent_payments"]
L2_PENALTY = 1e-3


def _build_sender_features(
    ledger: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features as of the cutoff for each sender seen before it, with a churn label.

    A sender has churned if it makes no payment within `horizon` after the cutoff.
    """
    paid_at = col("block_time")
    is_before_cutoff = paid_at < timestamp(cutoff)
    days_ago = when(
        is_before_cutoff, seconds_between(paid_at, timestamp(cutoff)) / (24 * 60 * 60)
    )
    features = [
        F.min(days_ago),
        F.max(days_ago),
        count_if(is_before_cutoff),
        count_if(is_before_cutoff & (paid_at >= timestamp(cutoff - horizon))),
    ]
    return (
        ledger.filter(paid_at < timestamp(cutoff + horizon))
        .groupBy(lower("from_address").alias("from_address"))
        .agg(
            F.max(when(is_before_cutoff, paid_at)).alias("last_payment_at"),
            bool_and(is_before_cutoff).alias("churned"),
            *(
                log1p(value).alias(name)
                for name, value in zip(FEATURES, features, strict=True)
            ),
        )
        .dropna(subset="last_payment_at")
    )


def churn_scores(
    ledger: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each sender's churn probability and actual outcome for `horizon` after the cutoff.

    The model is trained on a snapshot from one horizon earlier, so all labels are known at the
    cutoff. If the training set has only one class, every sender gets the smoothed churn rate.
    """
    label = col("churned").cast("double")
    training = write_scratch(
        _build_sender_features(ledger, cutoff - horizon, horizon).select(
            label.alias("label"), *FEATURES
        ),
        churned=count_if(col("label") == 1),
    )
    senders = _build_sender_features(ledger, cutoff, horizon)
    churned_count = training.measures["churned"]
    score = lit((churned_count + 1) / (training.count + 2))
    if 0 < churned_count < training.count:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(regParam=L2_PENALTY).fit(
            assembler.transform(training.rows)
        )
        weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
        log_odds = sum(col(name) * weight for name, weight in weights) + model.intercept
        score = 1 / (1 + exp(-log_odds))
    return senders.select(
        "from_address", "last_payment_at", "churned", score.alias("churn_score")
    )
