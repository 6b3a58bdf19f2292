"""Forecast next week's payment count per wallet using a pooled autoregression on weekly counts."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, lower, when

from payledger.functions.numbers import floor_divide
from payledger.functions.times import seconds_between, timestamp
from payledger.sources.scratch import materialize

WEEK_SECONDS = 7 * 24 * 60 * 60
LAGS = 3

NAIVE_FORECAST_WEIGHTS = [1.0] + [0.0] * (LAGS - 1)


def _sum_count_where(column: str, value: int) -> Column:
    return F.sum(when(col(column) == value, col("count")).otherwise(0))


def _fit_weights(weekly_counts: DataFrame) -> list[float]:
    """Fit the autoregressive lag coefficients by weighted least squares.

    Each (wallet, week) pair before the cutoff is a training example. Examples with no payments in
    the previous `LAGS` weeks are dropped only because they contribute nothing to the sums.
    """
    lags = [col(f"lag_{lag}") for lag in range(LAGS + 1)]
    examples = (
        weekly_counts.withColumn("lag", explode(lit(list(range(LAGS + 1)))))
        .filter("ago > lag")
        .groupBy("wallet_address", col("ago") - col("lag"))
        .agg(
            *(
                _sum_count_where("lag", lag).alias(f"lag_{lag}")
                for lag in range(LAGS + 1)
            )
        )
        .filter(sum(lags[1:]) > 0)
    )
    # Variance grows with the count, so the busiest wallet would dominate an unweighted fit.
    sample_weight = 1 / (1 + sum(lags[1:]) / LAGS)
    weighted_sums = examples.agg(
        *(F.sum(sample_weight * a * b) for a in lags[1:] for b in lags)
    ).first()
    if weighted_sums[0] is None:
        return NAIVE_FORECAST_WEIGHTS
    moments = np.reshape(weighted_sums, (LAGS, LAGS + 1))
    return np.linalg.lstsq(moments[:, 1:], moments[:, 0], rcond=1e-9)[0].tolist()


def forecast_volume(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each wallet's forecast for the week from `cutoff`, with prior-week and actual counts.

    Falls back to the naive forecast (last week's count) only if there are no training examples.
    """
    weeks_ago = -floor_divide(
        seconds_between(timestamp(cutoff), col("block_time")), WEEK_SECONDS
    )
    wallet = lower("to_address").alias("wallet_address")
    weekly_counts = materialize(ledger.groupBy(wallet, weeks_ago.alias("ago")).count())
    lag_weights = enumerate(_fit_weights(weekly_counts), start=1)
    forecast = sum(weight * _sum_count_where("ago", lag) for lag, weight in lag_weights)
    return (
        weekly_counts.groupBy("wallet_address")
        .agg(
            F.max("ago").alias("age_weeks"),
            _sum_count_where("ago", 1).alias("last_week_count"),
            _sum_count_where("ago", 0).alias("actual_count"),
            greatest(forecast, lit(0.0)).alias("forecast_count"),
        )
        .filter(col("age_weeks") > 0)
        .drop("age_weeks")
    )
