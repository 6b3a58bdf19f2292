"""ML queries. Predictive models train on data before a cutoff; later rows form the holdout set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payledger.functions.times import timestamp
from payledger.models import anomalies, churn, forecast, recommendations, segments
from payledger.plans.deployment import Deployment

ONE_WEEK_HOLDOUT_CUTOFF = datetime(2025, 3, 25)
TWO_WEEK_HOLDOUT_CUTOFF = datetime(2025, 3, 18)


def payment_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = ONE_WEEK_HOLDOUT_CUTOFF
) -> DataFrame:
    """Return forecast and actual payment counts per wallet for the week after the cutoff."""
    return forecast.forecast_volume(Deployment(spark, data_dir).ledger, cutoff)


def sender_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEK_HOLDOUT_CUTOFF
) -> DataFrame:
    """Predict each sender's churn probability (no payments in the two weeks after the cutoff)."""
    return churn.churn_scores(Deployment(spark, data_dir).ledger, cutoff)


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by payment frequency, amount and recipient diversity."""
    return segments.sender_segments(Deployment(spark, data_dir).ledger)


def provider_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEK_HOLDOUT_CUTOFF
) -> DataFrame:
    """Recommend five wallets per sender, excluding those it paid before the cutoff."""
    ledger = Deployment(spark, data_dir).ledger
    return recommendations.recommend_wallets(
        ledger.filter(col("block_time") < timestamp(cutoff))
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by how anomalous their amount, hour and recipient are for their sender."""
    return anomalies.anomaly_scores(Deployment(spark, data_dir).ledger)
