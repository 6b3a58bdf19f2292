"""Segment senders by payment frequency, total spend and number of wallets paid."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, stddev_pop, when

from payledger.analytics.senders import spend_profile
from payledger.sources.scratch import write_scratch

FEATURE_COLUMNS = ["payment_count", "total_usdc", "wallet_count", "active_days"]
MAX_ITERATIONS = 100
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def _log_transform(feature: str) -> Column:
    return log1p(greatest(col(feature).cast("double"), lit(0.0)))


def _stddev_or_null(value: Column) -> Column:
    """Aggregate to the standard deviation, or null if constant to avoid floating-point noise."""
    return when(F.min(value) < F.max(value), stddev_pop(value))


def sender_segments(
    ledger: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each sender's four features and k-means cluster, fitted on standardized log values.

    If all features are constant, every sender is assigned to segment 0.
    """
    senders = write_scratch(
        spend_profile(ledger).select("from_address", *FEATURE_COLUMNS),
        **{
            feature: _stddev_or_null(_log_transform(feature))
            for feature in FEATURE_COLUMNS
        },
    )
    if not any(senders.measures.values()):
        return senders.rows.withColumn("segment", lit(0))
    # Distances are translation-invariant, so features are scaled but not centred.
    scaled_features = {
        f"scaled_{feature}": _log_transform(feature) / (stddev or 1.0)
        for feature, stddev in senders.measures.items()
    }
    assembler = VectorAssembler(inputCols=sorted(scaled_features), outputCol="features")
    assembled = assembler.transform(senders.rows.withColumns(scaled_features))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="segment",
    )
    return (
        kmeans.fit(assembled)
        .transform(assembled)
        .select("from_address", *FEATURE_COLUMNS, "segment")
    )
