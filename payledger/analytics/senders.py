"""Sender analytics: spend profiles, top senders and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    desc,
    lower,
    struct,
    try_divide,
)

from payledger.functions.numbers import sum_amounts
from payledger.functions.times import EPOCH, day_of, timestamp, week_of
from payledger.operators.ordering import top_n_per_group
from payledger.operators.payments import lowercase_addresses


def spend_profile(ledger: DataFrame) -> DataFrame:
    """Summarize each sender's spend, wallet count, activity, latest name and top recipient."""
    payments = lowercase_addresses(ledger)
    # The minimum of this key selects the latest payment, breaking ties by lowest hash.
    recency_key = struct(timestamp(EPOCH) - col("block_time"), "tx_hash", "from_name")
    pair_totals = payments.groupBy("from_address", "to_address").agg(
        F.count("*").alias("payments"),
        sum_amounts("value_usdc").alias("paid"),
        F.min("block_time").alias("first_at"),
        F.max("block_time").alias("last_at"),
        F.min(recency_key).alias("newest"),
    )
    top_wallet_key = struct(-col("paid"), "to_address")
    sender_totals = pair_totals.groupBy("from_address").agg(
        F.min("newest")["from_name"].alias("from_name"),
        F.sum("payments").alias("payment_count"),
        sum_amounts("paid").alias("total_usdc"),
        F.count("*").alias("wallet_count"),
        F.min("first_at").alias("first_payment_at"),
        F.max("last_at").alias("last_payment_at"),
        F.min(top_wallet_key)["to_address"].alias("main_wallet"),
    )
    active_days = payments.groupBy("from_address").agg(
        count_distinct(day_of("block_time")).alias("active_days")
    )
    return sender_totals.join(active_days, "from_address").select(
        "from_address",
        "from_name",
        "payment_count",
        "total_usdc",
        "wallet_count",
        "active_days",
        "first_payment_at",
        "last_payment_at",
        "main_wallet",
    )


def top_senders(ledger: DataFrame, count: int = 3) -> DataFrame:
    """Return each wallet's top senders by amount paid, with their share of its revenue."""
    pair_totals = (
        lowercase_addresses(ledger)
        .groupBy(col("to_address").alias("wallet_address"), "from_address")
        .agg(
            F.count("*").alias("payment_count"),
            sum_amounts("value_usdc").alias("total_usdc"),
        )
    )
    revenue = pair_totals.groupBy("wallet_address").agg(
        F.sum("total_usdc").alias("revenue")
    )
    share = try_divide(col("total_usdc").cast("double"), col("revenue").cast("double"))
    top_pairs = top_n_per_group(
        pair_totals, "wallet_address", [desc("total_usdc"), "from_address"], count
    )
    return top_pairs.join(revenue, "wallet_address").select(
        "wallet_address",
        "place",
        "from_address",
        "payment_count",
        "total_usdc",
        share.alias("revenue_share"),
    )


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by week of first payment."""
    active_weeks = ledger.groupBy(
        lower("from_address").alias("sender"), week_of("block_time").alias("week")
    ).agg(sum_amounts("value_usdc").alias("paid"))
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("sender"))
        )
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(
            F.count("*").alias("active_senders"),
            sum_amounts("paid").alias("total_usdc"),
        )
    )
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_senders",
        "total_usdc",
        (col("active_senders") / cohort_size).alias("retention"),
    )
