"""Revenue time series for each provider wallet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    lower,
    sequence,
    try_divide,
    unix_date,
    when,
)

from payledger.functions.numbers import TOTAL_TYPE, sum_amounts
from payledger.functions.times import day_of, week_of
from payledger.operators.ordering import with_rank
from payledger.operators.transfers import explode_by_wallet
from payledger.sources.scratch import write_scratch


def _wallet_address() -> Column:
    return lower("to_address").alias("wallet_address")


def daily_revenue(ledger: DataFrame) -> DataFrame:
    """Return revenue per wallet and payment date, with trailing 7-day and running totals."""
    daily_totals = ledger.groupBy(
        _wallet_address(), day_of("block_time").alias("payment_date")
    ).agg(
        count("*").alias("payment_count"),
        sum_amounts("value_usdc").alias("total_usdc"),
        count_distinct(lower("from_address")).alias("sender_count"),
    )
    wallet_window = Window.partitionBy("wallet_address").orderBy(
        unix_date("payment_date")
    )
    return daily_totals.withColumns(
        {
            "trailing_7d_usdc": F.sum("total_usdc")
            .over(wallet_window.rangeBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "running_usdc": F.sum("total_usdc").over(wallet_window).cast(TOTAL_TYPE),
        }
    )


def weekly_ranks(ledger: DataFrame) -> DataFrame:
    """Rank wallets by cumulative revenue at the end of each week, with week-over-week rank change."""
    weekly_totals = write_scratch(
        ledger.groupBy(_wallet_address(), week_of("block_time").alias("paid_week")).agg(
            sum_amounts("value_usdc").alias("paid_usdc")
        ),
        last_week=F.max("paid_week"),
    )
    wallet_window = Window.partitionBy("wallet_address").orderBy("paid_week")
    weeks_until_next_payment = sequence(
        "paid_week",
        coalesce(
            date_sub(lead("paid_week").over(wallet_window), 7),
            lit(weekly_totals.measures["last_week"]).cast("date"),
        ),
        expr("INTERVAL 7 DAY"),
    )
    week_usdc = when(col("week_start") == col("paid_week"), col("paid_usdc")).otherwise(
        0
    )
    all_weeks = (
        weekly_totals.rows.withColumns(
            {
                "running_usdc": F.sum("paid_usdc").over(wallet_window).cast(TOTAL_TYPE),
                "weeks": weeks_until_next_payment,
            }
        )
        .withColumn("week_start", explode("weeks"))
        .select(
            "wallet_address", "week_start", week_usdc.alias("week_usdc"), "running_usdc"
        )
    )
    previous_rank = lag("place").over(
        Window.partitionBy("wallet_address").orderBy("week_start")
    )
    return with_rank(all_weeks, "week_start", "running_usdc").withColumn(
        "places_gained", previous_rank - col("place")
    )


def daily_net_flow(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return daily inflow, outflow and running net position for each of the given wallets."""
    deduplicated = transfers.select(
        "seq",
        "from_address",
        "to_address",
        day_of("block_time").alias("flow_date"),
        "value_usdc",
    ).distinct()

    def sum_flow(exclude: str) -> Column:
        return sum_amounts(when(col("direction") != exclude, col("value_usdc")))

    daily_flows = (
        explode_by_wallet(deduplicated)
        .groupBy("wallet_address", "flow_date")
        .agg(
            sum_flow(exclude="out").alias("in_usdc"),
            sum_flow(exclude="in").alias("out_usdc"),
        )
        .join(wallets, "wallet_address")
        .withColumn("net_usdc", (col("in_usdc") - col("out_usdc")).cast(TOTAL_TYPE))
    )
    wallet_window = Window.partitionBy("wallet_address").orderBy("flow_date")
    return daily_flows.withColumn(
        "running_net_usdc", F.sum("net_usdc").over(wallet_window).cast(TOTAL_TYPE)
    )


def revenue_trend(ledger: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit a least-squares line to each wallet's daily revenue, up to the ledger's last day.

    Days without payments count as zero but need no rows, since the fit is derived from sums over
    days with payments. Differences use decimal arithmetic, so a constant series has a slope of
    exactly zero regardless of magnitude.
    """
    last_day = ledger.agg(F.max("block_time").cast("date")).scalar()
    wallet_window = Window.partitionBy("wallet_address")
    first_day = F.min("day").over(wallet_window)
    daily_totals = (
        ledger.groupBy(_wallet_address(), day_of("block_time").alias("day"))
        .agg(sum_amounts("value_usdc").alias("y"))
        .withColumns({"first_day": first_day, "sum_y": F.sum("y").over(wallet_window)})
        .withColumn("day_count", (datediff(last_day, "first_day") + 1).cast("bigint"))
        .filter(col("day_count") >= min_days)
    )
    n = col("day_count")
    y = col("y")
    sum_y = col("sum_y")
    # Center the day index on its mean, doubling it to keep it an integer.
    doubled_centered_x = 2 * datediff("day", "first_day") - (n - 1)
    sums = daily_totals.groupBy("wallet_address", n, sum_y).agg(
        count("*").alias("paid_days"),
        F.sum(doubled_centered_x * y).alias("moment"),
        F.sum(((n * y - sum_y).cast("double") / n) ** 2).alias("paid_spread"),
    )
    moment = col("moment")
    x_sum_squares = n.cast("double") * (n * n - 1) / 12
    y_sum_squares = (
        col("paid_spread") + (n - col("paid_days")) * (sum_y.cast("double") / n) ** 2
    )
    slope = moment.cast("double") / 2 / x_sum_squares
    return sums.select(
        "wallet_address",
        n,
        slope.alias("slope"),
        (((n + 1) * sum_y - 3 * moment).cast("double") / (n * (n + 1))).alias(
            "intercept"
        ),
        try_divide(slope**2 * x_sum_squares, y_sum_squares).alias("r_squared"),
    )
