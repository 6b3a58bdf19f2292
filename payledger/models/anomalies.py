"""Score how anomalous each payment is for its sender by amount, hour of day and recipient.

Each score component is a surprisal: the negative log-likelihood of the payment given the sender's
other payments. Leave-one-out statistics prevent an outlier from masking itself. Sender statistics
are smoothed towards the global statistics to handle senders with little history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    desc,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    lower,
    struct,
)

from payledger.operators.joins import lookup_join
from payledger.operators.ordering import with_row_number

# Weight of the global prior, as a pseudo-count of payments per sender.
PRIOR_PAYMENTS = 4
# Log amounts are modelled as Student's t, whose heavy tails tolerate occasional large purchases.
DEGREES_OF_FREEDOM = 8
MIN_VARIANCE = 0.01
UNITS_PER_TOKEN = 1_000_000


def _smoothed_mean(leave_one_out_sum: Column, prior_mean: Column | float) -> Column:
    """Return the sender's leave-one-out mean, smoothed towards the prior."""
    return (leave_one_out_sum + PRIOR_PAYMENTS * prior_mean) / (
        col("sender_payments") - 1 + PRIOR_PAYMENTS
    )


def _amount_surprisal(global_mean: float, global_mean_square: float) -> Column:
    log_amount = col("log_amount")
    mean = _smoothed_mean(col("sender_sum") - log_amount, global_mean)
    mean_square = _smoothed_mean(
        col("sender_squares") - log_amount**2, global_mean_square
    )
    variance = greatest(mean_square - mean**2, lit(MIN_VARIANCE))
    squared_z_score = (log_amount - mean) ** 2 / variance
    return (DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z_score / DEGREES_OF_FREEDOM)


def _category_counts(payments: DataFrame, column: str) -> DataFrame:
    """Count payments for each value of `column`, both per sender and globally."""
    sender_counts = payments.groupBy("from_address", column).agg(
        count("*").alias(f"own_{column}")
    )
    global_counts = sender_counts.groupBy(column).agg(
        F.sum(f"own_{column}").alias(f"all_{column}")
    )
    return lookup_join(sender_counts, global_counts, column)


def _category_surprisal(column: str, total_payments: int) -> Column:
    return -ln(
        _smoothed_mean(col(f"own_{column}") - 1, col(f"all_{column}") / total_payments)
    )


def anomaly_scores(ledger: DataFrame) -> DataFrame:
    """Return each payment with its three surprisals, total score, main contributor and rank."""
    base_units = greatest(col("value_usdc").cast("double"), lit(0.0)) * UNITS_PER_TOKEN
    output_columns = [
        "tx_hash",
        "from_address",
        "wallet_address",
        "block_time",
        "value_usdc",
    ]
    payments = ledger.withColumns(
        {"from_address": lower("from_address"), "wallet_address": lower("to_address")}
    ).select(
        *output_columns,
        hour("block_time").alias("hour"),
        log1p(base_units).alias("log_amount"),
    )

    log_amount = col("log_amount")
    total_payments, mean, mean_square = payments.agg(
        count("*"), avg(log_amount), avg(log_amount**2)
    ).first()
    sender_stats = payments.groupBy("from_address").agg(
        count("*").alias("sender_payments"),
        F.sum(log_amount).alias("sender_sum"),
        F.sum(log_amount**2).alias("sender_squares"),
    )
    hour_stats = lookup_join(
        _category_counts(payments, "hour"), sender_stats, "from_address"
    )
    recipient_stats = _category_counts(payments, "wallet_address")
    enriched = lookup_join(payments, hour_stats, ["from_address", "hour"])
    enriched = lookup_join(
        enriched, recipient_stats, ["from_address", "wallet_address"]
    )

    surprisals = {
        "amount": _amount_surprisal(mean or 0.0, mean_square or 0.0),
        "timing": _category_surprisal("hour", total_payments or 1),
        "recipient": _category_surprisal("wallet_address", total_payments or 1),
    }
    components = {reason: col(f"{reason}_surprise") for reason in surprisals}
    top_component = greatest(
        *(
            struct(value.alias("size"), lit(name).alias("name"))
            for name, value in components.items()
        )
    )
    # Round to six decimals so that floating-point summation order does not affect tie-breaking.
    score = bround(sum(components.values()), 6)
    scored = enriched.select(
        *output_columns,
        *(
            surprisal.alias(f"{reason}_surprise")
            for reason, surprisal in surprisals.items()
        ),
    ).withColumns({"anomaly_score": score, "main_reason": top_component["name"]})
    return with_row_number(scored, [desc("anomaly_score"), "tx_hash"])
