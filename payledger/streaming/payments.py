"""Live payments and revenue, updated as transfers arrive without waiting for confirmation.

Both jobs join the registry on a skewed key: a third of a batch may go to one wallet. Spark applies
skew join optimization only to streams without stateful operators, so these jobs use none. They
deduplicate redelivered rows against a table of already processed payments instead.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.numbers import TOTAL_TYPE, sum_amounts
from payledger.functions.times import interval
from payledger.jobs.state import append_missing
from payledger.operators.payments import PAYMENT_COLUMNS, verified_payments
from payledger.operators.registry import Registry
from payledger.operators.transfers import tracked_transfers
from payledger.sources.schemas import LEDGER, TIMESTAMP_TYPE, Table
from payledger.sources.store import Draft, Store
from payledger.streaming.batches import start_job

WINDOW_DURATION = "10 minutes"
LATENESS_THRESHOLD = timedelta(hours=1)

LIVE_PAYMENTS = Table(
    "live_payments",
    {
        "seq": "bigint",
        **{name: LEDGER.columns[name] for name in PAYMENT_COLUMNS},
        "landed_at": TIMESTAMP_TYPE,
    },
)

COUNTED_PAYMENTS = Table(
    "counted_payments",
    {
        name: LIVE_PAYMENTS.columns[name]
        for name in ("seq", "to_address", "block_time", "value_usdc", "landed_at")
    },
)

WINDOW_METRICS = {
    "payment_count": "bigint",
    "total_usdc": TOTAL_TYPE,
    "late_count": "bigint",
    "late_usdc": TOTAL_TYPE,
}


def _aggregate_windows(increments: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in WINDOW_METRICS]
    return increments.groupBy("wallet_address", "window_start").agg(*sums)


REVENUE_WINDOWS = Table(
    "revenue_windows",
    {"wallet_address": "string", "window_start": TIMESTAMP_TYPE, **WINDOW_METRICS},
    resolve=_aggregate_windows,
)


def _append_new_payments(
    draft: Draft, table: Table, batch: DataFrame, registry: Registry
) -> DataFrame:
    """Append the batch's verified payments that are not yet in `table`, and return them."""
    payments = verified_payments(
        tracked_transfers(batch, registry.settings.token), registry
    )
    return append_missing(draft, table, payments, "seq").rows


def start_verified_payments(
    transfers: DataFrame,
    read_registry: Callable[[], Registry],
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each payment to `LIVE_PAYMENTS` once, verified against the current registry."""

    def append_payments(draft: Draft, batch: DataFrame) -> None:
        _append_new_payments(draft, LIVE_PAYMENTS, batch, read_registry())

    return start_job(transfers, store, "live_payments", append_payments, every)


def revenue_windows(payments: DataFrame) -> DataFrame:
    """Aggregate revenue by wallet and block time window, counting late payments separately."""
    is_late = col("landed_at") > col("block_time") + interval(LATENESS_THRESHOLD)
    amount = col("value_usdc")
    return payments.groupBy(
        col("to_address").alias("wallet_address"),
        window("block_time", WINDOW_DURATION)["start"].alias("window_start"),
    ).agg(
        count_if(~is_late).alias("payment_count"),
        sum_amounts(when(~is_late, amount)).alias("total_usdc"),
        count_if(is_late).alias("late_count"),
        sum_amounts(when(is_late, amount)).alias("late_usdc"),
    )


def start_revenue_windows(
    transfers: DataFrame,
    read_registry: Callable[[], Registry],
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update `REVENUE_WINDOWS`, counting each payment once regardless of lateness."""

    def update_revenue(draft: Draft, batch: DataFrame) -> None:
        new_payments = _append_new_payments(
            draft, COUNTED_PAYMENTS, batch, read_registry()
        )
        draft.append(REVENUE_WINDOWS, revenue_windows(new_payments))

    return start_job(transfers, store, "revenue_windows", update_revenue, every)
