"""A synthetic market dataset small enough to verify by hand.

Provider alpha has its own wallet, beta and gamma share one, and idle receives no payments.
Ann and Bob are senders.
"""

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from payledger import Settings
from payledger.jobs.sync import SyncResult, sync_transfer_log
from payledger.operators.registry import Registry
from payledger.operators.transfers import tracked_transfers
from payledger.sources.run_log import logged_run
from payledger.sources.schemas import ENTRIES, NOTES, TRANSFERS
from payledger.sources.store import Store
from tests.rows import (
    RUN_AT,
    TOKEN,
    address,
    write_input_file,
    entry,
    make_df,
    hash_of,
    make_note,
    make_transfer,
    upper,
)

# Candidate providers as (entry name, wallet name, provider ID).
PROVIDER_CLAIMS = [
    ("alpha.grid.hub", "alpha", "alpha.node"),
    ("beta.grid.hub", "shared", "beta.node"),
    ("gamma.grid.hub", "shared", "gamma.node"),
    ("idle.grid.hub", "idle", "idle.node"),
    ("no-id.grid.hub", "no-id", None),
    ("too-deep.alpha.grid.hub", "too-deep", "too-deep.node"),
    ("elsewhere.grid.node", "elsewhere", "elsewhere.node"),
]

ENTRY_ROWS = [
    *map(entry, ["hub", "grid.hub", "node", "grid.node", "bob.node"]),
    *(entry(name) for name, _, _ in PROVIDER_CLAIMS),
    entry("ann.node", tba=address("ann's other account")),
    entry("grid-wallet.ann.node", tba=upper(address("ann"))),
    entry("grid-wallet.bob.node", tba=address("bob")),
]

NOTE_ROWS = [
    *(
        make_note(name, "~wallet", upper(address(wallet)))
        for name, wallet, _ in PROVIDER_CLAIMS
    ),
    *(
        make_note(name, "~provider-id", provider_id)
        for name, _, provider_id in PROVIDER_CLAIMS
    ),
    make_note("idle.grid.hub", "~wallet", address("idle") + " (old)"),
]

TRANSFER_ROWS = [
    make_transfer(1, 10, "ann", "alpha", 1_500_000, from_address=upper(address("ann"))),
    make_transfer(2, 20, "bob", "alpha", 250_000, to_address=upper(address("alpha"))),
    make_transfer(3, 20, "bob", "alpha", 999, tx_hash=hash_of(2)),
    make_transfer(4, 30, "ann", "shared", 2_000_000),
    make_transfer(4, 30, "ann", "shared", 2_000_000),
    make_transfer(5, 31, "alpha", "ann", 700_000),
    make_transfer(6, 32, "ann's other account", "alpha", 4_000_000),
    make_transfer(7, 33, "stranger", "alpha"),
    make_transfer(8, 34, "ann", "no-id"),
    make_transfer(9, 35, "ann", "too-deep"),
    make_transfer(10, 36, "ann", "alpha", contract_address=address("another token")),
    make_transfer(11, 37, "ann", "alpha", raw_value="1.5"),
    make_transfer(12, 90, "ann", "alpha", 1),
    make_transfer(13, 91, "bob", "shared", 3_000_000),
]

# (total USDC, payment count, unique senders) per provider at chain head blocks 100 and 101.
EXPECTED_METRICS_AT_HEAD_100 = {
    "alpha.grid.hub": (Decimal("1.750001"), 3, 2),
    "beta.grid.hub": (2, 1, 1),
    "gamma.grid.hub": (2, 1, 1),
    "idle.grid.hub": (0, 0, 0),
}
EXPECTED_METRICS_AT_HEAD_101 = {
    **EXPECTED_METRICS_AT_HEAD_100,
    "beta.grid.hub": (5, 2, 2),
    "gamma.grid.hub": (5, 2, 2),
}


def registry(spark: SparkSession, notes=NOTE_ROWS, **settings) -> Registry:
    entries = make_df(spark, ENTRIES, ENTRY_ROWS)
    return Registry(entries, make_df(spark, NOTES, notes), Settings(**settings))


def tracked(spark: SparkSession, transfers=TRANSFER_ROWS) -> DataFrame:
    return tracked_transfers(make_df(spark, TRANSFERS, transfers), TOKEN)


def run(
    store: Store, head: int, transfers=TRANSFER_ROWS, **registry_overrides
) -> SyncResult:
    """Append transfers to an input log next to the store, then run and commit one sync."""
    log_dir = write_input_file(
        Path(urlparse(store.root).path + "-inputs"), TRANSFERS, transfers
    )
    name_registry = registry(store.spark, **registry_overrides)
    with logged_run(store) as txn:
        return sync_transfer_log(txn, log_dir, name_registry, head, RUN_AT)


def collect_provider_metrics(leaderboard: DataFrame) -> dict[str, tuple]:
    metric_columns = ["total_usdc_received", "transaction_count", "unique_sender_count"]
    return {
        row[0]: row[1:]
        for row in leaderboard.select("provider_entry_name", *metric_columns).collect()
    }
