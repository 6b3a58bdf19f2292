"""Access to a deployment directory: its input tables and, after setup, its state store."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from payledger.errors import NotSetUp
from payledger.jobs.maintenance import load_state
from payledger.jobs.state import cursor_table
from payledger.operators.blocks import BlockRange, get_chain_height, get_stored_cursor
from payledger.operators.payments import verified_payments
from payledger.operators.registry import Registry
from payledger.operators.transfers import tracked_transfers
from payledger.settings import SPARK_CONF_KEYS, Settings
from payledger.sources.inputs import InputTables
from payledger.sources.run_log import read_run_log
from payledger.sources.schemas import GLOBAL_STATE, LEADERBOARD, LEDGER, RUN_LOG, Table
from payledger.sources.scratch import new_scratch_folder
from payledger.sources.store import Draft, Snapshot, Store

STATE_FOLDER = "state"

# Default row timestamp, fixed so that query results are reproducible.
RUN_TIME = datetime(2025, 5, 1)
# Reference time for detecting stale providers in the stored leaderboard.
CHECK_TIME = datetime(2025, 3, 15)
# Default provider wallet for single-wallet queries.
WATCHED_WALLET = "0x047bdb201fa199858243131e8589ba35013abc5e"
# The transfer log starts at this block, so older ledger rows cannot be reconciled.
FIRST_LOGGED_BLOCK = 9_000_000

# The legacy per-wallet cursor deployment uses a different namespace and lets any account pay.
PER_WALLET_SETTINGS = Settings(namespace="grid-beta.hub", sender_prefix="")

_STATE_READERS = {
    LEDGER.name: lambda state: state.read(LEDGER),
    LEADERBOARD.name: lambda state: state.read(LEADERBOARD),
    GLOBAL_STATE.name: cursor_table,
    RUN_LOG.name: read_run_log,
}


@dataclass(frozen=True)
class Deployment(InputTables):
    """A directory of input tables and the settings used to process them.

    Before setup, the ledger, leaderboard, cursor and run log are read as regular input tables.
    After setup, they are read from the state store.

    Settings are resolved in order of precedence: Spark session config, settings persisted in the
    state store, then `defaults`.
    """

    defaults: Settings = Settings()
    state_folder: str | None = None

    @cached_property
    def _chosen_settings(self) -> dict[str, str | int]:
        overrides = dict(self._state.properties.get("settings", {}))
        for name, conf_key in SPARK_CONF_KEYS.items():
            if (raw_value := self.spark.conf.get(conf_key, None)) is not None:
                overrides[name] = type(getattr(self.defaults, name))(raw_value)
        return overrides

    @property
    def settings(self) -> Settings:
        """The effective settings that determine which transfers count as payments."""
        return replace(self.defaults, **self._chosen_settings)

    def remember_settings(self, transaction: Draft) -> None:
        """Stage the setting overrides for commit so that later jobs and queries inherit them."""
        if self._chosen_settings:
            transaction.properties["settings"] = self._chosen_settings

    @cached_property
    def store(self) -> Store:
        """The state store for this deployment."""
        return Store(self.spark, self.state_folder or f"{self.folder}/{STATE_FOLDER}")

    @cached_property
    def _state(self) -> Snapshot:
        return self.store.snapshot()

    def prepared_store(self) -> Store:
        """Return the state store, or raise `NotSetUp` if it has not been initialized.

        This keeps jobs from mistaking an uninitialized store for an empty ledger.
        """
        if not self._state.version:
            raise NotSetUp(f"{self.folder} has no state yet; run the setup first")
        return self.store

    def read(self, table: Table) -> DataFrame:
        """Read an input table, or a state table from the cached snapshot."""
        if table.name in _STATE_READERS and self._state.version:
            return _STATE_READERS[table.name](self._state)
        return super().read(table)

    def read_registry(self) -> Registry:
        """Read the current registry."""
        return Registry(self.entries, self.notes, self.settings)

    def read_head(self) -> int:
        """Read the block number of the current chain head."""
        return get_chain_height(self.head_responses)

    @cached_property
    def registry(self) -> Registry:
        """The cached registry, shared by all steps of a query."""
        return self.read_registry()

    @cached_property
    def cursor(self) -> int:
        """The stored cursor."""
        return get_stored_cursor(self.global_state)

    @cached_property
    def next_blocks(self) -> BlockRange:
        """The block range to process in the next run."""
        return BlockRange(self.cursor, self.read_head(), self.settings.safety_buffer)

    @property
    def tracked(self) -> DataFrame:
        """The valid transfers of the tracked token, including duplicates."""
        return tracked_transfers(self.transfers, self.settings.token)

    @property
    def payments(self) -> DataFrame:
        """The deduplicated verified payments across all blocks."""
        return verified_payments(self.tracked, self.registry)

    def empty_store(self) -> Store:
        """Create an empty temporary store."""
        return Store(self.spark, new_scratch_folder(self.spark, "store"))

    def trial_store(self) -> Store:
        """Create a temporary store seeded with the stored ledger, leaderboard and cursor."""
        store = self.empty_store()
        with store.transaction() as transaction:
            transaction.branch_from(self._state)
            load_state(transaction, self, copy=False)
        return store
