"""The main sync job as a long-running service that consumes a stream of transfers.

A run may advance the cursor only over blocks that the source has fully delivered. The source
reports this with a block watermark: a file with the single column `complete_through_block`, which
arrives with or after a delivery. A watermark-only delivery still advances the cursor. A source
without watermarks must deliver in ascending block order, so that a block is complete once a later
one has arrived.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.times import utc_now
from payledger.jobs.landing import quarantine_malformed
from payledger.jobs.state import append_missing, read_cursor
from payledger.jobs.sync import next_blocks, sync_transfers
from payledger.operators.joins import anti_join_history
from payledger.operators.payments import PAYMENT_COLUMNS, verified_payments
from payledger.operators.registry import Registry
from payledger.operators.transfers import (
    checked_transfers,
    reject_reason,
    tracked_transfers,
)
from payledger.session import run_concurrently
from payledger.settings import POLL_SECONDS, Settings
from payledger.sources.run_log import logged_run
from payledger.sources.schemas import LEDGER, TRANSFERS, TYPED_TRANSFER_COLUMNS, Table
from payledger.sources.scratch import write_scratch
from payledger.sources.store import Draft, Store
from payledger.streaming.batches import make_idempotent_writer, start_foreach_batch

logger = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=POLL_SECONDS)

BLOCK_WATERMARK = "complete_through_block"
DELIVERIES = Table(TRANSFERS.name, {**TRANSFERS.columns, BLOCK_WATERMARK: "bigint"})

PENDING_TRANSFERS = Table(
    "pending_transfers", {"seq": "bigint", **TYPED_TRANSFER_COLUMNS}
)
# Payments that arrived after the cursor passed their block. `repair-from-log` backfills them.
LATE_PAYMENTS = Table(
    "late_payments",
    {"seq": "bigint", **{name: LEDGER.columns[name] for name in PAYMENT_COLUMNS}},
)


class RunCounts(NamedTuple):
    """The number of payments a run added to the ledger, and the number it recorded as late."""

    added: int
    late: int


def _advance_watermark(draft: Draft, block: int | None) -> None:
    if block is not None:
        draft.properties[BLOCK_WATERMARK] = max(
            block, draft.properties.get(BLOCK_WATERMARK, block)
        )


def _record_late_payments(
    draft: Draft, late_transfers: DataFrame, registry: Registry
) -> int:
    """Append new late payments to `LATE_PAYMENTS` and return their count.

    Most redelivered transfers are already in the ledger, so they are dropped before joining names.
    """
    candidates = registry.bound_for_providers(
        registry.sent_by_senders(late_transfers)
    ).distinct()
    missing = anti_join_history(
        candidates, draft.read(LEDGER), "tx_hash", drawn_from=late_transfers
    )
    return append_missing(
        draft, LATE_PAYMENTS, verified_payments(missing, registry), "seq"
    ).count


@dataclass
class Daemon:
    """Runs one sync per micro-batch, each against the current registry and chain head.

    A stream delivers each row once, but a run may process only confirmed blocks. Each batch is
    therefore staged in a table of pending transfers, from which runs consume the eligible rows.
    This also makes failures recoverable: a failed run's transfers stay pending for the next one.

    After the first watermark, block completeness is no longer inferred from the rows. If `marked`
    is set, it never is.
    """

    store: Store
    settings: Settings
    read_registry: Callable[[], Registry]
    read_head: Callable[[], int]
    clock: Callable[[], datetime] = utc_now
    marked: bool = False
    _one_at_a_time: RLock = field(default_factory=RLock, init=False, repr=False)

    def start(
        self, deliveries: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of raw transfers with an optional block watermark column."""
        stage_batch = make_idempotent_writer(self.store, "daemon", self._land)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._one_at_a_time:
                stage_batch(batch, batch_id)
                self._try_run()

        return start_foreach_batch(
            deliveries, self.store, "daemon", process_batch, every
        )

    def serve(self, deliveries: DataFrame, every: timedelta = POLL_INTERVAL) -> None:
        """Run until the stream is stopped, catching up on missed runs while the source is idle."""
        query = self.start(deliveries, every)
        while not query.awaitTermination(every.total_seconds()):
            if not query.status["isDataAvailable"]:
                self._try_run()

    def catch_up(
        self, deliveries: DataFrame, complete_through: int | None = None
    ) -> RunCounts:
        """Ingest all available data, apply the `complete_through` watermark if given, and sync once.

        A source without watermarks is assumed complete up to the chain head, as the log is in a
        batch run. The head is read before ingestion so that it does not cover later arrivals.
        """
        head = self.read_head()
        stage_batch = make_idempotent_writer(self.store, "daemon", self._land)
        with self._one_at_a_time:
            start_foreach_batch(
                deliveries, self.store, "daemon", stage_batch, None
            ).awaitTermination()
            with self.store.transaction() as draft:
                _advance_watermark(draft, complete_through)
            return self.run(unmarked_through=head)

    def run(self, unmarked_through: int | None = None) -> RunCounts:
        """Run one sync over the pending transfers.

        The chain head is capped at the last fully delivered block. For a source without
        watermarks, a caller that knows this block may pass it as `unmarked_through`.
        """
        with self._one_at_a_time, logged_run(self.store) as draft:
            head, registry = self.read_head(), self.read_registry()
            cursor = read_cursor(draft).block
            pending = draft.read(PENDING_TRANSFERS)
            block = col("block_number")
            # Blocks beyond the head cannot be valid yet, and the highest block may be incomplete.
            late_transfer_count, last_complete_block = pending.agg(
                count_if(block <= cursor), F.max(when(block <= head, block - 1))
            ).first()
            if self.marked or BLOCK_WATERMARK in draft.properties:
                head = min(head, draft.properties.get(BLOCK_WATERMARK, 0))
            else:
                head = min(head, unmarked_through or last_complete_block or 0)

            blocks = next_blocks(draft, registry, head)
            if blocks.up_to_date and not late_transfer_count:
                return RunCounts(0, 0)
            late_count = late_transfer_count and _record_late_payments(
                draft, pending.filter(block <= cursor), registry
            )
            result, _ = run_concurrently(
                draft.spark,
                lambda: sync_transfers(draft, pending, registry, head, self.clock()),
                lambda: draft.replace(
                    PENDING_TRANSFERS, pending.filter(block > blocks.next_cursor)
                ),
            )
            return RunCounts(result.added_count, late_count)

    def _try_run(self) -> None:
        try:
            self.run()
        except Exception:
            logger.exception(
                "The run failed. Its transfers stay pending for the next one."
            )

    def _land(self, draft: Draft, batch: DataFrame) -> None:
        if BLOCK_WATERMARK not in batch.columns:
            batch = batch.withColumn(BLOCK_WATERMARK, lit(None).cast("bigint"))
        token = self.settings.token

        def process_rejects_and_watermarks() -> None:
            rejects_and_watermarks = batch.filter(
                reject_reason().isNotNull() | isnotnull(BLOCK_WATERMARK)
            )
            checked = write_scratch(
                checked_transfers(rejects_and_watermarks, token),
                mark=F.max(BLOCK_WATERMARK),
            )
            quarantine_malformed(draft, checked.rows.dropna(subset="seq"))
            _advance_watermark(draft, checked.measures["mark"])

        # Scan the batch twice to avoid materializing all of it in scratch storage.
        tracked = tracked_transfers(batch, token)
        run_concurrently(
            draft.spark,
            lambda: draft.append(PENDING_TRANSFERS, tracked),
            process_rejects_and_watermarks,
        )
