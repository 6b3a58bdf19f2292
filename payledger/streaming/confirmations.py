"""Buffer landed transfers until a stream of chain heads shows they reached confirmation depth."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.times import timestamp
from payledger.operators.blocks import filter_valid_heads
from payledger.operators.head_history import HeadHistory
from payledger.operators.joins import union_by_name
from payledger.operators.ordering import first_per_group
from payledger.operators.transfers import tracked_transfers
from payledger.settings import Settings
from payledger.sources.schemas import TIMESTAMP_TYPE, Table
from payledger.sources.scratch import write_scratch
from payledger.sources.store import Draft, Store
from payledger.streaming.batches import start_job

CHAIN_HEADS = Table(
    "chain_heads",
    {"poll_id": "bigint", "fetched_at": TIMESTAMP_TYPE, "height": "bigint"},
)

HELD_TRANSFERS = Table(
    "held_transfers",
    {
        "seq": "bigint",
        "tx_hash": "string",
        "block_number": "bigint",
        "landed_at": TIMESTAMP_TYPE,
    },
)

RELEASED_TRANSFERS = Table(
    "released_transfers",
    {
        **HELD_TRANSFERS.columns,
        "poll_id": "bigint",
        "confirmed_at": TIMESTAMP_TYPE,
        "head_block": "bigint",
    },
    resolve=lambda df: first_per_group(df, "seq", ["confirmed_at", "poll_id"]),
)


def _release_confirmed(depth: int, draft: Draft, batch: DataFrame) -> None:
    staged_batch = write_scratch(batch.distinct(), earliest_head=F.min("fetched_at"))
    draft.append(CHAIN_HEADS, staged_batch.rows.filter(isnotnull("poll_id")))
    history = HeadHistory(draft.read(CHAIN_HEADS))

    landed_df = HELD_TRANSFERS.conform(staged_batch.rows.filter(isnotnull("seq")))
    held_df = draft.read(HELD_TRANSFERS).union(landed_df)
    # An out-of-order head may give an already released transfer an earlier confirmation time.
    needs_recheck = col("confirmed_at") >= timestamp(
        staged_batch.measures["earliest_head"]
    )
    recheck_df = HELD_TRANSFERS.conform(
        draft.read(RELEASED_TRANSFERS, written=needs_recheck)
    )

    released = draft.append(
        RELEASED_TRANSFERS, history.confirmations(held_df.union(recheck_df), depth)
    )
    draft.replace(HELD_TRANSFERS, held_df.join(released.rows, "seq", "anti").distinct())


def start_confirmations(
    transfers: DataFrame,
    head_responses: DataFrame,
    settings: Settings,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Move each transfer from `HELD_TRANSFERS` to `RELEASED_TRANSFERS` once a head confirms it.

    The streams share no join key and the wait is unbounded, which rules out a stream-stream join.
    They are unioned instead, and each batch matches held transfers against all heads seen so far.
    """
    landed_df = HELD_TRANSFERS.conform(tracked_transfers(transfers, settings.token))
    release_step = partial(_release_confirmed, settings.safety_buffer)
    events_df = union_by_name(landed_df, filter_valid_heads(head_responses))
    return start_job(events_df, store, "confirmations", release_step, every)
