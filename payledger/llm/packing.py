"""Pack documents into training sequences of several allowed lengths.

Only documents longer than the maximum sequence length are split (Ding et al., 2024). The pieces are
shuffled into fixed-size groups, so each group reflects the corpus's length distribution and wastes
at most a few sequences compared with packing globally. Each task packs one group at a time.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from payledger.operators.joins import union_by_name
from payledger.operators.ordering import with_row_number
from payledger.sources.scratch import materialize

SequenceCosts = Mapping[int, float]

PIECES_PER_GROUP = 10_000

_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece bigint, start bigint, n_tokens bigint, "
    "sequence_id bigint, offset bigint, capacity bigint"
)


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096),
    overhead: int = 64,
    model_width: int = 4096,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length, including fixed overhead and attention."""
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def _best_fit_decreasing(
    lengths: Sequence[int], costs: SequenceCosts
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's sequence id and offset, and each sequence's token count.

    `lengths` must be in descending order. If a piece fits no open sequence, a new one is opened at
    the size with the lowest cost per token, given the number of tokens left to pack.
    """
    sequence_ids, offsets, loads = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(n, remaining_tokens), n)
                for n, cost in costs.items()
                if n >= length
            )
            sequence_id = len(loads)
            loads.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(loads[sequence_id])
        loads[sequence_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    return sequence_ids, offsets, loads


def pack_lengths(
    lengths: Sequence[int], costs: SequenceCosts
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's sequence id and offset, and each sequence's capacity.

    `lengths` must be in descending order. Larger sequences pack more tightly but smaller ones may
    be cheaper, so packing is tried with each size as the minimum. Every sequence is then resized to
    the cheapest size that fits its contents, and the packing with the lowest total cost is returned.
    """
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    packings = []
    for min_size in sorted(costs):
        eligible_costs = {
            size: cost for size, cost in costs.items() if size >= min_size
        }
        sequence_ids, offsets, loads = _best_fit_decreasing(lengths, eligible_costs)
        capacities = [
            next(size for size in sizes_by_cost if size >= load) for load in loads
        ]
        packings.append((sequence_ids, offsets, capacities))
    return min(packings, key=lambda packing: sum(costs[size] for size in packing[2]))


def pack_sequences(
    docs: DataFrame,
    costs: SequenceCosts | None = None,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack documents, given as `doc_id` and `n_tokens`, so each token is in exactly one sequence.

    `costs` maps each allowed sequence length to its cost per sequence. The result has one row per
    piece: `n_tokens` tokens from `start` in document `doc_id` are placed at `offset` in
    `sequence_id`, whose length is `capacity`. Pieces are numbered from 0. Sequence ids are unique
    but not consecutive.

    - A document with a zero, null or negative token count gets one zero-token row with no sequence.
    - A document of any length is split into pieces of the maximum size, plus a remainder.
    - Null ids and duplicate rows are packed like any other row, without deduplication.
    - Ties are broken by a hash of the piece, so input order and partitioning do not matter.
    - Empty input produces empty output. Other columns are ignored.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or group_pieces < 1:
        raise ValueError("sequence lengths and group_pieces must be at least 1")
    max_length = max(costs)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("place", "ascending")])
        sequence_ids, offsets, capacities = pack_lengths(
            group["n_tokens"].to_pylist(), costs
        )
        placements = {
            "sequence_id": group["group"].to_numpy() * group_pieces + sequence_ids,
            "offset": offsets,
            "capacity": np.take(capacities, sequence_ids),
        }
        return pa.table({name: group[name] for name in piece_columns} | placements)

    total_tokens = greatest(col("n_tokens"), lit(0)).cast("bigint").alias("total")
    token_counts_df = materialize(
        docs.select(col("doc_id").cast("bigint").alias("doc_id"), total_tokens)
    )
    last_start = greatest(col("total") - 1, lit(0))
    starts = sequence(lit(0).cast("bigint"), last_start, lit(max_length))
    pieces_df = token_counts_df.withColumn("start", explode(starts)).select(
        "doc_id",
        expr(f"start div {max_length}").alias("piece"),
        "start",
        least(col("total") - col("start"), lit(max_length)).alias("n_tokens"),
    )
    piece_columns = pieces_df.columns
    shuffled_df = with_row_number(
        pieces_df.filter("n_tokens > 0"), [xxhash64(*piece_columns), *piece_columns]
    )
    groups_df = shuffled_df.withColumn("group", expr(f"(place - 1) div {group_pieces}"))
    packed_df = groups_df.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    return union_by_name(packed_df, pieces_df.filter("n_tokens = 0"))
