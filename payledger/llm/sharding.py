"""Document sharding by balanced label propagation (based on Ugander and Backstrom, 2013).

Builds evenly sized shards that co-locate linked documents. Linked documents start in random shards.
In each sweep, each one proposes a move to the shard with the most neighbours, and moves are
accepted subject to shard capacity. Unlinked documents are then used to balance the shard sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from payledger.functions.numbers import or_zero
from payledger.llm.frames import (
    fingerprint,
    text_or_empty,
    temp_column_name,
    materialise,
)
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.ordering import (
    preceding_sum,
    with_running_aggregates,
    with_row_number,
)
from payledger.sources.scratch import Generations, materialize, write_scratch

DEFAULT_SHARDS = 8
# Moves between the same two shards with similar gain per byte are hashed into this many buckets,
# which are accepted or rejected separately.
GAIN_BUCKETS = 32


def text_size() -> Column:
    """Return the text size in UTF-8 bytes, plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate (`a`) to the lowest id with the same text (`b`), ignoring null texts."""
    texts = docs.filter(isnotnull("text"))
    hashes = materialize(
        texts.select(col("doc_id").alias("a"), fingerprint("text").alias("key"))
    )
    id_ranges = hashes.groupBy("key").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    return (
        lookup_join(hashes, id_ranges.filter("b < last"), "key")
        .filter("a != b")
        .select("a", "b")
    )


def _shard_loads(assigned: DataFrame, shards: int) -> list[int]:
    sizes = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _water_fill_shards(df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign each row a `shard` in `ticket` order by water-filling the least loaded shards."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    if not total_size:
        return df.withColumn("shard", lit(0))
    level = min(
        (total_size + cumsum) / n
        for n, cumsum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = [
        *accumulate(max(0.0, level - load) for load in loads[:-1]),
        float("inf"),
    ]
    midpoint = col("before") + col("size") / 2
    shard = F.size(F.filter(lit(boundaries), lambda boundary: boundary <= midpoint))
    with_offsets = with_running_aggregates(
        df, (), ["ticket"], before=preceding_sum(col("size"))
    )
    return materialize(with_offsets.withColumn("shard", shard).drop("before"))


def _compute_move_gains(nodes: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Compute each node's `degree`, `cut` edges, best other shard (`target`) and move `gain`."""
    neighbours = nodes.selectExpr("node AS neighbour", "shard AS target")
    edge_counts = (
        lookup_join(edges, neighbours, "neighbour").groupBy("node", "target").count()
    )
    is_cross_shard = col("target") != col("shard")
    candidate = struct("count", xxhash64("node", "target", lit(seed)), "target")
    return (
        nodes.join(edge_counts, "node", "left")
        .groupBy("node", "size", "shard")
        .agg(
            or_zero(F.sum("count")).alias("degree"),
            or_zero(F.sum(when(is_cross_shard, col("count")))).alias("cut"),
            F.max(when(is_cross_shard, candidate)).alias("best"),
        )
        .selectExpr(
            "* EXCEPT (best)", "best.target", "best.count - (degree - cut) AS gain"
        )
    )


def _propose_moves(gains: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Return moves with positive gain, each in a bucket (`lot`) that increases with gain per byte.

    Two neighbours that swapped shards would remain separated, so one move is deferred. Even sweeps
    defer the higher-degree node. Odd sweeps defer the other one, in case its target shard is full.
    """
    rank = struct("degree", xxhash64("node"), "node")
    candidates = gains.filter("gain > 0").withColumn("rank", rank)
    neighbours = candidates.selectExpr(
        "node AS neighbour", "shard AS target", "rank AS rival_rank"
    )
    candidate_edges = lookup_join(
        edges, candidates.select("node", "target", "rank"), "node"
    )
    should_defer = "rank < rival_rank" if seed % 2 else "rank > rival_rank"
    deferred = lookup_join(candidate_edges, neighbours, ["neighbour", "target"]).filter(
        should_defer
    )
    tier = floor(log2(col("gain") / greatest("size", lit(1))))
    bucket = tier * GAIN_BUCKETS + pmod(xxhash64("node", lit(seed)), lit(GAIN_BUCKETS))
    moves = candidates.join(deferred.select("node").distinct(), "node", "anti")
    return moves.select("node", "size", "shard", "target", bucket.alias("lot"))


def _admission_thresholds(
    buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> list[int | None]:
    """Return the minimum move `priority` each shard accepts, or None if it accepts no moves.

    All moves are accepted initially so that full shards can swap documents. Overloaded shards then
    reject their lowest-priority incoming moves until no shard is overloaded.
    """
    new_loads = list(loads)
    incoming = [[] for _ in loads]
    for bucket in sorted(buckets, key=lambda bucket: -bucket.priority):
        incoming[bucket.target].append(bucket)
        new_loads[bucket.target] += bucket.size
        new_loads[bucket.shard] -= bucket.size
    while overloaded := [
        i for i, load in enumerate(new_loads) if load > max(capacity, loads[i])
    ]:
        rejected = incoming[overloaded[0]].pop()
        new_loads[rejected.target] -= rejected.size
        new_loads[rejected.shard] += rejected.size
    return [accepted[-1].priority if accepted else None for accepted in incoming]


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, capacity: float, max_sweeps: int
) -> DataFrame:
    """Refine each node's `shard`, stopping early if two sweeps fail to reduce the edge cut."""
    generations, cut_sizes = Generations(), []
    priority = col("lot") * shards + col("shard")
    for sweep in range(max_sweeps):
        gains = generations.write(
            _compute_move_gains(nodes, edges, sweep),
            cut=F.sum("cut"),
            wishes=count_if(col("gain") > 0),
        )
        nodes = gains.rows.select("node", "size", "shard")
        cut_sizes.append(gains.measures["cut"])
        if not gains.measures["wishes"] or (
            len(cut_sizes) > 2 and min(cut_sizes[-2:]) >= cut_sizes[-3]
        ):
            break
        moves = materialize(
            _propose_moves(gains.rows, edges, sweep).withColumn("priority", priority)
        )
        # Safe to collect: one row per shard pair and gain bucket, regardless of document count.
        buckets = moves.groupBy("shard", "target", "priority").agg(
            F.sum("size").alias("size")
        )
        thresholds = lit(
            _admission_thresholds(
                buckets.collect(), _shard_loads(nodes, shards), capacity
            )
        )
        accepted_moves = moves.filter(col("priority") >= thresholds[col("target")])
        with_targets = nodes.join(
            accepted_moves.select("node", "target"), "node", "left"
        )
        nodes = with_targets.select(
            "node", "size", coalesce("target", "shard").alias("shard")
        )
    return nodes


def _partition_graph(
    items: DataFrame, links: DataFrame, shards: int, slack: float, max_sweeps: int
) -> DataFrame:
    """Add a `shard` and a row number within it (`place`) to rows with `node`, `size` and `ticket`."""
    staged = write_scratch(items, total=F.sum("size"))
    total_size = staged.measures["total"] or 0
    pairs = links.filter("a != b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    symmetric_pairs = pairs.union(pairs.select("b", "a"))
    edges = materialize(symmetric_pairs.toDF("node", "neighbour").distinct())
    endpoints = edges.select("node").distinct()

    linked = (
        lookup_join(staged.rows, endpoints, "node", "semi")
        .groupBy("node")
        .agg(F.sum("size"))
    )
    initial_nodes = linked.toDF("node", "size").withColumn("ticket", xxhash64("node"))
    nodes = _water_fill_shards(materialize(initial_nodes), [0] * shards).drop("ticket")
    nodes = _propagate_labels(
        nodes, edges, shards, total_size / shards * (1 + slack), max_sweeps
    )

    df = materialize(
        lookup_join(staged.rows, nodes.select("node", "shard"), "node", "left")
    )
    assigned = df.filter("shard IS NOT NULL")
    unassigned = df.filter("shard IS NULL").drop("shard")
    # Assign small documents last to correct the imbalance left by large ones.
    is_large = col("size") > total_size / max(1, staged.count)
    for subset in (unassigned.filter(is_large), unassigned.filter(~is_large)):
        assigned = union_by_name(
            assigned, _water_fill_shards(subset, _shard_loads(assigned, shards))
        )
    return with_row_number(assigned, ["node", "ticket"], "shard")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = DEFAULT_SHARDS,
    slack: float = 0.01,
    max_sweeps: int = 12,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    `docs` must have `doc_id` and `size` columns. `links` contains undirected edges between ids `a`
    and `b`. Moves never grow a shard beyond `1 + slack` times the mean shard size, so a group too
    large for one shard is split.

    - Null links, duplicate links, self-loops and links to unknown ids are ignored.
    - Rows with a null id are unlinked. Rows sharing an id are co-located if that id has links.
    - Null and negative sizes count as zero. An oversized document puts its shard over capacity.
    - Slots are ordered by `doc_id`, then by row hash. Duplicate rows each get their own slot.
    - Empty input returns an empty DataFrame.
    - Existing `shard` and `slot` columns are overwritten. Other columns are preserved.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be at least 1, and slack must not be negative")
    aliases = [f"c{i}" for i in range(len(docs.columns))]
    tmp_col = temp_column_name()
    size = greatest(col("size"), lit(0)).cast("bigint")
    items = docs.select("*", col("doc_id").cast("bigint"), size).toDF(
        *aliases, "node", "size"
    )
    items = items.withColumn("ticket", xxhash64(struct(*aliases).cast("string")))
    position = struct("shard", (col("place") - 1).alias("slot")).alias("position")
    assigned = materialise(
        docs.sparkSession,
        lambda: _partition_graph(items, links, shards, slack, max_sweeps).select(
            *aliases, position
        ),
    ).rows.toDF(*docs.columns, tmp_col)
    return assigned.withColumns({c: col(tmp_col)[c] for c in ("shard", "slot")}).drop(
        tmp_col
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by `shard`, with file names sorting in `slot` order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
