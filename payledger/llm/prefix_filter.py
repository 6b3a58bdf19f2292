"""Candidate pair generation for a set-similarity join (Xiao, Wang, Lin and Yu, 2008).

Under a global shingle ordering, two similar sets must share a shingle in their prefixes, so only
the prefixes are indexed. A posting holds the `shingle`, the set's `node` and `size`, the number of
remaining shingles (`rest`) and a signature of them (`suffix`). It also holds a `component`: nodes
in the same component are already known to be connected and are not paired.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from payledger.llm.batches import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from payledger.llm.shingles import min_required_overlap
from payledger.operators.joins import lookup_join
from payledger.session import get_shuffle_partitions
from payledger.sources.scratch import materialize

# A suffix signature stores the number of shingles in each hash bucket, modulo 256, so that it fits
# in one 64-bit word.
SUFFIX_PARTS = 8
# Each shingle's self-join is split into tiles of about this many postings per side.
TILE = 500

POSTING_FIELDS = ["node", "component", "size", "rest", "suffix"]
_POSTINGS_SCHEMA = (
    "shingle bigint, node bigint, size bigint, rest bigint, suffix bigint"
)
_SETS_PER_BATCH = 500


def _generate_postings(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SETS_PER_BATCH):
            sets = batch.slice(start, _SETS_PER_BATCH)
            shingles, lengths = flatten_list_array(sets["shared"])
            sizes = sets["size"].to_numpy()
            offsets = lengths_to_offsets(lengths)
            prefix_lengths = lengths - min_required_overlap(sizes, threshold) + 1
            positions = concat_ranges(offsets[:-1], prefix_lengths)
            set_indices = lengths_to_segment_ids(prefix_lengths)
            last_positions = offsets[1:][set_indices] - 1
            one_hot = np.eye(SUFFIX_PARTS, dtype=np.uint8)[shingles % SUFFIX_PARTS]
            cumulative_counts = np.cumsum(one_hot, axis=0, dtype=np.uint8)
            yield pa.record_batch(
                {
                    "shingle": shingles[positions],
                    "node": sets["node"].to_numpy()[set_indices],
                    "size": sizes[set_indices],
                    "rest": last_positions - positions,
                    "suffix": (
                        cumulative_counts[last_positions] - cumulative_counts[positions]
                    )
                    .view(np.int64)
                    .ravel(),
                }
            )


def prefix_postings(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix postings from sets with a `node`, a `size` and `shared` shingles, rarest first.

    Shingles unique to a set sort before the shared ones and cannot match, so they are not indexed.
    """
    input_df = sets_df.select("node", "size", "shared")
    postings_df = input_df.mapInArrow(
        partial(_generate_postings, threshold), _POSTINGS_SCHEMA
    )
    return postings_df.withColumn("component", col("node"))


def meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _hamming_lower_bound(suffix: Column, other_suffix: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two suffixes."""
    bucket_diffs = (
        (
            shiftright(suffix, shift).bitwiseAND(255)
            - shiftright(other_suffix, shift).bitwiseAND(255)
        )
        for shift in range(0, 8 * SUFFIX_PARTS, 8)
    )
    return sum(128 - F.abs(F.abs(diff) - 128) for diff in bucket_diffs)


def _filter_candidate_pairs(pairs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs whose postings `a` and `b` pass the length, position and suffix filters.

    The bounds assume the joined shingle is the first one the two sets share. A similar pair is also
    joined on that first shingle, so it is safe to reject it on later ones.
    """
    a, b = col("a"), col("b")
    total_size = a["size"] + b["size"]
    min_hamming_distance = _hamming_lower_bound(a["suffix"], b["suffix"])
    overlap_by_length = least(a["size"], b["size"])
    overlap_by_position = 1 + least(a["rest"], b["rest"])
    overlap_by_suffix = 1 + shiftright(a["rest"] + b["rest"] - min_hamming_distance, 1)
    first, second = least(a, b), greatest(a, b)
    return (
        pairs_df.filter(a["component"] != b["component"])
        .filter(meets_jaccard_threshold(overlap_by_length, total_size, threshold))
        .filter(meets_jaccard_threshold(overlap_by_position, total_size, threshold))
        .filter(meets_jaccard_threshold(overlap_by_suffix, total_size, threshold))
        .select(
            first["node"].alias("node_a"),
            second["node"].alias("node_b"),
            first["component"].alias("component_a"),
            second["component"].alias("component_b"),
        )
        .distinct()
    )


def pivot_pairs(
    postings_df: DataFrame, pivot_order: Column, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of each posting and its shingle's pivot, the minimum by `pivot_order`."""
    pivot = min_by(struct(*POSTING_FIELDS), struct(pivot_order, "node"))
    pivots_df = postings_df.groupBy("shingle").agg(
        pivot.alias("b"), count("*").alias("postings")
    )
    left_df = postings_df.select("shingle", struct(*POSTING_FIELDS).alias("a"))
    return _filter_candidate_pairs(
        lookup_join(left_df, pivots_df.filter("postings > 1"), "shingle"), threshold
    )


def cross_component_postings(postings_df: DataFrame) -> DataFrame:
    """Return the postings of shingles that occur in more than one component.

    Each posting is flagged `outside` if it is not in the shingle's largest component. It also
    carries the shingle's total posting count (`postings`) and flagged count (`outsiders`).
    """
    shingle_stats_df = (
        postings_df.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("postings"),
            F.max(struct("count", "component")).alias("top"),
        )
        .withColumn("outsiders", col("postings") - col("top.count"))
        .filter("outsiders > 0")
    )
    joined_df = lookup_join(
        postings_df.select("shingle", *POSTING_FIELDS),
        materialize(shingle_stats_df),
        "shingle",
    )
    return joined_df.withColumn(
        "outside", col("component") != col("top.component")
    ).drop("top")


def cross_component_pairs(marked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all cross-component candidate pairs from the output of `cross_component_postings`.

    One side of the join excludes each shingle's largest component, so its members are never paired
    with each other.
    """

    def assign_tiles(
        df: DataFrame, side: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        other_tile_ids = explode(
            sequence(lit(0), ceil(col(other_count_col) / TILE) - 1)
        )
        return df.select(
            "shingle",
            pmod(xxhash64("node"), ceil(col(count_col) / TILE)).alias(
                f"tile_of_{count_col}"
            ),
            other_tile_ids.alias(f"tile_of_{other_count_col}"),
            struct(*POSTING_FIELDS).alias(side),
        )

    join_keys = ["shingle", "tile_of_postings", "tile_of_outsiders"]
    left_df = assign_tiles(marked, "a", "postings", "outsiders")
    right_df = assign_tiles(marked.filter("outside"), "b", "outsiders", "postings")
    # Work per tile is quadratic in its size, so Spark must not coalesce partitions by byte size.
    num_partitions = get_shuffle_partitions(marked.sparkSession)
    pairs_df = left_df.repartition(num_partitions, *join_keys).join(
        right_df.hint("merge"), join_keys
    )
    return _filter_candidate_pairs(pairs_df, threshold)
