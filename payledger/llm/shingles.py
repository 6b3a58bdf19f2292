"""Per-document word shingle sets, ordered by document frequency.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle
counts and shuffles them to hash buckets as packed arrays. Each bucket sums the counts and returns
totals only for shingles found in multiple documents. A shingle is therefore shuffled as a four-byte
key once per block, and even one that appears in every document causes no skew.

Shingles are 64-bit hashes, counted by a key (a cell) made of the bucket id and the low 32 bits.
Rare key collisions inflate frequencies, which affects shingle order but not set overlap.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_128_digest

from payledger.functions.numbers import or_zero
from payledger.llm.batches import (
    to_list_array,
    flatten_list_array,
    hash_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    split_words,
)
from payledger.llm.frames import document_key, text_or_empty
from payledger.operators.joins import lookup_join

BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNTS_SCHEMA = (
    "block bigint, bucket bigint, low_bits array<int>, documents array<bigint>"
)
_PROFILES_SCHEMA = (
    "doc_id bigint, key binary, size bigint, digest binary, shared array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words yields a single short shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.ids
    ]
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes ^ (window_hashes >> 29)
        ) * _HASH_MULTIPLIER + padded[offset : offset + len(window_hashes)]

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], segment_sums(is_first, counts)


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shared shingles each set needs to reach `threshold`."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _hashes_to_cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _count_block(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    hashes, _ = shingle_sets(block["text"].combine_chunks(), width)
    cells, doc_counts = np.unique(
        _hashes_to_cells(hashes, n_buckets), return_counts=True
    )
    bucket_ids, lengths = np.unique((cells >> 32).astype(np.int64), return_counts=True)
    return pa.table(
        {
            "block": np.full(len(bucket_ids), block["block"][0].as_py()),
            "bucket": bucket_ids,
            "low_bits": to_list_array(cells.astype(np.int32), lengths),
            "documents": to_list_array(doc_counts, lengths),
        }
    )


def _aggregate_bucket(counts: pa.Table) -> pa.Table:
    low_bits, lengths = flatten_list_array(counts["low_bits"])
    _, inverse = np.unique(low_bits, return_inverse=True)
    totals = np.bincount(inverse, flatten_list_array(counts["documents"])[0]).astype(
        np.int64
    )[inverse]
    is_shared = totals > 1
    n_shared = segment_sums(is_shared, lengths)
    columns = {
        "block": counts["block"],
        "bucket": counts["bucket"],
        "low_bits": to_list_array(low_bits[is_shared], n_shared),
        "documents": to_list_array(totals[is_shared], n_shared),
    }
    return pa.table(columns).filter(n_shared > 0)


def _document_frequencies(cells: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each cell's document frequency, defaulting to 1 if it is missing from `totals`."""
    if not totals.num_rows:
        return np.ones(len(cells), np.int64)
    totals = totals.sort_by("bucket")
    low_bits, lengths = flatten_list_array(totals["low_bits"])
    bucket_ids = np.repeat(totals["bucket"].to_numpy().astype(np.uint64), lengths)
    shared_cells = (bucket_ids << 32) | low_bits.view(np.uint32)
    indices = np.minimum(np.searchsorted(shared_cells, cells), len(shared_cells) - 1)
    return np.where(
        shared_cells[indices] == cells,
        flatten_list_array(totals["documents"])[0][indices],
        1,
    )


def _profile_block(
    block: pa.Table, totals: pa.Table, width: int, n_buckets: int, threshold: Fraction
) -> pa.Table:
    hashes, sizes = shingle_sets(block["text"].combine_chunks(), width)
    frequencies = _document_frequencies(_hashes_to_cells(hashes, n_buckets), totals)
    n_shared = segment_sums(frequencies > 1, sizes)
    is_candidate = (sizes > 0) & (n_shared >= min_required_overlap(sizes, threshold))

    offsets = lengths_to_offsets(sizes)
    digests = [None] * len(sizes)
    first_row_by_digest = {}
    for row in np.flatnonzero(is_candidate):
        digests[row] = xxh3_128_digest(
            hashes[offsets[row] : offsets[row + 1]].tobytes()
        )
        first_row_by_digest.setdefault(digests[row], row)
    is_representative = np.isin(
        np.arange(len(sizes)), list(first_row_by_digest.values())
    )

    row_ids = lengths_to_segment_ids(sizes)
    shared_indices = np.flatnonzero((frequencies > 1) & is_representative[row_ids])
    order = shared_indices[
        np.lexsort((frequencies[shared_indices], row_ids[shared_indices]))
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "key": block["key"],
            "size": sizes,
            "digest": pa.array(digests, block["key"].type),
            "shared": to_list_array(
                hashes[order].view(np.int64), n_shared * is_representative
            ),
        }
    )


def _build_profiles(
    df: DataFrame, n_blocks: int, width: int, threshold: Fraction
) -> DataFrame:
    def group_by_block() -> GroupedData:
        return df.withColumn("block", pmod(xxhash64("key"), lit(n_blocks))).groupBy(
            "block"
        )

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block(block, width, n_blocks)

    def profile_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _profile_block(block, totals, width, n_blocks, threshold)

    counts = group_by_block().applyInArrow(count_block, _COUNTS_SCHEMA)
    totals = counts.groupBy("bucket").applyInArrow(_aggregate_bucket, _COUNTS_SCHEMA)
    return (
        group_by_block()
        .cogroup(totals.groupBy("block"))
        .applyInArrow(profile_block, _PROFILES_SCHEMA)
    )


def shingle_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `doc_id`, document `key`, shingle set `size`, `digest` and `shared`.

    Identical shingle sets have the same `digest`. It is null if the document shares too few
    shingles to reach the threshold with any other. For at least one row per digest, `shared` lists
    the shingles also found in other documents, in ascending order of frequency, then hash. It is
    empty for all other rows.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    size = octet_length("text") + _BYTES_PER_ROW
    row_counts = keyed_docs.groupBy(
        xxhash64("doc_id", "text"), size.alias("size")
    ).count()
    total_bytes, max_copies = row_counts.agg(
        or_zero(F.sum("size")), F.max("count")
    ).first()
    n_blocks = max(
        ceil(total_bytes / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    if max_copies == 1:
        return _build_profiles(keyed_docs, n_blocks, width, threshold)
    # Deduplicate first to avoid skew: rows with the same id and text hash to the same block.
    profiles = _build_profiles(
        keyed_docs.dropDuplicates(["key"]), n_blocks, width, threshold
    )
    return lookup_join(keyed_docs.drop("text"), profiles.drop("doc_id"), "key")
