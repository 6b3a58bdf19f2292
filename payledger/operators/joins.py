"""Join helpers for skewed keys and very large history tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from payledger.operators.bloom import BloomFilter, required_block_count
from payledger.session import get_shuffle_partitions, is_skew_join_enabled
from payledger.sources.scratch import HEX_CODEC, materialize, write_scratch

Keys = str | Sequence[str]

RANGE_CHUNK_SIZE = 10_000

# Keys are hashes, addresses, numbers or paths, so this many take at most tens of megabytes.
FILTER_FROM_KEYS = 100_000
# Caps the broadcast Bloom filter at about 100 MB, regardless of the key count.
MAX_FILTER_BLOCKS = 1_500_000


def normalize_keys(keys: Keys) -> list[str]:
    """Convert a column name or a sequence of column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _salt_hot_keys(df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt `_key_hash` for hot keys and replicate their lookup rows once per salt.

    A key gets one salt per average partition's worth of rows. There are always fewer hot keys than
    shuffle partitions, which bounds the broadcast size.
    """
    key_counts = write_scratch(df.groupBy("_key_hash").count(), total=F.sum("count"))
    rows_per_task = max(
        1, (key_counts.measures["total"] or 0) / get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = key_counts.rows.filter(col("count") > rows_per_task).select(
        "_key_hash", ceil(col("count") / rows_per_task).alias("_salts")
    )
    num_salts = coalesce("_salts", lit(1))

    def apply_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        salted = side_df.join(broadcast(hot_keys), "_key_hash", "left").withColumn(
            "_salt", salt
        )
        return salted.withColumn("_key_hash", expr("_key_hash ^ _salt")).drop(
            "_salt", "_salts"
        )

    # Hashing the partition ID spreads exact duplicates too, and is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return apply_salt(df, pmod(row_hash, num_salts)), apply_salt(lookup_df, all_salts)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, AQE splits the skewed
    partitions of `df`, but only if both sides come directly from a shuffle and nothing downstream
    relies on that partitioning. This does not hold when the lookup table or the result is
    aggregated by the join key. Adding a key hash to the join keys gives the join its own
    partitioning, so skew handling remains possible in every plan.

    If skew join optimization is disabled, hot keys are counted in an extra pass and salted.

    Join keys must have the same types on both sides, because the hash depends on the type.
    """
    keys = normalize_keys(on)
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    left = df.selectExpr("*", key_hash)
    right = lookup_df.selectExpr("*", key_hash)
    if not is_skew_join_enabled(df.sparkSession):
        left, right = _salt_hot_keys(left, right)
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [c for c in lookup_df.columns if c not in keys]
    )
    return left.join(right, ["_key_hash", *keys], how).selectExpr(
        *df.columns, *lookup_cols
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Filter to rows whose key is in `keys_df` without a shuffle, allowing false positives.

    The columns of `keys_df` form the key, and `max_keys` is an upper bound on the key count. Small
    key sets are broadcast directly, and larger ones as a Bloom filter. Skew affects neither path.
    """
    keys = keys_df.columns
    if max_keys <= FILTER_FROM_KEYS:
        return df.join(broadcast(keys_df), keys, "semi").select(*df.columns)
    bloom = BloomFilter(keys, min(required_block_count(max_keys), MAX_FILTER_BLOCKS))
    flagged = bloom.screen(df, broadcast(bloom.build(keys_df)), "_suspect")
    return flagged.filter("_suspect").drop("_suspect")


def split_duplicate_candidates(df: DataFrame, on: Keys) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates (including false positives) and rows with unique keys.

    Only the keys are shuffled. Each output rescans `df`, so it should already be materialized.
    """
    keys = normalize_keys(on)
    duplicate_keys = write_scratch(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    bloom = BloomFilter(
        keys, min(required_block_count(duplicate_keys.count), MAX_FILTER_BLOCKS)
    )
    flagged = bloom.screen(df, broadcast(bloom.build(duplicate_keys.rows)), "_suspect")
    is_candidate = col("_suspect")
    return flagged.filter(is_candidate).drop("_suspect"), flagged.filter(
        ~is_candidate
    ).drop("_suspect")


def anti_join_history(
    df: DataFrame, history: DataFrame, on: Keys, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is absent from a much larger history table.

    A plain anti join would shuffle all of `history` for a relatively small batch. Instead, scan
    only its key columns, restrict them to the range of the first key in `df`, and prefilter them
    before any shuffle.

    `df` is materialized once to obtain its keys. To avoid that write, pass `drawn_from`: a source
    table that is cheap to read and contains every key in `df`, with the same types.
    """
    keys = normalize_keys(on)
    if drawn_from is not None:
        source_keys = drawn_from.select(*keys)
        existing_keys = materialize(
            prefilter_by_keys(history.select(*keys), source_keys, source_keys.count()),
            HEX_CODEC,
        )
        return df.join(existing_keys, keys, "anti").select(*df.columns)
    batch = write_scratch(df, least=F.min(keys[0]), greatest=F.max(keys[0]))
    if not batch.count:
        return batch.rows
    in_range = col(keys[0]).between(batch.measures["least"], batch.measures["greatest"])
    batch_keys = batch.rows.select(*keys)
    existing_keys = prefilter_by_keys(
        history.filter(in_range).select(*keys), batch_keys, batch.count
    )
    if batch.count > FILTER_FROM_KEYS:
        # Usually few keys match. Once Spark knows their size, it can avoid shuffling the batch.
        existing_keys = materialize(existing_keys.join(batch_keys, keys, "semi"))
    return batch.rows.join(existing_keys, keys, "anti").select(*df.columns)


def expand_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row over the integers in [`first`, `last`], to make a range join an equi-join.

    Long ranges are chunked and repartitioned before they are expanded. The partition count is
    explicit because AQE would coalesce partitions that look this small. Spark underestimates the
    output size too, so use the result as the left side of a left join, which Spark never
    broadcasts.
    """
    chunk = col("_chunk")
    return (
        df.filter(first <= last)
        .withColumn("_chunk", explode(sequence(first, last, lit(RANGE_CHUNK_SIZE))))
        .repartition(
            get_shuffle_partitions(df.sparkSession), xxhash64(*df.columns, chunk)
        )
        .withColumn(
            name, explode(sequence(chunk, least(last, chunk + (RANGE_CHUNK_SIZE - 1))))
        )
        .drop("_chunk")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of summaries with at most one row each into exactly one row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
