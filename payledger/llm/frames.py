"""Shared DataFrame helpers for the operators: text expressions, row keys and output columns."""

import string
from collections.abc import Callable, Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from payledger.operators.bloom import BloomFilter, required_block_count
from payledger.operators.joins import FILTER_FROM_KEYS, MAX_FILTER_BLOCKS, lookup_join
from payledger.session import configured
from payledger.sources.scratch import (
    WriteResult,
    new_scratch_folder,
    scratch_scope,
    write_table,
)

OutputBuilder = Callable[[Column], Mapping[str, Column]]

# Without this, shuffle files stay on disk until the application next runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def fingerprint(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Return a fingerprint of id and text that distinguishes documents with null or reused ids."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return fingerprint(concat(doc_id, lit(":"), text_or_empty()))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def extend(df: DataFrame, value: Column, build_outputs: OutputBuilder) -> DataFrame:
    """Add columns derived from one value per row, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_outputs(col(temp_col))))
        .drop(temp_col)
    )


def with_join_key(df: DataFrame, key: Column) -> DataFrame:
    """Add a `key` column and rename the existing columns by position to avoid name collisions."""
    return df.select("*", key).toDF(*(f"c{i}" for i in range(len(df.columns))), "key")


def extend_from_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, build_outputs: OutputBuilder
) -> DataFrame:
    """Like `extend`, but the value is the single `lookup_df` row matching `key`, or null."""
    temp_col = temp_column_name()
    matches_df = lookup_df.select(
        "key", struct(*lookup_df.drop("key").columns).alias("match")
    )
    joined_df = (
        lookup_join(with_join_key(df, key), matches_df, "key", "left")
        .drop("key")
        .toDF(*df.columns, temp_col)
    )
    return joined_df.withColumns(dict(build_outputs(col(temp_col)))).drop(temp_col)


def anti_join(df: DataFrame, key: Column, exclude_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the materialized `exclude_df`, with minimal shuffling.

    A small key set is broadcast directly. Otherwise a size-capped Bloom filter is broadcast, and
    only the possible matches are shuffled for an exact lookup.
    """
    keyed_df = with_join_key(df, key)
    exclude_keys_df = exclude_df.select("key")
    if (key_count := exclude_keys_df.count()) <= FILTER_FROM_KEYS:
        unmatched_df = keyed_df.join(broadcast(exclude_keys_df), "key", "anti")
    else:
        bloom = BloomFilter(
            ["key"], min(required_block_count(key_count), MAX_FILTER_BLOCKS)
        )
        flagged_df = bloom.screen(
            keyed_df, broadcast(bloom.build(exclude_keys_df)), "suspect"
        )
        false_positives_df = lookup_join(
            flagged_df.filter("suspect"), exclude_keys_df, "key", "anti"
        )
        unmatched_df = (
            flagged_df.filter("NOT suspect")
            .unionByName(false_positives_df)
            .drop("suspect")
        )
    return unmatched_df.drop("key").toDF(*df.columns)


def materialise(
    spark: SparkSession, build: Callable[[], DataFrame], **measures: Column
) -> WriteResult:
    """Write the result of `build`, then clean up intermediate scratch tables and shuffle files."""
    path = new_scratch_folder(spark, "table")
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_CONF):
        return write_table(build(), path, **measures)


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Return a uniform sample of about `size` rows, for choosing an execution plan."""
    return df.sample(min(1.0, size / max(1, df.count())), seed=0)


def sample_texts(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts from the corpus by hash, up to `max_texts` and `max_bytes`.

    The sample depends only on the texts, not on their order or partitioning.
    """
    texts_df = docs.select(text_or_empty().alias("text")).withColumn(
        "ticket", xxhash64("text")
    )
    sizes_df = texts_df.select("ticket", octet_length("text").alias("size")).distinct()
    sampled_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sizes_df.orderBy("ticket").limit(max_texts).collect():
        if size <= remaining_bytes:
            sampled_hashes.append(text_hash)
            remaining_bytes -= size
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"ticket": pa.array(sampled_hashes, pa.int64())})
    )
    sampled_df = texts_df.join(broadcast(hashes_df), "ticket", "semi")
    return sampled_df.dropDuplicates(["ticket"]).select("ticket", "text")
