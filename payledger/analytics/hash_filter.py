"""Bloom filter on the ledger's transaction hashes, to prefilter new ones before an exact lookup."""

from pyspark.sql import DataFrame

from payledger.operators.bloom import BLOCK_COLUMNS, BloomFilter, required_block_count
from payledger.sources.schemas import Table
from payledger.sources.store import Draft, Snapshot

HASH_FILTER = Table("ledger_hash_filter", BLOCK_COLUMNS)
BLOCK_COUNT_KEY = "ledger_hash_filter_blocks"


def write_hash_filter(draft: Draft, ledger: DataFrame) -> None:
    """Stage a Bloom filter sized for the ledger's row count."""
    bloom = BloomFilter(["tx_hash"], required_block_count(ledger.count()))
    draft.replace(HASH_FILTER, bloom.build(ledger))
    draft.properties[BLOCK_COUNT_KEY] = bloom.block_count


def probe_hash_filter(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Flag each distinct `tx_hash` with `maybe_stored`; false means definitely not in the ledger."""
    bloom = BloomFilter(["tx_hash"], snapshot.properties[BLOCK_COUNT_KEY])
    hashes = df.select("tx_hash").dropna().distinct()
    return bloom.screen(hashes, snapshot.read(HASH_FILTER), "maybe_stored")
