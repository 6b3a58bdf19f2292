"""A split-block Bloom filter, stored as a table with one row per block.

All bits for a key are in one block, so building is a grouped `bit_or`, probing is an equi-join, and
no single node has to hold the whole filter. At its target load it uses about 2.5 bytes per key with
a false positive rate of about 1 in 700. Fewer blocks raise that rate but never cause false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_BLOCK = 16
WORD_COLUMNS = [f"filter_word_{index}" for index in range(4)]
BLOCK_COLUMNS = dict.fromkeys(["filter_block", *WORD_COLUMNS], "bigint")


def required_block_count(key_count: int) -> int:
    """Return the number of blocks needed to hold `key_count` keys at the target load."""
    return max(1, ceil(key_count / KEYS_PER_BLOCK))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter definition: the key columns and the number of blocks."""

    keys: Sequence[str]
    block_count: int

    def _block(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.block_count)).alias("filter_block")

    def _masks(self) -> dict[str, Column]:
        """Return a mask of two bits per word, each indexed by a separate six bits of a second hash."""
        bit_hash = xxhash64(lit("bits"), *self.keys)

        def bit_mask(index: int) -> Column:
            position = shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("bigint"), position)

        return {
            word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
            for i, word in enumerate(WORD_COLUMNS)
        }

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter blocks from the keys in `df`."""
        words = [bit_or(mask).alias(word) for word, mask in self._masks().items()]
        return df.groupBy(self._block()).agg(*words)

    def screen(self, df: DataFrame, blocks: DataFrame, output_column: str) -> DataFrame:
        """Probe the filter, adding a column that is false only if the key is definitely absent."""
        masks = [mask.alias(f"{word}_mask") for word, mask in self._masks().items()]
        all_bits_set = " AND ".join(
            f"({word} & {word}_mask) <=> {word}_mask" for word in WORD_COLUMNS
        )
        probed = df.select("*", self._block(), *masks).join(
            blocks, "filter_block", "left"
        )
        return probed.select(*df.columns, expr(all_bits_set).alias(output_column))
