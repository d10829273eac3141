"""A split-block Bloom filter stored as a table, so that it scales with the number of keys.

Each key hashes to one block of four 64-bit words and sets two bits in each word. The filter is
built with an aggregation and probed with a join on the block number, so it is never collected in
one place. At 16 keys per block it uses about 2.5 bytes per key, with a false positive rate of
about 0.2%.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from stagewright.operators.filters import all_of
from stagewright.operators.joins import enrich

KEYS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_POSITION_BITS = 6


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter layout for non-null `keys`. `build` and `screen` must use the same layout."""

    keys: Sequence[str]
    blocks: int

    @classmethod
    def sized_for(cls, df: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Create a layout sized for the approximate number of distinct keys in `df`."""
        approx_key_count = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
        return cls(keys, max(1, math.ceil(approx_key_count / KEYS_PER_BLOCK)))

    def build(self, df: DataFrame) -> DataFrame:
        """Build the Bloom filter for the keys in `df`, with one row per non-empty block."""
        word_aggs = [bit_or(mask).alias(word) for word, mask in self._masks().items()]
        return df.groupBy(self._block().alias("block")).agg(*word_aggs)

    def screen(self, df: DataFrame, filter_df: DataFrame, output_col: str) -> DataFrame:
        """Probe the filter, setting `output_col` to false only if the key is definitely absent."""
        joined_df = enrich(df.withColumn("block", self._block()), filter_df, ["block"])
        all_bits_set = all_of(
            col(word).bitwiseAND(mask) == mask for word, mask in self._masks().items()
        )
        return joined_df.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
        )

    def _block(self) -> Column:
        return pmod(xxhash64(lit("block"), *self.keys), lit(self.blocks))

    def _masks(self) -> dict[str, Column]:
        key_hash = xxhash64(lit("bits"), *self.keys)

        def bit_mask(index: int) -> Column:
            position = shiftrightunsigned(key_hash, index * _POSITION_BITS).bitwiseAND(
                63
            )
            return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

        return {
            word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
            for i, word in enumerate(_WORD_COLUMNS)
        }
