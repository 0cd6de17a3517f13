"""A split-block Bloom filter stored as a table (based on Putze, Sanders and Singler, 2007).

Each key sets one bit in each of the eight words of a single block. Building the filter is thus an
aggregation by block and probing is a join on block, so no task has to hold the whole filter. At 32
keys per block, it uses about 2.3 bytes per key and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def build_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a filter of non-null keys: one row per non-empty block, each with the block count."""
    keys = df.select(key.alias("key")).dropna()
    num_blocks = keys.count() // _KEYS_PER_BLOCK + 1
    return (
        keys.groupBy(_block(F.col("key"), num_blocks).alias("block"))
        .agg(
            *(
                F.bit_or(mask).alias(word)
                for word, mask in _bit_masks(F.col("key")).items()
            )
        )
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the key may be in the filter, false if it definitely is not."""
    first_row = bloom_filter.select("blocks").first()
    if first_row is None:
        return df.withColumn(output_col, F.lit(False))
    all_bits_set = reduce(
        and_,
        [F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()],
    )
    probed = df.withColumn("block", _block(key, first_row.blocks)).join(
        bloom_filter, "block", "left"
    )
    return probed.select(*df.columns, all_bits_set.eqNullSafe(True).alias(output_col))


def _block(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: Column) -> dict[str, Column]:
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    return {
        f"word_{word}": F.call_function(
            "shiftleft",
            one,
            F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(_WORDS_PER_BLOCK)
    }
