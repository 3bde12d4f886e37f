"""A split-block Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key hashes to one block, a row of eight 64-bit words, and sets one bit in each word.
The filter is built with an aggregation and probed with a join on the block index. At two bytes
per key, the false positive rate is about 0.1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

_WORDS = tuple(f"word_{i}" for i in range(8))
_KEYS_PER_BLOCK = 32

FILTER_COLUMNS = dict.fromkeys(("n_blocks", "block", *_WORDS), "bigint")


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys in `df`, sized by its row count."""
    n_blocks = df.count() // _KEYS_PER_BLOCK + 1
    word_aggs = (bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS)
    blocks = (
        df.where(col(key).isNotNull())
        .groupBy(_block_index(key, n_blocks))
        .agg(*word_aggs)
    )
    return blocks.select(lit(n_blocks).cast("bigint").alias("n_blocks"), "*")


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false only if the key is definitely not in the filter."""
    metadata = bloom_filter.select("n_blocks").first()
    if metadata is None:
        return df.withColumn(output_col, lit(False))
    joined = df.select("*", _block_index(key, metadata.n_blocks)).join(
        bloom_filter, "block", "left"
    )
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS)
    )
    return joined.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).alias("block")


def _bit_mask(key: str, word: str) -> Column:
    return expr(f"shiftleft(1L, CAST(xxhash64('{word}', `{key}`) & 63 AS INT))")
