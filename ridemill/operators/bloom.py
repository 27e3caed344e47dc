"""Bloom-filter the large side of a join before the shuffle, for key sets too large to broadcast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.lineage import max_broadcast_rows

# Each key sets one bit per 64-bit word of its block, for a false positive rate of about 0.3%.
WORDS = ("word_0", "word_1", "word_2", "word_3")
KEYS_PER_BLOCK = 16
POSITION_BITS = 6


def apply_bloom_filter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return all rows of `df` that match `keys` on its columns, plus a few false positives.

    The keys are broadcast as a blocked Bloom filter with one row per block. Its size is capped at
    the broadcast limit (about 17 million keys), beyond which the false positive rate increases.
    """
    num_blocks = min(
        math.ceil(key_count / KEYS_PER_BLOCK), max_broadcast_rows(1 + len(WORDS))
    )
    if num_blocks < 1:
        return df
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    block_id = F.pmod(
        F.shiftright(key_hash, POSITION_BITS * len(WORDS)), F.lit(num_blocks)
    )
    bitmask_aggs, bit_checks = [], []
    for index, word in enumerate(WORDS):
        position = F.pmod(
            F.shiftright(key_hash, POSITION_BITS * index), F.lit(64)
        ).cast("int")
        bitmask_aggs.append(
            F.bit_or(F.call_function("shiftleft", one, position)).alias(word)
        )
        bit_checks.append(F.getbit(word, position) == 1)
    bloom_df = keys.groupBy(block_id.alias("block")).agg(*bitmask_aggs)
    return df.join(
        F.broadcast(bloom_df), [block_id == F.col("block"), *bit_checks], "left_semi"
    )
