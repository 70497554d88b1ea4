"""A blocked Bloom filter (Putze, Sanders and Singler, WEA 2007), built and applied with DataFrame functions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that each key sets in one 64-bit word. Each uses six bits of the key's hash; the remaining bits select the word.
_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], num_words: int = 1 << 20
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``build_df``, plus a few false positives.

    The keys must have the same types on both sides. ``df`` is only scanned, so a downstream join or aggregation
    shuffles little more than it needs. Only non-zero filter words are broadcast, at most ``num_words`` of them
    regardless of the size of ``build_df``. At four keys per word the false positive rate is about 1 in 200; more keys
    raise that rate but never cause false negatives.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ],
    )
    filter_words = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(filter_words), might_contain, "left_semi")
