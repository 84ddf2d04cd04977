"""A blocked Bloom filter stored as a small table of ``word`` and ``bits``, bounded in size for any number of keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 3


def build_bloom_filter(df: DataFrame, key: Column, words: int) -> DataFrame:
    """Build a Bloom filter of at most ``words`` rows from the ``key`` values in ``df``."""
    word_index, mask = _word_index_and_mask(key, words)
    return df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def against_filter(
    rows: DataFrame, key: Column, held: DataFrame, words: int, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join ``rows`` to the broadcast Bloom filter ``held``, which must use the same ``words`` value."""
    word_index, mask = _word_index_and_mask(key, words)
    return rows.join(
        F.broadcast(held),
        (held["word"] == word_index) & (held["bits"].bitwiseAND(mask) == mask),
        how,
    )


def _word_index_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    bit_positions = [
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return F.pmod(F.xxhash64(key), F.lit(words)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
