"""Bloom filter for pre-filtering rows against a large key set without shuffling them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. Beyond this capacity the filter stops growing and its
# false positive rate increases.
MAX_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def add_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, key: Column, name: str
) -> DataFrame:
    """Add a non-null boolean column that is true for every row whose ``key`` is in ``keys_df``.

    Bloom filters produce false positives, so follow this with an exact check. The key must have
    the same type on both sides. ``keys_df`` is scanned twice, so it should be materialized.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words)).alias("_word")
    # Shifting a long uses only the lowest six bits of the shift amount.
    bit_positions = [F.shiftright(F.hash(key), 6 * i) for i in range(_BITS_PER_KEY)]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    ]
    bitmask = reduce(lambda left, right: left.bitwiseOR(right), bits).alias("_bits")

    bloom_df = (
        keys_df.select(word_index, bitmask)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed_df = df.select("*", word_index, bitmask).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    might_contain = F.expr("(_set & _bits) <=> _bits")
    return probed_df.withColumn(name, might_contain).drop("_word", "_bits", "_set")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus possible false positives."""
    return (
        add_bloom_filter_flag(df, keys_df, key, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )
