"""Bloom filtering of a large table by another table's keys, to drop rows before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.session import is_broadcastable

# Cap the bitmap at this many 64-bit words so it can be broadcast regardless of input size.
_NUM_WORDS = 1 << 21


class BloomFilter:
    """A single-hash Bloom filter built from a DataFrame with one column of 64-bit hashes.

    There are no false negatives. The false positive rate is about 1% at a million members and
    rises gradually beyond that, so use it only as an optimisation.
    """

    def __init__(self, hashes: DataFrame) -> None:
        member = F.col("member")
        by_word = hashes.toDF("member").groupBy(_word_index(member).alias("_word"))
        self._bitmap = F.broadcast(
            by_word.agg(F.bit_or(_bit_mask(member)).alias("_bits"))
        )

    def mark(self, df: DataFrame, key_hash: Column, output_column: str) -> DataFrame:
        """Add `output_column`, which is false only if `key_hash` is definitely not a member."""
        joined = df.withColumn("_word", _word_index(key_hash)).join(
            self._bitmap, "_word", "left"
        )
        is_set = F.zeroifnull("_bits").bitwiseAND(_bit_mask(key_hash)) != 0
        return joined.withColumn(output_column, is_set).drop("_word", "_bits")


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose `keys` are not in `build_df`. A broadcastable `df` is returned as is."""
    if is_broadcastable(df):
        return df
    key_hash = F.xxhash64(*keys)
    flagged = BloomFilter(build_df.select(key_hash)).mark(df, key_hash, "_wanted")
    return flagged.filter("_wanted").drop("_wanted")


def _word_index(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_NUM_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
