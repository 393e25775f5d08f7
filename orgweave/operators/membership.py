"""Bloom filters for pruning rows that can't match in a join, without shuffling them."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default maximum filter size in 64-bit words (8 MB), regardless of the number of keys. Must be a power of two.
MOST_WORDS = 2**20


def _bits(hashed: Column) -> Column:
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 48, 56)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def bloom_filter(
    keys: DataFrame, most_words: int | None = None
) -> Callable[..., Column]:
    """Build a Bloom filter over the rows of `keys` and return a membership predicate for columns of the same types.

    The predicate has no false negatives and is never null. False positives are rare, but increase beyond roughly
    10 * `most_words` keys, so rows that pass still need an exact check.
    """
    key_hash = F.xxhash64(*keys.columns)
    nonzero_words = (
        keys.groupBy(key_hash.bitwiseAND((most_words or MOST_WORDS) - 1))
        .agg(F.bit_or(_bits(key_hash)))
        .toArrow()
    )
    num_words = 1 << max(nonzero_words.num_rows - 1, 0).bit_length()
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        words, nonzero_words[0].to_numpy() % num_words, nonzero_words[1].to_numpy()
    )
    bitset_df = keys.sparkSession.createDataFrame(
        pa.table({"_words": pa.ListArray.from_arrays([0, num_words], words)})
    )

    def might_contain(*columns: Column | str) -> Column:
        hashed = F.xxhash64(*columns)
        word = F.get(bitset_df.scalar(), hashed.bitwiseAND(num_words - 1).cast("int"))
        return F.bitwise_not(word).bitwiseAND(_bits(hashed)) == 0

    return might_contain


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, most_words: int | None = None
) -> DataFrame:
    """Return the rows of `table` that match `keys`, plus any Bloom filter false positives."""
    # Explode blocks predicate pushdown, which would inline the key expression and recompute it for each bit tested.
    might_match = F.explode(F.array(bloom_filter(keys, most_words)(*keys.columns)))
    return table.withColumn("_passes", might_match).filter("_passes").drop("_passes")
