"""Approximate join on trigram Jaccard similarity, using MinHash and LSH banding (Broder, 1997)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import jaccard, trigrams
from orgweave.operators.blocking import (
    both_sides,
    by_rarest_elements,
    candidate_pairs,
    refined,
)
from orgweave.operators.joins import never_broadcast, skew_join
from orgweave.sources.scratch import stage

# Probability that a pair exactly at the threshold collides in a given band.
BAND_COLLISION_PROBABILITY = 0.16
# Cost of shuffling one extra entry, in pair comparisons. Most pairs are pruned by a few bit operations.
ENTRY_COST = 100


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    miss_rate: float = 0.02,
    entry_cost: float = ENTRY_COST,
) -> DataFrame:
    """Return pairs of `text` values (`left_text`, `right_text`) whose exact `similarity` is at least `threshold`.

    Identical texts always match. The false negative rate is about `miss_rate` at the threshold,
    and much lower for more similar pairs. This holds at any scale, since splitting oversized buckets loses no matches.
    Texts shorter than three characters are ignored.
    """
    lsh_threshold = min(threshold, 0.95)
    hashes_per_band = max(
        1, math.floor(math.log(BAND_COLLISION_PROBABILITY, lsh_threshold))
    )
    hashed_grams = F.transform(trigrams("text"), lambda gram: F.xxhash64(gram))
    # Buckets store only a hash of each text. A hash collision just causes extra comparisons.
    features = {
        "item": F.xxhash64("text", "is_left"),
        "size": F.size(trigrams("text")),
        "parities": _parity_signature(hashed_grams),
    }
    texts = stage(both_sides(left, right, ["text"]).withColumns(features)).filter(
        "size > 0"
    )

    def split_buckets(entries: DataFrame) -> DataFrame:
        with_grams = (
            skew_join(entries, texts.select("item", "text"), "item")
            .withColumn("grams", hashed_grams)
            .drop("text")
        )
        return by_rarest_elements(with_grams, "grams", F.lit(threshold)).withColumn(
            "offspring", F.expr("int(NULL)")
        )

    num_bands = math.ceil(math.log(miss_rate, 1 - lsh_threshold**hashes_per_band))
    buckets = F.explode(_band_keys(hashed_grams, num_bands, hashes_per_band)).alias(
        "bucket"
    )
    sides = {"left": texts.filter("is_left"), "right": texts.filter("NOT is_left")}
    left_entries, right_entries = (df.select("item", buckets) for df in sides.values())
    # Most buckets contain texts from only one side. Drop them before staging or counting.
    right_entries = stage(_filter_shared_buckets(right_entries, left_entries))
    shared_entries = right_entries.union(
        _filter_shared_buckets(left_entries, right_entries)
    )
    entries = skew_join(
        shared_entries, never_broadcast(texts.drop("text")), "item"
    ).withColumn("offspring", F.col("size"))
    pairs = candidate_pairs(refined(entries, split_buckets, entry_cost), list(features))
    pairs = (
        _prune_candidates(pairs, threshold).select("left_item", "right_item").distinct()
    )
    for side, df in sides.items():
        pairs = skew_join(
            pairs,
            df.selectExpr(f"item AS {side}_item", f"text AS {side}_text"),
            f"{side}_item",
        )
    similarity = jaccard(trigrams("left_text"), trigrams("right_text")).alias(
        "similarity"
    )
    return pairs.select("left_text", "right_text", similarity).filter(
        F.col("similarity") >= threshold
    )


def _filter_shared_buckets(entries: DataFrame, other_entries: DataFrame) -> DataFrame:
    return skew_join(
        entries,
        never_broadcast(other_entries.select("bucket").distinct()),
        "bucket",
        "left_semi",
    )


def _parity_signature(hashed_grams: Column) -> Column:
    """Build a 64-bit signature by flipping one bit per trigram. Hamming distance is a lower bound on differing trigrams."""

    def flip_bit(acc: Column, gram: Column) -> Column:
        return acc.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), gram.bitwiseAND(63).cast("int")
            )
        )

    return F.aggregate(hashed_grams, F.lit(0).cast("long"), flip_bit)


def _prune_candidates(pairs: DataFrame, threshold: float) -> DataFrame:
    """Drop pairs that can't reach the threshold, using a lower bound on the symmetric difference of their trigrams."""
    min_difference = F.expr(
        "greatest(bit_count(left_parities ^ right_parities), abs(left_size - right_size))"
    )
    return pairs.filter(
        min_difference
        <= ((1 - threshold) / (1 + threshold) + 1e-9) * F.expr("left_size + right_size")
    )


def _band_keys(hashed_grams: Column, num_bands: int, hashes_per_band: int) -> Column:
    """Compute one LSH bucket key per band from a non-empty array of 64-bit hashes."""
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, hashes_per_band), np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<long>")
    def band_keys(grams: pa.Array) -> pa.Array:
        values = grams.flatten().to_numpy().view(np.uint64)
        offsets = grams.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((num_bands, len(grams)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[band] += np.minimum.reduceat(values * multiplier, starts)
        return pa.ListArray.from_arrays(
            np.arange(len(grams) + 1) * num_bands, keys.T.ravel().view(np.int64)
        )

    return band_keys(hashed_grams)
