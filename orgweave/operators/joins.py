"""Equi-joins that stay parallel when the join keys are skewed.

None of these force a broadcast of unbounded data: Spark broadcasts a side if it is small enough, and
shuffles otherwise.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.operators.membership import bloom_filter
from orgweave.session import run_concurrently
from orgweave.sources.scratch import stage_with_count

ROWS_PER_SHARD = 10_000
PAIRS_PER_TILE = 250_000
# The `_route` hash is shuffled with every row and doesn't compress, so use just enough values to speed up the sort.
NUM_ROUTES = 2**16


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform `left.join(right, on, how)` so that adaptive query execution (AQE) can split skewed partitions.

    Spark only splits a skewed partition if the join has its own shuffles. It skips the optimization if a side is
    already partitioned by the join key, e.g. after an aggregation, or if the next step reuses that partitioning.
    Adding a temporary hash of the key to the join keys prevents both. Inner joins can be split on either side,
    other join types on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"join keys {mismatched} must have the same type on both sides")
    key_hash = F.xxhash64(*keys).bitwiseAND(NUM_ROUTES - 1)
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that is about as large as the other.

    Otherwise Spark would estimate its size from compressed files and broadcast it before starting on the other side.
    A sort-merge join reads both sides concurrently and can spill to disk.
    """
    return rows.hint("merge")


def fan_out_joins(
    left: DataFrame,
    right_by_key: Mapping[str, DataFrame],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Left join each DataFrame in `right_by_key` on its key, also handling skew on the right side.

    Spark can't split the right side of a left join, so a hot key's right rows are salted into shards and
    its left rows are replicated to every shard.
    """
    estimators = (
        partial(_estimate_hot_key_shards, right, key, rows_per_shard)
        for key, right in right_by_key.items()
    )
    for (key, right), (hot_keys, num_hot_keys) in zip(
        right_by_key.items(),
        run_concurrently(left.sparkSession, *estimators),
        strict=True,
    ):
        left = (
            _salted_join(left, right, key, hot_keys)
            if num_hot_keys
            else skew_join(left, right, key, "left")
        )
    return left


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Left join with each hot key salted across the number of shards in its `_shards` column."""
    num_shards = F.coalesce("_shards", F.lit(1))
    salted = skew_join(_with_salt(right), hot_keys, key, "left")
    salted = salted.withColumns(
        {"_shard": F.pmod("_lot", num_shards), "_found": F.lit(True)}
    )
    replicated = skew_join(left, hot_keys, key, "left").withColumn(
        "_shard", _explode_range(num_shards)
    )
    joined = skew_join(
        replicated, salted.drop("_shards", "_lot"), [key, "_shard"], "left"
    )
    # A hot key always has a match, so drop replicas that hit an empty shard instead of treating them as unmatched.
    return joined.filter("_found OR _shards IS NULL").drop(
        "_shard", "_shards", "_found"
    )


def _estimate_hot_key_shards(
    rows: DataFrame, key: str, rows_per_shard: int
) -> tuple[DataFrame, int]:
    """Estimate how many shards each hot key needs. The estimate affects only performance, not correctness."""
    fraction = min(1.0, 100 / rows_per_shard)
    sample_counts = (
        rows.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    )
    num_shards = F.ceil(F.col("count") / (rows_per_shard * fraction)).alias("_shards")
    return stage_with_count(sample_counts.select(key, num_shards).filter("_shards > 1"))


def _with_salt(rows: DataFrame) -> DataFrame:
    """Add the salt column `_lot`. Hashing the partition ID spreads duplicate rows and is stable across task retries."""
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    return rows.withColumn(
        "_lot", F.xxhash64(*hashable_columns, F.spark_partition_id())
    )


def _explode_range(stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), stop - 1))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Inner join, limiting each key to roughly `pairs_per_tile` output rows per task.

    AQE detects skew by input bytes, so it misses keys with a small input but a huge output. Both sides of such keys
    are salted into shards, and each pair of shards is joined as a separate tile. `key_counts` may supply per-key row
    counts or upper bounds as `lefts` and `rights`; otherwise they are computed. Both sides are read more than once.
    """
    if key_counts is None:
        tagged_keys = left.selectExpr(*keys, "1 AS lefts", "0 AS rights").union(
            right.selectExpr(*keys, "0", "1")
        )
        key_counts = tagged_keys.groupBy(*keys).agg(
            F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights")
        )
    tile_side = math.sqrt(pairs_per_tile)
    shard_counts = [
        F.ceil(
            F.col(side)
            / F.greatest(F.lit(tile_side), pairs_per_tile / F.col(other_side))
        ).alias(f"_{side}")
        for side, other_side in (("lefts", "rights"), ("rights", "lefts"))
    ]
    hot_keys, num_hot_keys = stage_with_count(
        key_counts.filter(f"double(lefts) * rights > {pairs_per_tile}").select(
            *keys, *shard_counts
        )
    )
    if not num_hot_keys:
        return skew_join(left, right, keys)

    tile_keys = [*keys, "_lefts", "_rights"]

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = (
            skew_join(_with_salt(rows), hot_keys, keys)
            .withColumn(salt_col, F.pmod("_lot", salt_col))
            .drop("_lot")
        )
        return repartition_by_keys(
            salted.withColumn(replica_col, _explode_range(F.col(replica_col))),
            *tile_keys,
        )

    tiled = assign_tiles(left, "_lefts", "_rights").join(
        assign_tiles(right, "_rights", "_lefts").hint("merge"), tile_keys
    )
    return skew_join(
        left, skew_join(right, hot_keys, keys, "left_anti"), keys
    ).unionByName(tiled.drop(*tile_keys[-2:]))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with a fixed partition count so AQE doesn't coalesce small but compute-heavy partitions."""
    return rows.repartition(_shuffle_partitions(rows), *keys)


def repartition_by_range(
    rows: DataFrame, keys: Sequence[str], at_least: int = 1
) -> DataFrame:
    """Like `repartition_by_keys`, but use ranges of roughly equal size so that adjacent keys share a partition."""
    return rows.repartitionByRange(max(_shuffle_partitions(rows), at_least), *keys)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `table` that match `keys`, which may contain duplicates."""
    return skew_join(table, keys.distinct(), keys.columns, "left_semi").selectExpr(
        *table.columns
    )


def replace_keys(
    table: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return `table` with the rows matching `keys` removed and `replacements` appended."""
    unchanged = skew_join(table, keys, keys.columns, "left_anti")
    return unchanged.unionByName(replacements).select(table.columns)


def make_key_replacer(
    keys: DataFrame, replacements: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies `replace_keys` to a stored table, scanning twice to avoid shuffling other rows."""
    might_match = bloom_filter(keys)(*keys.columns)
    return lambda table: table.filter(~might_match).union(
        replace_keys(table.filter(might_match), keys, replacements)
    )
