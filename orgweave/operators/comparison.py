"""Fingerprints and diffs for comparing two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.operators.joins import skew_join
from orgweave.sources.scratch import stage


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order and file layout.

    Row hashes are summed because duplicate rows would cancel out in pairs under XOR.
    """
    # Spark's hash functions skip nulls, so prefix each value with a null flag.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), name)]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    return F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the `row_count` and a `fingerprint` of all columns."""
    return df.agg(
        F.count("*").alias("row_count"), content_digest(df.columns).alias("fingerprint")
    )


def diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys whose sets of rows differ, each with its `change` and `changed_columns`.

    `change` is 'added', 'removed' or 'changed'. Changed keys list the columns whose sets of values differ.
    A key may have any number of rows, duplicates are ignored, and values are compared null-safely.
    """
    columns = [name for name in old.columns if name != key]
    presence_aggs = [
        F.bool_or("in_old").alias("in_old"),
        F.bool_or("in_new").alias("in_new"),
    ]
    combined = old.selectExpr(key, *columns, "true AS in_old", "false AS in_new").union(
        new.selectExpr(key, *columns, "false", "true")
    )
    distinct_rows = stage(combined.groupBy(key, *columns).agg(*presence_aggs))
    diff_keys = (
        distinct_rows.groupBy(key)
        .agg(*presence_aggs, F.expr("bool_or(in_old != in_new) AS differs"))
        .filter("differs")
    )

    changed_columns = (
        skew_join(
            distinct_rows,
            diff_keys.filter("in_old AND in_new").select(key),
            key,
            "left_semi",
        )
        .withColumns({name: F.col(name).cast("string") for name in columns})
        .unpivot([key, "in_old", "in_new"], columns, "_column", "_value")
        .groupBy(key, "_column", "_value")
        .agg(*presence_aggs)
        .filter("in_old != in_new")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("_column")).alias("changed_columns"))
    )
    change = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .otherwise("changed")
    )
    return diff_keys.join(changed_columns, key, "left").select(
        key,
        change.alias("change"),
        F.coalesce("changed_columns", F.array().cast("array<string>")).alias(
            "changed_columns"
        ),
    )
