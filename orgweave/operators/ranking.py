"""Per-group ranking and top-N selection that scale to heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.sources.scratch import stage


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    rank_fn: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, so a hot key shuffles at most `n` rows
    per task. When `rank_fn` is `dense_rank`, tied rows count as one toward the limit.
    """
    ranked_df = df.withColumn(
        rank_col, rank_fn().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key, without mixing values from different rows."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to the most frequent non-null one, as a struct of `value` and `count`.

    Ties are broken by the smallest value. The result is null if every value is null.
    """
    candidate = F.struct(
        F.negative(count_col),
        F.col(value_col).alias("value"),
        F.col(count_col).alias("count"),
    )
    return F.min(F.when(F.isnotnull(value_col), candidate))


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last."""
    return F.struct(*(field for name in columns for field in (F.isnull(name), name)))


def min_struct(*columns: str) -> Column:
    """Aggregate to a struct of `columns` from the first row when ordered by them, with nulls last."""
    return F.min(nulls_last(*columns))


def add_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per non-null key, without sorting an entire key in a single task.

    `order_by` must not produce ties. Rows are range-partitioned and sorted; a row's number is its position within
    its key in that partition plus the key's row count in earlier partitions.
    """
    ordered = df.repartitionByRange(key, *order_by).sortWithinPartitions(key, *order_by)
    indexed = stage(
        ordered.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed.groupBy(key, "_range").agg(
        F.max("_place").alias("_last"), F.count("*").alias("_rows")
    )
    offset = F.sum("_rows").over(Window.partitionBy(key).orderBy("_range")) - F.col(
        "_last"
    )
    with_offsets = indexed.join(
        stage(partition_stats.select(key, "_range", offset.alias("_shift"))),
        [key, "_range"],
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
