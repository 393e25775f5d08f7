"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.operators.joins import skew_join

BUCKETS_PER_DOUBLING = 1024


def _log_bucket(value: Column) -> Column:
    """Return an order-preserving log-scale bucket ID. A bucket covers at most about 12,000 distinct 32-bit floats."""
    magnitude = F.floor((F.log2(F.abs(value)) + 150) * BUCKETS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def lower_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the median of each column per key, using the lower middle value for even counts.

    Spark's exact percentile collects a group's values in one task. This uses two counting passes instead: the first
    finds the histogram bucket containing the median, and the second finds it among that bucket's distinct values.
    Values must be finite 32-bit floats, and keys must not be null.
    """
    group_keys = [*keys, "_column"]
    values = df.unpivot(list(keys), list(columns), "_column", "_value").filter(
        "_value IS NOT NULL"
    )
    values = values.withColumn("_band", _log_bucket(F.col("_value")))
    group_window = Window.partitionBy(*group_keys)
    contains_median = F.col("_rank").between(1, F.col("count"))

    def count_preceding(order_col: str) -> Column:
        return F.sum("count").over(group_window.orderBy(order_col)) - F.col("count")

    median_rank = F.shiftright(F.sum("count").over(group_window) + 1, 1)
    buckets = (
        values.groupBy(*group_keys, "_band")
        .count()
        .withColumn("_rank", median_rank - count_preceding("_band"))
    )
    candidates = skew_join(
        values, buckets.filter(contains_median).drop("count"), [*group_keys, "_band"]
    )
    value_counts = candidates.groupBy(*group_keys, "_rank", "_value").count()
    medians = value_counts.withColumn(
        "_rank", F.col("_rank") - count_preceding("_value")
    ).filter(contains_median)
    return medians.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
            for name in columns
        )
    )
