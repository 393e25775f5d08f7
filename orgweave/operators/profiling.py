"""Column profiling: exact statistics and low-cost heavy-hitter estimates."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import strip
from orgweave.operators.ranking import most_frequent
from orgweave.sources.scratch import stage_with_count


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null, blank and distinct counts, maximum length and most frequent value of every string column."""
    values = reduce(
        DataFrame.union,
        (_unpivot_text_columns(name, table) for name, table in tables.items()),
    )
    value_counts = values.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    frequency = F.col("rows")
    profile = value_counts.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(F.isnull("value"), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(strip("value") == "", frequency).otherwise(0)).alias(
            "blank_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent("value", "rows").alias("top"),
    )
    return profile.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "top.count AS top_count"
    )


def _unpivot_text_columns(table_name: str, table: DataFrame) -> DataFrame:
    columns = [name for name, dtype in table.dtypes if dtype == "string"]
    values = table.unpivot([], columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(None).cast("string"), F.lit(0)
    )
    return values.union(placeholders).withColumn("table_name", F.lit(table_name))


def heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Find frequent values in string columns in a single scan, without shuffling the rare ones.

    Given N rows, every value that occurs at least N / one_in times is reported, and none below half that threshold.
    `approx_rows` undercounts by at most a quarter of the threshold. Each task keeps a bounded-size Misra-Gries
    summary, and the summaries are merged by adding their counts (Agarwal et al., 2012).
    """
    max_counters = 4 * one_in

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries = {name: pd.Series(dtype="int64") for name in columns}
        row_count = 0
        for batch in batches:
            row_count += len(batch)
            for name, summary in summaries.items():
                counts = (
                    pd.concat([summary, batch[name].value_counts()])
                    .groupby(level=0, sort=False)
                    .sum()
                )
                if len(counts) > max_counters:
                    counts -= counts.nlargest(max_counters + 1).iloc[-1]
                summaries[name] = counts[counts > 0]
        entries = [
            (name, *entry)
            for name, summary in summaries.items()
            for entry in summary.items()
        ]
        yield pd.DataFrame(
            [(None, None, row_count), *entries],
            columns=["key_kind", "key_value", "approx_rows"],
        )

    merged_counts = (
        df.select(*columns)
        .mapInPandas(
            summarise_partition, "key_kind string, key_value string, approx_rows long"
        )
        .groupBy("key_kind", "key_value")
        .agg(F.sum("approx_rows").alias("approx_rows"))
    )
    merged_counts, total_rows = stage_with_count(
        merged_counts, F.expr("sum(if(key_kind IS NULL, approx_rows, 0))")
    )
    return merged_counts.where(
        F.isnotnull("key_kind") & (F.col("approx_rows") * 2 * one_in >= total_rows)
    )
