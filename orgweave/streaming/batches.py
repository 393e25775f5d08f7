"""Helpers for processing streams in micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orgweave.sources.scratch import scope, stage


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, only in the micro-batch where it first appears. Use with `create_stateful_batch_writer`.

    On a stream, `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. Micro-batches are identified by their start timestamp, which Spark preserves on replay.
    """
    value_columns = [name for name in stream_df.columns if name not in keys]
    aggregated_df = (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.first(F.struct(*value_columns)).alias("_row"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
    )
    return (
        aggregated_df.filter("_is_new")
        .select(*keys, "_row.*")
        .select(stream_df.columns)
    )


def create_stateful_batch_writer(
    stream_df: DataFrame, handler: Callable[[int, DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that passes a stateful stream's new or updated rows to `handler(batch_id, batch_df)`.

    Each micro-batch is staged first, so state is updated exactly once however often the handler reads it, if at all.
    It is read back in the caller's session, because a stateful stream's session disables adaptive query execution
    and would not split a skewed join. Scratch folders are deleted at the end of each micro-batch.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scope():
            handler(batch_id, stage(batch_df, spark))

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run_until_caught_up(writer: DataStreamWriter, root: str) -> None:
    """Run a stream until all available data is processed, checkpointing alongside its tables under `root`."""
    writer.option("checkpointLocation", f"{root}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
