"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orgweave.session import run_concurrently
from orgweave.sources.files import HadoopPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def new_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the enclosing `scope` or the application exits."""
    folder = f"{get_shared_folder(spark)}/orgweave-{uuid.uuid4().hex}"
    delete_folder = HadoopPath(spark, folder).create_temporary_folder()
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(delete_folder)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within this context."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def stage(
    rows: DataFrame, spark: SparkSession | None = None, **write_options
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back (in `spark`, if given) to truncate its lineage.

    Unlike `DataFrame.checkpoint`, the result supports column pruning, gets new input splits regardless of write skew,
    and has accurate size statistics, so Spark doesn't plan a broadcast from a stale estimate.
    """
    spark = spark or rows.sparkSession
    folder = f"{new_folder(spark)}/rows"
    rows.write.save(folder, "parquet", **{"compression": "zstd"} | write_options)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


def stage_with_count(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with its row count (or `metric`, if given), computed in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, (F.count("*") if metric is None else metric).alias("total")
        )
    )
    return staged_df, observation.get["total"] or 0


def stage_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Stage a DataFrame bucketed by `key`, so that later joins and aggregations on the key don't shuffle it."""
    spark = rows.sparkSession
    table_name = f"orgweave_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=f"{new_folder(spark)}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. Once resolved, the DataFrame no longer needs the catalog entry.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query, so that they don't accumulate over a long chain of staged steps."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
