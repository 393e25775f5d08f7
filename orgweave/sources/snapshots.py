"""Input tables: `<name>.parquet` files or folders, always read with their declared schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from orgweave import schemas
from orgweave.session import create_local_df
from orgweave.sources.files import HadoopPath

log = logging.getLogger(__name__)


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopPath(spark, get_table_path(data_dir, name)).exists()


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUTS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table, or log a warning and return an empty DataFrame if it doesn't exist."""
    if exists(spark, data_dir, name):
        return read(spark, data_dir, name)
    log.warning(
        "%s not found at %s; going on without it", name, get_table_path(data_dir, name)
    )
    return create_local_df(spark, [], schemas.INPUTS[name])


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest one, but late files must be processed too.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a streaming file source."""
    reader = create_stream_reader(spark, files_per_batch).schema(schemas.INPUTS[name])
    path = get_table_path(data_dir, name)
    # A streaming file source rejects the path of a single file, but accepts a glob that matches it.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if HadoopPath(spark, path).is_file() else path
    )
