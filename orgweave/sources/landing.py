"""Read archives from the landing folder and verify them against the manifest.

Archives land either as rows of a `landing_files` table, or as plain files in one subfolder per registry. Plain
files are streamed by the tasks that read them, so they have no size limit.
"""

import hashlib

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orgweave import schemas
from orgweave.operators.comparison import content_digest
from orgweave.sources import snapshots
from orgweave.sources.archives import open_path
from orgweave.sources.files import HadoopPath

USABLE_STATUSES = ["recorded", "verified"]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landed archives: `file_name`, `registry`, and either `payload` or `path`, `length` and `landed_at`."""
    if snapshots.exists(spark, landing_dir, "landing_files"):
        return snapshots.read(spark, landing_dir, "landing_files")
    return _load_binary_files(spark, spark.read, landing_dir)


def read_archive_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landed archives as a stream, with the same columns as `read_archives`."""
    if snapshots.exists(spark, landing_dir, "landing_files"):
        return snapshots.read_stream(
            spark, landing_dir, "landing_files", files_per_batch
        )
    return _load_binary_files(
        spark, snapshots.create_stream_reader(spark, files_per_batch), landing_dir
    )


def _load_binary_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    if not any(
        HadoopPath(spark, f"{landing_dir}/{registry}").exists()
        for registry in schemas.REGISTRIES
    ):
        raise FileNotFoundError(
            f"{landing_dir} holds neither a landing_files table nor a registry's subfolder"
        )
    path_segments = F.split("path", "/")
    return reader.load(
        f"{landing_dir}/{{{','.join(schemas.REGISTRIES)}}}",
        "binaryFile",
        BINARY_FILE_SCHEMA,
    ).select(
        F.element_at(path_segments, -1).alias("file_name"),
        F.element_at(path_segments, -2).alias("registry"),
        F.col("_metadata.file_path").alias("path"),
        "length",
        F.col("modificationTime").alias("landed_at"),
    )


def deliveries(landed: DataFrame) -> dict[str, dict]:
    """Return the archive count (`archives`) and fingerprint (`source`) for each known registry with landed files."""
    fingerprint_columns = (
        ["file_name", "payload"]
        if "payload" in landed.columns
        else ["file_name", "length", "landed_at"]
    )
    by_registry = landed.filter(F.col("registry").isin(*schemas.REGISTRIES)).groupBy(
        "registry"
    )
    summaries = by_registry.agg(
        F.count("*"), content_digest(fingerprint_columns)
    ).collect()
    return {
        registry: {"archives": count, "source": fingerprint}
        for registry, count, fingerprint in summaries
    }


def _compute_digests(landed: DataFrame) -> DataFrame:
    def compute_md5(path: str) -> str:
        with open_path(path) as stream:
            return hashlib.file_digest(stream, "md5").hexdigest()

    if "payload" in landed.columns:
        size = F.length("payload").cast("long")
        md5 = F.md5("payload")
    else:
        size = F.col("length")
        md5 = F.udf(compute_md5, "string", useArrow=True)("path")
    return landed.select(
        "file_name",
        F.col("registry").alias("landed_as"),
        size.alias("size_bytes"),
        md5.alias("md5"),
    )


def verify(landed: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the size, digest and status of every file in the manifest or landing folder. Only digests are shuffled."""
    status = (
        F.when(F.isnull("md5"), "missing")
        .when(F.isnull("min_bytes"), "unlisted")
        .when(F.col("size_bytes") < F.col("min_bytes"), "too_small")
        .when(F.col("size_bytes") != F.col("announced_bytes"), "size_mismatch")
        .when(F.isnull("recorded_md5"), "recorded")
        .when(F.col("md5") != F.col("recorded_md5"), "changed")
        .otherwise("verified")
    )
    verification_df = manifest_df.join(
        _compute_digests(landed), "file_name", "full"
    ).withColumn("status", status)
    return verification_df.select(
        "file_name",
        F.coalesce("registry", "landed_as").alias("registry"),
        "size_bytes",
        "md5",
        "status",
        F.col("status").isin(USABLE_STATUSES).alias("usable"),
    )


def filter_usable_files(landed: DataFrame, verification_df: DataFrame) -> DataFrame:
    return landed.join(
        verification_df.filter("usable").select("file_name"), "file_name", "left_semi"
    )


def with_digests(manifest_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Fill in the manifest's missing digests from (file_name, md5) rows."""
    joined_df = manifest_df.join(
        digests_df.select("file_name", "md5"), "file_name", "left"
    )
    return joined_df.withColumn(
        "recorded_md5", F.coalesce("recorded_md5", "md5")
    ).select(manifest_df.columns)
