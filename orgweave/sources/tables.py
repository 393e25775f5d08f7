"""Versioned output tables with atomic commits.

Each write goes to a new subfolder, followed by a small commit file that records the schema, the write metrics and
the folders that now make up the table. Readers only resolve data through commit files. An interrupted job therefore
leaves the previous version readable, a job can replace a table it is reading, and nothing is deleted or overwritten.
"""

import json
import logging
import re
import sys
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgweave.session import create_local_df
from orgweave.sources.files import HadoopPath

log = logging.getLogger(__name__)

COMMITS_FOLDER = "_commits"
VERSION_FOLDER_PATTERN = re.compile("[0-9]{10}-[0-9a-f]{32}")
PARTITION_COLUMN = "key_part"
# Number of buckets used for a full table write. Defaults to one per cluster core.
BUCKETS_SETTING = "spark.orgweave.keyBuckets"
# Buckets are hashed to shuffle partitions. Extra partitions reduce collisions, so few buckets share a task.
PARTITIONS_PER_BUCKET = 4
# Skip the shuffle before a write if files would still average at least this many rows...
ROWS_PER_FILE = 5_000
# ...and there are at most this many partition folders. Also the assumed cardinality of an unhashed key.
MAX_FOLDERS = 100

WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"encoding": "UTF-8", "ignoreNullFields": "false"},
}
# Keyed tables are stored in several copies, so use stronger compression. Small pages let lookups skip most of a file.
KEYED_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.page.row.count.limit": "2000"}
}


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order of a table, which limit the data that key lookups and updates have to scan.

    Rows are partitioned by `key`: by a hash bucket of its value or of its first `key_length` characters, or by
    the value itself if not `hashed`. Within a partition, rows are sorted by the key and `then_by`, so Parquet
    statistics let a reader skip most pages. `extra` columns are stored, but `Table.read` drops them.
    """

    key: str | None = None
    then_by: Sequence[str] = ()
    hashed: bool = True
    key_length: int | None = None
    extra: Sequence[str] = ()
    file_format: str = "parquet"

    def part(self, num_buckets: int) -> Column:
        partition_key = (
            F.substring(self.key, 1, self.key_length)
            if self.key_length
            else F.col(self.key)
        )
        return (
            F.pmod(F.xxhash64(partition_key), F.lit(num_buckets))
            if self.hashed
            else partition_key
        )


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _metric_columns(metrics: Mapping[str, Column] | None) -> list[Column]:
    return [
        metric.alias(name)
        for name, metric in {"rows": F.count("*"), **(metrics or {})}.items()
    ]


class VersionedTable:
    """A folder of numbered, committed versions. Subclasses define which versions make up the table."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.name = path.rpartition("/")[2]

    def committed(self) -> dict[int, str]:
        """Map each committed version to its subfolder, oldest first."""
        file_names = HadoopPath(self.spark, f"{self.path}/{COMMITS_FOLDER}").children()
        folders = [
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        ]
        return {_parse_version(folder): folder for folder in folders}

    def exists(self) -> bool:
        return bool(self.committed())

    def _commit_file(self, folder: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{COMMITS_FOLDER}/{folder}.json")

    def _describe(self, folders: Sequence[str]) -> dict:
        if not folders:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return json.loads(self._commit_file(folders[-1]).read_text())

    def _read(self, folders: Sequence[str], commit: dict | None = None) -> DataFrame:
        schema = StructType.fromJson((commit or self._describe(folders))["schema"])
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            [f"{self.path}/{folder}" for folder in folders],
            self.layout.file_format,
            schema,
        )

    def _for_writers(self, df: DataFrame, num_buckets: int, size: int) -> DataFrame:
        """Rebalance by the partition column, unless each task has enough rows to write a file to every partition."""
        num_folders = num_buckets if self.layout.hashed else MAX_FOLDERS
        num_writers = size // (num_folders * ROWS_PER_FILE)
        if (
            num_folders <= MAX_FOLDERS
            and num_writers >= self.spark.sparkContext.defaultParallelism
        ):
            return df.coalesce(num_writers)
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Rebalancing splits a skewed partition across multiple write tasks.
        return df.hint(
            "rebalance",
            max(shuffle_partitions, PARTITIONS_PER_BUCKET * num_buckets),
            PARTITION_COLUMN,
        )

    def _write(
        self,
        version: int,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        notes: Callable[[], Mapping] = dict,
        kept: dict | None = None,
        size: int = 0,
    ) -> None:
        """Write and commit a version. `kept` holds the `folders`, `counts` and `buckets` to carry over."""
        folder = f"{version:010d}-{uuid.uuid4().hex}"
        layout = self.layout
        if kept is None:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, None)
                or self.spark.sparkContext.defaultParallelism
            )
            kept = {"folders": [], "counts": {}, "buckets": num_buckets}
        schema = df.schema
        observation = Observation()
        options = WRITE_OPTIONS[layout.file_format]
        if layout.key:
            options = options | KEYED_OPTIONS.get(layout.file_format, {})
            df = self._for_writers(
                df.withColumn(PARTITION_COLUMN, layout.part(kept["buckets"])),
                kept["buckets"],
                size,
            )
            df = df.observe(
                observation, *_metric_columns(metrics)
            ).sortWithinPartitions(PARTITION_COLUMN, layout.key, *layout.then_by)
            writer = df.write.partitionBy(PARTITION_COLUMN)
        else:
            writer = df.observe(observation, *_metric_columns(metrics)).write
        version_dir = HadoopPath(self.spark, f"{self.path}/{folder}")
        writer.save(version_dir.path, layout.file_format, **options)
        new_folders = (
            [
                f"{folder}/{name}"
                for name in version_dir.children()
                if name.startswith(PARTITION_COLUMN)
            ]
            if layout.key
            else [folder]
        )
        counts = {
            **notes(),
            **{
                name: value + kept["counts"].get(name, 0)
                for name, value in observation.get.items()
            },
        }
        commit = {
            "schema": schema.jsonValue(),
            "counts": counts,
            "folders": kept["folders"] + new_folders,
        }
        self._commit_file(folder).create_text(json.dumps(kept | commit))
        log.info("wrote %s: %s", self.path, counts)


class Table(VersionedTable):
    """A table made up of the folders listed in its latest commit."""

    def _latest(self) -> dict:
        return self._describe(list(self.committed().values()))

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self.committed(), default=0)

    def publish(
        self,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        notes: Callable[[], Mapping] = dict,
        size: int = 0,
    ) -> Self:
        """Replace the table's rows.

        `metrics` are aggregates observed during the write. `notes` is called afterwards for extra commit metadata.
        `size` is the approximate row count, if known and the data isn't skewed; it can let large writes skip a shuffle.
        """
        self._write(self.version() + 1, df, metrics, notes, size=size)
        return self

    def ensure(self, build_df: Callable[[], DataFrame]) -> Self:
        """Publish `build_df()` unless the table already has a committed version."""
        return self if self.exists() else self.publish(build_df())

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a micro-batch, unless it is a replay of the last one, and return its stored rows."""
        commit = self._latest() if self.exists() else None
        if commit and "batch" not in commit["counts"]:
            raise ValueError(
                f"{self.path} wasn't written by a stream, so appending could double its rows"
            )
        if not commit or commit["counts"]["batch"] < batch_id:
            self._write(
                self.version() + 1, df, notes=lambda: {"batch": batch_id}, kept=commit
            )
        commit, version = self._latest(), self.version()
        return self._read(
            [
                folder
                for folder in commit["folders"]
                if _parse_version(folder) == version
            ],
            commit,
        )

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        metrics: Mapping[str, Column] | None = None,
        notes: Callable[[], Mapping] = dict,
    ) -> None:
        """Rewrite only the partitions that `keys` map to by applying `transform`. `metrics` must be additive."""
        commit = self._latest()
        affected_partitions = self._ranges(keys, commit)
        existing_df = self._read(
            [
                folder
                for folder in commit["folders"]
                if _parse_partition_value(folder) in affected_partitions
            ],
            commit,
        )
        replaced_counts = existing_df.agg(*_metric_columns(metrics)).first().asDict()
        carried_over = commit | {
            "folders": [
                folder
                for folder in commit["folders"]
                if _parse_partition_value(folder) not in affected_partitions
            ],
            "counts": {
                name: commit["counts"][name] - value
                for name, value in replaced_counts.items()
            },
        }
        self._write(
            self.version() + 1,
            transform(existing_df),
            metrics,
            notes,
            carried_over,
            replaced_counts["rows"],
        )

    def read(self) -> DataFrame:
        commit = self._latest()
        return self._read(commit["folders"], commit).drop(*self.layout.extra)

    def holding(self, keys: DataFrame) -> DataFrame:
        """Read the partitions and key range that cover any number of `keys`, including the extra columns.

        If the table is partitioned by key prefix, this includes longer keys that start with one of the given keys.
        """
        commit = self._latest()
        key_ranges = self._ranges(keys, commit)
        df = self._read(
            [
                folder
                for folder in commit["folders"]
                if _parse_partition_value(folder) in key_ranges
            ],
            commit,
        )
        bounds = [
            bound
            for key_range in key_ranges.values()
            for bound in key_range
            if bound is not None
        ]
        if not bounds:
            return df.limit(0)
        upper_bound = (
            max(bounds) + chr(sys.maxunicode) if self.layout.key_length else max(bounds)
        )
        return df.filter(F.col(self.layout.key).between(min(bounds), upper_bound))

    def _ranges(self, keys: DataFrame, commit: dict) -> dict[str, tuple]:
        """Group `keys` by partition and return the (min, max) key for each."""
        ranges_df = keys.groupBy(self.layout.part(commit["buckets"])).agg(
            F.min(self.layout.key), F.max(self.layout.key)
        )
        return {
            str(partition): (min_key, max_key)
            for partition, min_key, max_key in ranges_df.collect()
        }

    def counts(self) -> dict:
        """Return the row count ('rows'), metrics and notes of the latest version."""
        return self._latest()["counts"]

    def note(self, name: str) -> object:
        """Return an entry from `counts`, or None if the entry or the table doesn't exist."""
        return self.counts().get(name) if self.exists() else None

    def locations(self) -> list[str]:
        """Return the latest version's data folders, for external tools to read."""
        return [f"{self.path}/{folder}" for folder in self._latest()["folders"]]

    def superseded(self) -> list[str]:
        """Return the unreferenced folders of older versions and aborted writes, which a retention policy may delete."""
        if not (committed := self.committed()):
            return []
        in_use = {
            committed[max(committed)],
            *(folder.partition("/")[0] for folder in self._latest()["folders"]),
        }
        folders = filter(
            VERSION_FOLDER_PATTERN.fullmatch,
            HadoopPath(self.spark, self.path).children(),
        )
        return [
            f"{self.path}/{name}"
            for name in folders
            if name not in in_use and _parse_version(name) <= max(committed)
        ]
