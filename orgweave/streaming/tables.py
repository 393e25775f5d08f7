"""Exactly-once tables for `foreachBatch`.

On restart, Spark replays the last micro-batch with the same batch ID and the same rows. These tables make writes
idempotent by using the batch ID as the commit version and skipping batches that are already committed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgweave.operators.joins import replace_keys
from orgweave.operators.ranking import first_per_key
from orgweave.session import create_local_df
from orgweave.sources.tables import VersionedTable


class AppendTable(VersionedTable):
    """An append-only table containing the rows of every committed batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if batch_id not in self.committed():
            self._write(batch_id, df)
        return self.read(batch_id, batch_id)

    def read(self, min_batch_id: int = 0, max_batch_id: float = math.inf) -> DataFrame:
        paths = [
            path
            for batch_id, path in self.committed().items()
            if min_batch_id <= batch_id <= max_batch_id
        ]
        return (
            self._read(paths) if paths else create_local_df(self.spark, [], self.schema)
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, from the latest batch containing that key. Keys must not be null.

    Most batches write only a delta layer, which readers merge with the earlier layers. Once there are
    `max_layers` layers, the next batch compacts them into a full snapshot, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_layers: int = 16,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.most_layers = max_layers

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        if batch_id in self.committed():
            return
        num_layers = len(self._layers(batch_id))
        if num_layers >= self.most_layers:
            df = replace_keys(self.read(), df.select(self.keys), df)
        metadata = {"whole": num_layers == 0 or num_layers >= self.most_layers}
        self._write(
            batch_id,
            df.withColumn("_batch", F.lit(batch_id).cast("long")),
            notes=lambda: metadata,
        )

    def read(self, max_batch_id: float = math.inf) -> DataFrame:
        """Read the table as of batch `max_batch_id`, inclusive."""
        if not (layers := self._layers(max_batch_id)):
            return create_local_df(self.spark, [], self.schema)
        df = self._read(layers[:1])
        if layers[1:]:
            latest_updates = first_per_key(
                self._read(layers[1:]), self.keys, [F.desc("_batch")]
            )
            df = replace_keys(df, latest_updates.select(self.keys), latest_updates)
        return df.drop("_batch")

    def _layers(self, max_batch_id: float) -> list[str]:
        """Return the paths of the latest full snapshot and its subsequent deltas, up to `max_batch_id`."""
        layers = []
        for batch_id, path in reversed(self.committed().items()):
            if batch_id <= max_batch_id:
                layers.insert(0, path)
                if self._describe([path])["counts"]["whole"]:
                    break
        return layers
