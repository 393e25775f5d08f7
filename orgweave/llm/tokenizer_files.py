"""Load and broadcast pretrained tokenizer files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def broadcast_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a vocabulary file's bytes so executors need no local copy. Reads from `TOKENIZER_DIR` by default."""
    file_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(file_path.read_bytes())
