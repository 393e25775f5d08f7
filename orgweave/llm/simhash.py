"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.llm.batches import SLICE_SIZE, annotate, temp_column_name, text_bytes
from orgweave.llm.gray_index import find_hamming_edges
from orgweave.operators.components import component_labels
from orgweave.operators.joins import skew_join
from orgweave.sources.scratch import stage

SEED = 42
WHITESPACE = re.compile(rb"\s")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return annotate(
        docs, [text_bytes()], "fingerprint long", lambda: compute_fingerprints
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; every such pair is found. Null
    and empty texts match each other. Long texts are not truncated. Each input row, including duplicates, yields one
    output row, and other columns are ignored. Sharing an id does not connect rows. Rows with null ids are matched
    normally, and `component_id` is null only if all ids in the component are null. Empty input yields an empty result.
    """
    fingerprints_df = stage(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    labelled_df = stage(
        _label_fingerprints(fingerprints_df, F.col("doc_id"), max_distance)
    )
    component_ids_df = labelled_df.groupBy("label").agg(
        F.min("first").alias("component_id")
    )
    components_df = skew_join(labelled_df, component_ids_df, "label")
    return skew_join(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicates` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints_df = with_fingerprints(
        docs.select(sort_key.alias("identity"), "text"), shingle_words
    )
    labelled_df = _label_fingerprints(
        stage(fingerprints_df.drop("text")), F.col("identity"), max_distance
    )
    # Use a string key so that deduplication and the join share a single shuffle of the documents.
    key_col = temp_column_name()
    canonical_df = (
        labelled_df.groupBy("label")
        .agg(F.min("first").cast("string").alias(key_col))
        .select(key_col)
    )
    deduplicated_df = docs.withColumn(key_col, sort_key.cast("string")).dropDuplicates(
        [key_col]
    )
    return deduplicated_df.join(canonical_df, key_col, "left_semi").drop(key_col)


def _label_fingerprints(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum sort key (`first`) and its connected component `label`."""
    nodes_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels_df = component_labels(
        find_hamming_edges(
            nodes_df.select(F.col("fingerprint").alias("code")), max_distance
        )
    )
    labelled_df = nodes_df.join(
        labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one text slice at a time to avoid materializing the full word list of a large text."""
    words, start, num_words = [], 0, 0
    while start < len(text):
        separator = WHITESPACE.search(text, start + SLICE_SIZE)
        end = separator.end() if separator else len(text)
        slice_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + slice_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        start = end
        num_words = num_words + len(slice_words)
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])
