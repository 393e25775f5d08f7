"""Helpers for running vectorized NumPy code over DataFrame rows in small slices of Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text. At this size they roughly fit in the CPU cache.
SLICE_SIZE = 256 * 1024


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about `slice_size` bytes (for strings) or elements (for lists). Rows are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return (
        slice(*bounds)
        for bounds in iter_runs(
            lengths_to_offsets(lengths.fill_null(0).to_numpy() + 16)[:-1] // slice_size
        )
    )


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    output_ddl: str,
    make_batch_fn: Callable[[], Callable[..., Sequence]],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns declared in `output_ddl` using an Arrow UDF, without a shuffle.

    `make_batch_fn` is called once per task. It returns a function that takes one Arrow array per input column and
    returns one sequence per output column. The first input column determines the slice boundaries.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def annotate_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_size):
                results = batch_fn(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and run it twice.
    udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, udf(*input_cols))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end index of each run of equal keys."""
    return pairwise([*run_starts(keys).tolist(), len(keys)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment defined by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values using the SplitMix64 constants."""
    keys = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
