"""Varint encoding (seven bits per byte) for lists of small integers, which shuffles far fewer bytes than arrays."""

import numpy as np
import pyarrow as pa

from orgweave.llm.batches import lengths_to_offsets, segment_sums


def pack(
    values: np.ndarray, offsets: np.ndarray | None = None, ascending: bool = False
) -> pa.BinaryArray:
    """Encode each non-empty list delimited by `offsets` as one binary value. By default, all values form one list.

    Values must be non-negative. If `ascending` is set, the lists are delta-encoded.
    """
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    if ascending:
        first_values, values = values[offsets[:-1]], np.diff(values, prepend=0)
        values[offsets[:-1]] = first_values
    max_value = int(values.max(initial=0))
    values = values.astype(np.min_scalar_type(max_value))
    encoded = np.stack(
        [
            (values >> shift).astype(np.uint8)
            for shift in range(0, max_value.bit_length() or 1, 7)
        ],
        axis=1,
    )
    byte_mask = np.ones(encoded.shape, bool)
    widths = np.ones(len(values), np.uint8)
    for byte_index in range(1, encoded.shape[1]):
        byte_mask[:, byte_index] = has_more = values >= 1 << (7 * byte_index)
        encoded[:, byte_index - 1] |= has_more.view(np.uint8) << 7
        widths += has_more
    byte_offsets = lengths_to_offsets(segment_sums(widths, offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(encoded.ravel().compress(byte_mask.ravel())),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, ascending: bool = False) -> np.ndarray:
    """Decode the packed lists into a single flat array."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    if ascending:
        offsets = list_offsets(packed)
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return values


def list_offsets(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offset of each list in the flat array returned by `unpack`."""
    blobs = packed.to_pylist()
    is_last_byte = np.frombuffer(b"".join(blobs), np.uint8) < 128
    return lengths_to_offsets(
        segment_sums(is_last_byte, lengths_to_offsets([len(blob) for blob in blobs]))
    )
