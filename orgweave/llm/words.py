"""Vectorized word and character operations on batches of text, using numpy arrays."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from orgweave.llm.batches import mix64, lengths_to_offsets

# Tables for `bytes.translate` that lowercase A-Z and map every separator to a space. The first splits
# words on ASCII whitespace, the second on any non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively. Text i spans words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], split_table: bytes):
        # Pad the buffer so that eight bytes can be read from the start of any word.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(split_table)
        in_word = np.frombuffer(self.data, np.uint8) != 32
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. Suitable for filters and features."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = (self.ends - self.starts).astype(np.uint64)
        keys = uint64_view[self.starts] << (64 - 8 * np.minimum(lengths, 8))
        long_words = np.flatnonzero(lengths > 8)
        keys[long_words] += (
            mix64(uint64_view[self.ends[long_words] - 8]) + lengths[long_words]
        )
        return mix64(keys)

    def strings(self) -> pa.LargeBinaryArray:
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(self.ends - self.starts),
                self.data.translate(None, b" "),
            ),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )

    def joined(self, start: int, end: int) -> str:
        """Join the words from `start` to `end` (exclusive) with single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[end - 1]].split()
        ).decode()


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into one shingle hash."""
    num_shingles = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_shingles].copy()
    for shift in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + num_shingles]
    return combined


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of the texts, each padded with a space on both sides."""
    padded = "".join(f" {text} " for text in texts)
    return np.frombuffer(padded.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply a function to every character, using a lookup table to call it only once per distinct character."""
    alphabet = np.concatenate([np.arange(128), np.unique(codes[codes > 127])])
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [func(chr(code)) for code in alphabet.tolist()]
    return lookup.take(codes)
