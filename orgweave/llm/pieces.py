"""SentencePiece encoding, with byte offsets into the original text, and decoding.

This module normalizes the text and tracks its alignment. The sentencepiece library is then used only to tokenize
each distinct normalized word once, and the piece boundaries are mapped back to the source through the alignment.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orgweave.llm.batches import annotate, lengths_to_offsets, concat_ranges, text_bytes
from orgweave.llm.normalization import SPACE_MARK, Normalizer
from orgweave.llm.tokenizer_files import broadcast_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
ENCODED_SCHEMA = "ids array<int>, offsets array<int>"
# Words are deduplicated within each slice and passed to sentencepiece in chunks of roughly CHUNK_BYTES.
SLICE_BYTES = 4 * 1024 * 1024
CHUNK_BYTES = 512

# Protobuf field numbers in a model file, for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec respectively.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
SPELLING, KIND, USER_DEFINED = 1, 3, 4
SPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
# Serialized NormalizerSpec with no character map, dummy prefix or whitespace removal.
PLAIN_NORMALIZER = bytes(
    [NORMALIZER << 3 | 2, 4, ADD_DUMMY_PREFIX << 3, 0, REMOVE_EXTRA_WHITESPACES << 3, 0]
)


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add the sentencepiece token `ids` for the full text, without BOS or EOS tokens, and their `offsets`.

    Piece i covers bytes [`offsets[i]`, `offsets[i + 1]`) of the UTF-8 text. When a character is split across several
    pieces, the last piece covers its bytes and the others have empty spans.

    Null or empty text yields no ids and a single offset of 0. Rows are encoded independently, so duplicate rows and
    null document ids are preserved. Existing columns are kept unless they share a name with one of the two output
    columns. Empty input yields an empty result.
    """
    model = broadcast_tokenizer_file(docs.sparkSession, model_path, DEFAULT_MODEL)
    return annotate(
        docs, [text_bytes()], ENCODED_SCHEMA, lambda: Encoder(model.value), SLICE_BYTES
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` with sentencepiece into a `decoded` column, replacing any existing column of that name.

    An empty array yields an empty string. A null array, or one with a null or out-of-vocabulary id, yields null.
    """
    model = broadcast_tokenizer_file(encoded_df.sparkSession, model_path, DEFAULT_MODEL)

    def make_decoder():
        processor = SentencePieceProcessor(model_proto=model.value)
        return lambda id_lists: [
            [_decode_ids(processor, ids.values) for ids in id_lists]
        ]

    return annotate(
        encoded_df, [F.col("ids").cast("array<int>")], "decoded string", make_decoder
    )


def encode_checked(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Like `encode`, but also add `round_trip`: whether the ids decode to the exact text, treating null as empty.

    Unlike chaining `encode` and `decode`, this needs only one Python worker per task. It also uses smaller slices.
    """
    model = broadcast_tokenizer_file(docs.sparkSession, model_path, DEFAULT_MODEL)

    def make_checked_encoder():
        encoder = Encoder(model.value)
        processor = SentencePieceProcessor(model_proto=model.value)

        def encode_and_verify(texts: pa.Array) -> tuple[pa.Array, pa.Array, list[bool]]:
            id_lists, offsets = encoder(texts)
            pairs = zip(id_lists, texts.to_pylist(), strict=True)
            return (
                id_lists,
                offsets,
                [
                    _decode_ids(processor, ids.values).encode() == text
                    for ids, text in pairs
                ],
            )

        return encode_and_verify

    return annotate(
        docs,
        [text_bytes()],
        f"{ENCODED_SCHEMA}, round_trip boolean",
        make_checked_encoder,
        SLICE_BYTES // 4,
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.Array | None) -> str | None:
    if (
        ids is None
        or ids.null_count
        or (ids.to_numpy().view(np.uint32) >= len(processor)).any()
    ):
        return None
    return processor.decode(ids.to_numpy().tolist()) if len(ids) else ""


class Encoder:
    """Encodes batches of UTF-8 texts with a SentencePiece model."""

    def __init__(self, model: bytes):
        vocab = []
        protected = []
        specs = {TRAINER: {}, NORMALIZER: {}}
        retained_fields = []
        for field_number, value, raw_field in iter_protobuf_fields(model):
            if field_number in (PIECE, TRAINER):
                retained_fields.append(raw_field)
            if field_number in (PIECE, *specs):
                fields = {
                    sub_number: sub_value
                    for sub_number, sub_value, _ in iter_protobuf_fields(value)
                }
                if field_number != PIECE:
                    specs[field_number] |= fields
                    continue
                vocab.append(fields[SPELLING].replace(SPACE_MARK, b" "))
                if fields.get(KIND) == USER_DEFINED:
                    protected.append(fields[SPELLING])
        if specs[TRAINER].get(SPACE_AS_SUFFIX):
            raise ValueError(
                "models that attach spaces to the ends of words are not supported"
            )
        options = {
            CHARACTER_MAP: b"",
            ADD_DUMMY_PREFIX: True,
            REMOVE_EXTRA_WHITESPACES: True,
        } | specs[NORMALIZER]
        self._normalize = Normalizer(
            options[CHARACTER_MAP],
            protected,
            options[ADD_DUMMY_PREFIX],
            options[REMOVE_EXTRA_WHITESPACES],
        )
        self._cutter = SentencePieceProcessor(
            model_proto=b"".join([*retained_fields, PLAIN_NORMALIZER])
        )
        self._widths = np.where(
            self._cutter.is_byte(list(range(len(vocab)))), 1, list(map(len, vocab))
        )
        self._pieces_cross_words = any(b" " in piece.lstrip(b" ") for piece in vocab)

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        normalized, alignments = zip(
            *map(self._normalize, texts.to_pylist()), strict=True
        )
        text_starts = lengths_to_offsets(list(map(len, normalized)))
        words = self._words(b"".join(normalized), text_starts).dictionary_encode()
        ids, widths, first_pieces = self._cut(words.dictionary)
        word_indices = words.indices.to_numpy()
        piece_indices = concat_ranges(
            first_pieces[word_indices], np.diff(first_pieces)[word_indices]
        )
        ids = ids[piece_indices]
        bounds = lengths_to_offsets(widths[piece_indices])

        # Each text has one more boundary than it has pieces, and one more alignment entry than it has bytes.
        id_starts = np.searchsorted(bounds, text_starts)
        rows = np.arange(len(text_starts))
        sizes = np.diff(id_starts) + 1
        offsets = np.concatenate(alignments)[
            bounds[concat_ranges(id_starts[:-1], sizes)] + np.repeat(rows[:-1], sizes)
        ]
        return pa.ListArray.from_arrays(id_starts, ids), pa.ListArray.from_arrays(
            id_starts + rows, offsets
        )

    def _words(self, data: bytes, text_starts: np.ndarray) -> pa.Array:
        """Split at text boundaries and, if no piece spans multiple words, before each run of spaces."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_cross_words:
            is_space = np.frombuffer(data, np.uint8) == 32
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )

    def _cut(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize words and return the piece ids, their byte widths, and the index of each word's first piece.

        Adjacent words share a chunk only if concatenating them forms a regular word boundary, which no piece crosses.
        """
        starts = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = words.buffers()[2].to_pybytes()
        is_space = np.frombuffer(data, np.uint8) == 32
        is_split = np.ones(len(starts), bool)
        if not self._pieces_cross_words:
            is_split[1:-1] = (
                is_space[starts[1:-1] - 1]
                | ~is_space[starts[1:-1]]
                | (np.diff(starts[:-1] // CHUNK_BYTES) > 0)
            )
        chunks = [data[start:end] for start, end in pairwise(starts[is_split].tolist())]
        ids = pa.array(
            self._cutter.encode(chunks, num_threads=1), pa.list_(pa.int32())
        ).values.to_numpy()
        widths = self._widths[ids]
        unk_indices = np.flatnonzero(ids == self._cutter.unk_id())
        if len(unk_indices):
            pieces = [
                piece
                for chunk in chunks
                for piece in self._cutter.encode(chunk.decode(), out_type=str)
            ]
            widths[unk_indices] = [
                len(pieces[index].encode().replace(SPACE_MARK, b" "))
                for index in unk_indices
            ]
        return ids, widths, np.searchsorted(lengths_to_offsets(widths), starts)


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield (field number, value, raw encoded field) for each field of a protobuf message."""
    start = 0
    while start < len(message):
        tag, end = _read_varint(message, start)
        if tag & 7 == 0:
            value, end = _read_varint(message, end)
        else:
            size, end = (
                _read_varint(message, end)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, end)
            )
            value, end = message[end : end + size], end + size
        yield tag >> 3, value, message[start:end]
        start = end


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
