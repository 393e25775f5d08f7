"""Decompress zip and gzip exports into blocks of complete CSV records.

Spark can't read zip files, and a deflate stream is not splittable. Each archive is therefore decompressed by a
single task, which only streams the bytes out in small blocks split on record boundaries. The blocks can then be
parsed in parallel.
"""

import codecs
import csv
import gzip
import io
import itertools
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 128 * 1024
RECORDS_PER_BATCH = 128

# Exceptions the zip and gzip readers raise on corrupt input. Besides their own errors: OSError for invalid bzip2 data
# or a negative offset, RuntimeError for unsupported compression or encryption, ValueError for a malformed file name.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

# Each row holds either a block of a member's records or that member's validation result (when `status` is set).
UNPACKED_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("registry", pa.string()),
        ("member", pa.int32()),
        ("block", pa.binary()),
        ("member_name", pa.string()),
        ("status", pa.string()),
        ("encoding", pa.string()),
        ("header", pa.list_(pa.string())),
    ]
)


@dataclass(frozen=True)
class ExportFormat:
    """Archive format and validation rules for a registry's exports."""

    separator: str
    gzipped: bool = False
    every_member: bool = False
    latin1_fallback: bool = False
    required_columns: tuple[str, ...] = ()


def unpack_archives(
    files_df: DataFrame,
    formats: dict[str, ExportFormat],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Unpack the archives of known registries into record blocks and per-member validation results.

    Each archive is read from its `payload` or its `path`. Blocks are emitted before their member is fully read,
    so callers must only use blocks from members whose status is 'read'.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        )
        unpacked_rows = (
            {
                "file_name": file_row["file_name"],
                "registry": file_row["registry"],
                **unpacked_row,
            }
            for file_row in file_rows
            for unpacked_row in _unpack_archive(
                file_row, formats[file_row["registry"]], block_bytes
            )
        )
        while batch_rows := list(itertools.islice(unpacked_rows, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, UNPACKED_SCHEMA)

    supported_df = files_df.where(files_df.registry.isin(list(formats)))
    source_column = "payload" if "payload" in files_df.columns else "path"
    return supported_df.select("file_name", "registry", source_column).mapInArrow(
        unpack_batches, from_arrow_schema(UNPACKED_SCHEMA)
    )


def open_path(uri: str) -> BinaryIO:
    """Open a file on an executor without loading it into memory."""
    if urlparse(uri).scheme == "file":
        return open(unquote(urlparse(uri).path), "rb")
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem.open_input_file(path)


class StorageError(Exception):
    """A file system failure. It doesn't imply a corrupt archive, so the task must fail and be retried."""


class _FileCursor:
    """File wrapper with its own offset. Raises `StorageError` to distinguish read errors from decompression errors."""

    def __init__(self, file: BinaryIO):
        self._file, self._position = file, 0

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._file.seek(self._position)
        self._position = self._file.seek(offset, whence)
        return self._position

    def read(self, *size: int) -> bytes:
        try:
            self._file.seek(self._position)
            data = self._file.read(*size)
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(data)
        return data


def _unpack_archive(
    file_row: dict, export_format: ExportFormat, block_bytes: int
) -> Iterator[dict]:
    member_results = []
    with (
        io.BytesIO(file_row["payload"])
        if "payload" in file_row
        else open_path(file_row["path"])
    ) as archive:
        try:
            for member, (name, opener) in enumerate(_members(archive, export_format)):
                result = {"status": "ignored"}
                if opener is not None:
                    result = yield from _unpack_member(
                        opener, member, export_format, block_bytes
                    )
                member_results.append({"member": member, "member_name": name, **result})
        except CORRUPT_ARCHIVE_ERRORS:
            member_results = [{"member": 0, "member_name": "", "status": "damaged"}]
    yield from member_results


def _members(
    archive: BinaryIO, export_format: ExportFormat
) -> Iterator[tuple[str, Callable[[], BinaryIO] | None]]:
    """Yield (name, opener) for each CSV member. The opener is None for members that the format ignores."""
    if export_format.gzipped:
        yield "", lambda: gzip.GzipFile(fileobj=_FileCursor(archive), mode="rb")
        return
    zip_file = zipfile.ZipFile(_FileCursor(archive))
    entries = [
        entry for entry in zip_file.infolist() if entry.filename.endswith(".csv")
    ]
    for index, entry in enumerate(entries):
        yield entry.filename, (
            partial(zip_file.open, entry)
            if export_format.every_member or index == 0
            else None
        )


def _unpack_member(
    opener: Callable[[], BinaryIO],
    member: int,
    export_format: ExportFormat,
    block_bytes: int,
) -> Generator[dict, None, dict]:
    """Yield a member's data records in blocks and return its validation result.

    A record larger than a block is scanned to its end without buffering, then read in full by a second, trailing
    reader. This keeps memory bounded when a quote is never closed, while still validating the checksum and encoding
    of the entire member.
    """
    # A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
    field_char = rf"[^{export_format.separator}\n]"
    fields_regex = (
        rf'(?:[^"\n]++|(?<!{field_char})"(?:[^"]++|"")*+"|(?<={field_char})")*+'
    )
    closed_fields_pattern = re.compile(fields_regex.encode())
    records_pattern = re.compile(rf"(?:{fields_regex}\n)*+".encode())
    header_pattern = re.compile(rf"(?:\r?\n)*+({fields_regex}\n)".encode())

    stream, trailing_stream = opener(), opener()
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    oversized_start = None
    decoder = codecs.getincrementaldecoder("utf-8")()
    header = None
    is_utf8 = _can_decode(decoder, buffer, False)
    at_eof = False
    while not at_eof:
        chunk = stream.read(block_bytes)
        at_eof = not chunk
        is_utf8 = is_utf8 and _can_decode(decoder, chunk, at_eof)
        final_newline = b"\n" * at_eof
        buffer += chunk + final_newline
        record_boundary = records_pattern.match(buffer).end()
        block = buffer[:record_boundary]
        buffer = buffer[record_boundary:]
        if block and oversized_start is not None:
            # Advance by reading: seeking is unreliable in an uncompressed member shared by two readers.
            while trailing_stream.read(
                min(block_bytes, oversized_start - trailing_stream.tell())
            ):
                pass
            block = (
                trailing_stream.read(stream.tell() - len(buffer) - oversized_start)
                + final_newline
            )
            oversized_start = None
        if len(buffer) > block_bytes and not at_eof:
            oversized_start = (
                stream.tell() - len(buffer)
                if oversized_start is None
                else oversized_start
            )
            buffer = _minimal_record_prefix(buffer, closed_fields_pattern)
        if header is None and (header_match := header_pattern.match(block)):
            header = header_match.group(1)
            block = block[header_match.end() :]
        if block.strip(b"\r\n"):
            yield {"member": member, "block": block}
    return _validate_member(header, is_utf8, bool(buffer), export_format)


def _minimal_record_prefix(
    partial_record: bytes, closed_fields_pattern: re.Pattern
) -> bytes:
    """Return the shortest record prefix with the same parser state: in quotes, in a field, or before a field."""
    if not closed_fields_pattern.fullmatch(partial_record):
        return b'"'
    return b"x" if closed_fields_pattern.fullmatch(partial_record + b'"') else b""


def _can_decode(decoder: codecs.IncrementalDecoder, data: bytes, final: bool) -> bool:
    try:
        decoder.decode(data, final)
    except UnicodeDecodeError:
        return False
    return True


def _validate_member(
    header: bytes | None,
    is_utf8: bool,
    has_unclosed_quote: bool,
    export_format: ExportFormat,
) -> dict:
    if not is_utf8 and not export_format.latin1_fallback:
        return {"status": "undecodable"}
    if header is None or has_unclosed_quote:
        return {"status": "unparsable"}
    encoding = "utf-8" if is_utf8 else "latin-1"
    try:
        column_names = next(
            csv.reader(
                [header.decode(encoding).lower()], delimiter=export_format.separator
            )
        )
    except csv.Error:
        return {"status": "unparsable"}
    if not set(export_format.required_columns) <= set(column_names):
        return {"status": "missing_columns"}
    return {"status": "read", "encoding": encoding, "header": column_names}
