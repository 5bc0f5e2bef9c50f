"""Validation and extraction of zipped timetable exports.

Only decompression runs in Python. Each member is emitted as line-aligned chunks that Spark distributes across the
cluster, so parsing parallelism scales with the size of the export.
"""

import codecs
import hashlib
import io
import lzma
import struct as binary
import zipfile
import zlib
from collections.abc import Collection, Iterator
from functools import partial
from typing import IO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railtempo.schemas import BYTES, INT, LONG, TEXT, struct
from railtempo.sources.content import inspect_content, explode_content
from railtempo.sources.downloads import readable

CHUNK_BYTES = 1 << 20
# A chunk is extended to the end of its last line, up to this limit, since a member may contain no line breaks.
MAX_LINE_BYTES = 16 << 20

# Chunk 0 of a member ends with the header line. It holds the SHA-256 of the whole member and a `checksum` over all
# chunks: the sum of their CRC-32s, each weighted by `part + 1`. The remaining chunks hold the data lines.
# Concatenating `content` in `part` order reproduces the member byte for byte.
CHUNK_SCHEMA = struct(
    member=TEXT,
    table_name=TEXT,
    part=INT,
    header=TEXT,
    rows_before=LONG,
    content=BYTES,
    sha256=TEXT,
    checksum=LONG,
)
_INSPECTION_SCHEMA = struct(
    problem=TEXT, members=ArrayType(struct(member=TEXT, table_name=TEXT))
)

# Exceptions the standard library raises for corrupt or encrypted archives and unsupported compression methods.
_UNZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    binary.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _list_members(archive: zipfile.ZipFile) -> list[tuple[zipfile.ZipInfo, str]]:
    """List the non-directory members with their table names."""
    entries = [
        entry for entry in archive.infolist() if not entry.filename.endswith("/")
    ]
    return [
        (entry, entry.filename.rpartition("/")[2].removesuffix(".txt"))
        for entry in entries
    ]


def _inspect(content: bytes) -> tuple:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry in archive.infolist():
                with archive.open(entry) as stream:
                    while stream.read(CHUNK_BYTES):
                        continue
            return None, [
                (entry.filename, table) for entry, table in _list_members(archive)
            ]
    except _UNZIP_ERRORS as error:
        return f"{type(error).__name__}: {error}", None


def _split_into_chunks(stream: IO[bytes], piece_bytes: int) -> Iterator[tuple]:
    header_chunk = line = stream.readline(MAX_LINE_BYTES)
    line = line.removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = stream.readline(MAX_LINE_BYTES)
        header_chunk += line
    header = (
        line.removesuffix(b"\n").removesuffix(b"\r").decode(errors="replace") or None
    )

    digest = hashlib.sha256(header_chunk)
    checksum = zlib.crc32(header_chunk)
    part = 0
    rows_before = 0
    while chunk := stream.read(piece_bytes) + stream.readline(MAX_LINE_BYTES):
        part += 1
        yield part, header, rows_before, chunk, None, None
        digest.update(chunk)
        checksum += (part + 1) * zlib.crc32(chunk)
        lines = chunk.split(b"\n")
        rows_before += len(lines) - lines.count(b"") - lines.count(b"\r")
    yield 0, header, 0, header_chunk, digest.hexdigest(), checksum


def _unpack(
    content: bytes, tables: Collection[str] | None, piece_bytes: int
) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for entry, table in _list_members(archive):
            if tables is None or table in tables:
                with archive.open(entry) as stream:
                    for chunk in _split_into_chunks(stream, piece_bytes):
                        yield entry.filename, table, *chunk


def _unpack_if_readable(content: bytes, tables: Collection[str]) -> Iterator[tuple]:
    problem, _ = _inspect(content)
    if problem is None:
        yield (None,) * len(CHUNK_SCHEMA)
        yield from _unpack(content, tables, CHUNK_BYTES)


def check_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive, adding `members` and `problem` (null if every member extracts with a valid checksum)."""
    inspected = archives.withColumn(
        "_found", inspect_content(_inspect, _INSPECTION_SCHEMA)
    )
    return inspected.select(*archives.columns, "_found.*")


def readable_archives(archives: DataFrame) -> DataFrame:
    """Return the archives that pass validation, with their `members`."""
    return readable(check_archives(archives))


def has_table(table: str) -> Column:
    """Return whether a validated archive has a member for `table`."""
    return F.array_contains("members.table_name", table)


def unpack(
    archives: DataFrame,
    *keep_columns: str,
    tables: Collection[str] | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extract the members of readable archives as `CHUNK_SCHEMA` rows, passing through `keep_columns`."""
    expand_fn = partial(
        _unpack, tables=None if tables is None else set(tables), piece_bytes=piece_bytes
    )
    return explode_content(
        archives.select(*keep_columns, "content"), expand_fn, CHUNK_SCHEMA
    )


def unpack_readable(
    archives: DataFrame, *keep_columns: str, tables: Collection[str]
) -> DataFrame:
    """Validate and `unpack` in one pass. Readable archives add a marker row with a null `member`; others are skipped."""
    return explode_content(
        archives.select(*keep_columns, "content"),
        partial(_unpack_if_readable, tables=set(tables)),
        CHUNK_SCHEMA,
    )
