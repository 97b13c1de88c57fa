"""Locate record byte ranges in large files and fetch them with coalesced range reads."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

# Reading through a gap of this size is cheaper than another request to an object store.
MAX_GAP_BYTES = 256 << 10
# Maximum size of a coalesced read, unless a single record is larger.
MAX_READ_BYTES = 4 << 20

# Scan in small chunks, because any bytes in a chunk past the end of a record are copied.
_SCAN_STEP_BYTES = 16 << 10
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class Extent(NamedTuple):
    """The byte range of a record within a file."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end offset."""
        return self.offset + self.length


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path (with a scheme, not percent-encoded) to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path, safe=":/@"))


def iter_gzip_members(file: str) -> Iterator[tuple[Extent, bytes]]:
    """Stream a file and yield the extent and decompressed content of each gzip member."""
    file_system, path = resolve_filesystem(file)
    with file_system.open_input_stream(
        path, None, buffer_size=MAX_READ_BYTES
    ) as source:
        start = end = 0
        decompressor, content, unused = zlib.decompressobj(_GZIP_FRAMING), [], b""
        while chunk := unused or source.read(_SCAN_STEP_BYTES):
            content.append(decompressor.decompress(chunk))
            unused = decompressor.unused_data
            end += len(chunk) - len(unused)
            if decompressor.eof:
                yield Extent(file, start, end - start), b"".join(content)
                decompressor, content, start = (
                    zlib.decompressobj(_GZIP_FRAMING),
                    [],
                    end,
                )
        if start < end:
            raise ValueError(f"the record at byte {start} is cut off")


def coalesce(
    extents: Iterable[Extent],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[Extent]]:
    """Group extents that can share a single read. The input must be sorted by file and offset."""
    group: list[Extent] = []
    for extent in extents:
        if group and (
            extent.file != group[0].file
            or extent.offset - group[-1].end > max_gap
            or extent.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(extent)
    if group:
        yield group


def read_extents(extents: Iterable[Extent]) -> Iterator[bytes]:
    """Yield the bytes of sorted extents, opening each file once and using coalesced range reads."""
    for file, groups in groupby(coalesce(extents), key=lambda group: group[0].file):
        file_system, path = resolve_filesystem(file)
        with file_system.open_input_file(path) as source:
            for group in groups:
                start = group[0].offset
                content = source.read_at(group[-1].end - start, start)
                yield from (
                    content[extent.offset - start : extent.end - start]
                    for extent in group
                )
