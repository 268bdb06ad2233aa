"""Read and write multi-member gzip files that support random access by byte range."""

import uuid
import zlib
from collections.abc import Iterable
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3


def generate_unique_filename(directory: str, extension: str) -> str:
    """Return a file name that is unique across all task attempts.

    A file is only visible to readers once a table committed by Spark references it, so orphaned
    files from failed or duplicate task attempts are never read.
    """
    return f"{directory}/{uuid.uuid4().hex}.{extension}"


def write_members(
    root: str, name: str, members: Iterable[bytes]
) -> list[tuple[int, int]]:
    """Write a new file under ``root``; return the offset and length of each compressed member."""
    fs, path = _resolve_path(root, name)
    fs.create_dir(path.rpartition("/")[0])
    byte_ranges, offset = [], 0
    with fs.open_output_stream(path, compression=None, buffer_size=2**20) as stream:
        for member in members:
            compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WBITS)
            length = stream.write(compressor.compress(member) + compressor.flush())
            byte_ranges.append((offset, length))
            offset += length
    return byte_ranges


def open_file(root: str, name: str) -> AbstractContextManager[pa.NativeFile]:
    """Open a file under ``root`` for range reads."""
    fs, path = _resolve_path(root, name)
    return fs.open_input_file(path)


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read and decompress one gzip member, verifying its checksum."""
    return zlib.decompress(file.read_at(length, offset), GZIP_WBITS)


def _resolve_path(root: str, name: str) -> tuple[FileSystem, str]:
    uri = f"file:{root}" if root.startswith("/") else root.replace("s3a://", "s3://", 1)
    fs, path = FileSystem.from_uri(quote(uri, ":/@"))
    return fs, f"{path.rstrip('/')}/{name}"
