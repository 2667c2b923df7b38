"""Executor-side readers and writers for files of independently compressed gzip members.

Locations are URIs on any file system that Arrow supports, such as ``file``, ``hdfs``, ``s3`` or ``gs``.
"""

from __future__ import annotations

import gzip
import uuid
from typing import Self

import pyarrow as pa

from featureyard.sources.files import resolve_arrow_filesystem

_COMPRESSION_LEVEL = 4


class MemberWriter:
    """Writes a new file per task attempt. The file is only committed once a stored table references it."""

    def __init__(self, directory: str, suffix: str) -> None:
        fs, path = resolve_arrow_filesystem(directory)
        fs.create_dir(path)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = fs.open_output_stream(f"{path}/{self.name}", compression=None)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its byte offset and compressed length."""
        offset = self.size
        self.size += self._stream.write(
            gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        )
        return offset, self.size - offset


def move_file(filename: str, source_dir: str, target_dir: str) -> None:
    """Move a file between directories on the same file system. Idempotent across task retries."""
    (fs, source_path), (_, target_path) = resolve_arrow_filesystem(
        source_dir
    ), resolve_arrow_filesystem(target_dir)
    fs.create_dir(target_path)
    try:
        fs.move(f"{source_path}/{filename}", f"{target_path}/{filename}")
    except OSError:
        if not fs.get_file_info(f"{target_path}/{filename}").is_file:
            raise


class MemberReader:
    """Reads individual members by byte range from files in one directory, keeping the last-used file open."""

    def __init__(self, directory: str) -> None:
        self._system, self._path = resolve_arrow_filesystem(directory)
        self._name = None
        self._file = pa.BufferReader(b"")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, filename: str, offset: int, length: int) -> bytes:
        if filename != self._name:
            self._file.close()
            self._name, self._file = filename, self._system.open_input_file(
                f"{self._path}/{filename}"
            )
        return gzip.decompress(self._file.read_at(length, offset))
