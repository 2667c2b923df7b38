"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, Self

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._path_class(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        path = self._path_class(self.path)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path_class(self / name)).getLength()

    def write_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_path = self._path_class(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1, default=str).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_class(self / name)
        ):
            raise FileExistsError(f"{self / name} was written by another run")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._path_class(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` for use in tasks. Arrow must support its scheme (e.g. hdfs, s3, gs or file)."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    (digest,) = files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return digest or "0"


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent``, and therefore the only ``Folder`` that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path_class(self.path), True)
