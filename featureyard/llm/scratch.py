"""Intermediate results stored in the shared directory, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from featureyard.session import checkpoint, get_shared_dir
from featureyard.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Temporary tables, deleted when the ``with`` block exits. Use ``materialize`` for results that must outlive it."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_dir(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self) -> str:
        """Return a new unique path in the scratch directory."""
        return self._folder / uuid.uuid4().hex

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once."""
        path = self.path()
        with _shuffle_cleanup(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, which Spark keeps for as long as the result is in use."""
    with _shuffle_cleanup(df.sparkSession):
        return checkpoint(df)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Shuffle files are not needed once a result is stored, but Spark would otherwise keep them until garbage collection.
    Only the call that enabled cleanup restores the setting, so overlapping calls leave the session config unchanged.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
