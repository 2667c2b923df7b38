"""Training rows packed into dense NumPy blocks for multi-pass training algorithms.

Converting a row to an MLlib vector costs far more than the training arithmetic, and MLlib repeats the conversion on
every pass. Instead, rows are packed once, and each pass is a Spark job that runs matrix operations on each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Lock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from featureyard.operators.batches import to_matrix, to_list_array
from featureyard.session import checkpoint

BLOCK_ROWS = 50_000
_NO_FOLD = -1
_BLOCK_SCHEMA = (
    "inputs binary, labels binary, folds binary, size int, fold_sizes map<int, int>"
)


class DenseBlock(NamedTuple):
    """A feature matrix of shape (n_features, n_rows), with the label and fold of each row."""

    inputs: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    def only(self, mask: np.ndarray) -> DenseBlock:
        return (
            self
            if mask.all()
            else DenseBlock(*(values.compress(mask, axis=-1) for values in self))
        )

    def without(self, fold: int | None) -> DenseBlock:
        return (
            self
            if fold is None
            else self.only((self.folds != fold) & (self.folds != _NO_FOLD))
        )


@dataclass(frozen=True)
class DenseRows:
    """Checkpointed blocks, with transformation ``steps`` applied on read and an optional held-out fold."""

    packed: DataFrame
    fold_sizes: dict[int, int]
    steps: tuple[Callable[[DenseBlock], DenseBlock], ...] = ()
    held_out: int | None = None
    _shared: dict[Callable, Any] = field(default_factory=dict, init=False)
    _lock: Lock = field(default_factory=Lock, init=False)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        feature_cols: Sequence[str | Column],
        label_col: str,
        block_size: int = BLOCK_ROWS,
    ) -> DenseRows:
        """Pack each partition into blocks of about ``block_size`` rows, preserving row order.

        Feature columns must be numeric or arrays of numbers.
        """
        fold = (
            F.coalesce("fold", F.lit(_NO_FOLD))
            if "fold" in rows.columns
            else F.lit(_NO_FOLD)
        )
        selected_df = rows.select(
            *feature_cols, F.col(label_col).cast("double"), fold.cast("int")
        )
        packed_df = selected_df.mapInArrow(
            lambda batches: map(_serialize_block, rebatch(batches, block_size)),
            _BLOCK_SCHEMA,
        )
        packed_df = checkpoint(
            packed_df.withColumn("block", F.monotonically_increasing_id())
        )
        return cls(
            packed_df,
            dict(
                packed_df.select(F.explode("fold_sizes"))
                .groupBy("key")
                .sum("value")
                .collect()
            ),
        )

    @classmethod
    def of_vectors(
        cls, rows: DataFrame, label_col: str, block_size: int = BLOCK_ROWS
    ) -> DenseRows:
        """Pack a DataFrame that has an MLlib vector column named ``features``."""
        return cls.of(rows, [vector_to_array("features")], label_col, block_size)

    @property
    def count(self) -> int:
        """The number of training rows, excluding held-out rows."""
        return sum(
            size for fold, size in self.fold_sizes.items() if fold not in self._unseen
        )

    @property
    def _unseen(self) -> list[int]:
        return [] if self.held_out is None else [self.held_out, _NO_FOLD]

    def derived(self, step: Callable[[DenseBlock], DenseBlock]) -> DenseRows:
        """Return a copy that lazily applies ``step`` to the features and labels of each block."""
        return replace(self, steps=(*self.steps, step))

    def holding_out_last_fold(self) -> DenseRows:
        """Return a copy with the last fold held out, or ``self`` if there are fewer than two folds."""
        folds = self.fold_sizes.keys() - {_NO_FOLD}
        return replace(self, held_out=max(folds)) if len(folds) > 1 else self

    def once[T](self, compute: Callable[[DenseRows], T]) -> T:
        """Return ``compute(self)``, memoized so that all callers share one result."""
        with self._lock:
            if compute not in self._shared:
                self._shared[compute] = compute(self)
            return self._shared[compute]

    def blocks(self) -> RDD[DenseBlock]:
        """Return all blocks, including held-out rows."""
        return self.packed.rdd.map(partial(_deserialize_block, self.steps))

    def seen(self) -> RDD[DenseBlock]:
        """Return the training blocks, dropping held-out rows and empty blocks."""
        return (
            self.blocks()
            .map(partial(DenseBlock.without, fold=self.held_out))
            .filter(lambda block: block.labels.size)
        )

    def sample(self, fraction: float, seed: int) -> np.ndarray:
        """Return the features of the training rows that Spark's ``sample`` would select from the unpacked data."""
        spark = self.packed.sparkSession
        steps = self.steps
        held_out = self.held_out
        train_size = F.col("size") - sum(
            F.coalesce(F.col("fold_sizes")[fold], F.lit(0)) for fold in self._unseen
        )
        offsets_jdf = (
            self.packed.filter(train_size > 0)
            .select("block", F.explode(F.sequence(F.lit(0), train_size - 1)))
            ._jdf
        )
        sampled_jdf = spark._jsparkSession.createDataFrame(
            offsets_jdf.javaRDD().sample(False, fraction, seed), offsets_jdf.schema()
        )
        offsets_by_block: dict[int, list[int]] = {}
        for block_id, offset in DataFrame(sampled_jdf, spark).collect():
            offsets_by_block.setdefault(block_id, []).append(offset)

        def select_sampled_features(row: Row) -> np.ndarray:
            return (
                _deserialize_block(steps, row)
                .without(held_out)
                .inputs[:, offsets_by_block.get(row.block, [])]
            )

        return np.hstack(self.packed.rdd.map(select_sampled_features).collect())

    def vectors(self, label_col: str) -> DataFrame:
        """Unpack all rows into a DataFrame for MLlib, with ``features``, label and ``fold`` columns."""
        steps = self.steps

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                inputs, labels, folds = _deserialize_block(steps, row)
                features = to_list_array(len(inputs), pa.array(inputs.T.ravel()))
                yield pa.record_batch(
                    {"features": features, label_col: labels, "fold": folds}
                )

        df = self.packed.mapInArrow(
            unpack, f"features array<double>, `{label_col}` double, fold int"
        )
        return df.withColumns(
            {
                "features": array_to_vector(df.features),
                "fold": F.nullif("fold", F.lit(_NO_FOLD)),
            }
        )


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``target_rows`` rows, preserving row order."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def input_matrix(columns: Sequence[pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric or numeric array columns into a matrix of shape (n_features, n_rows)."""
    arrays = [
        to_matrix(col, len(col[0])).T if pa.types.is_list(col.type) else col.to_numpy()
        for col in columns
    ]
    return np.vstack(arrays, dtype="<f8")


def _serialize_block(rows: pa.Table) -> pa.RecordBatch:
    *feature_cols, labels, folds = rows.columns
    fold_sizes = [
        (entry["values"], entry["counts"]) for entry in folds.value_counts().to_pylist()
    ]
    return pa.record_batch(
        {
            "inputs": [input_matrix(feature_cols).tobytes()],
            "labels": [labels.to_numpy().astype("<f8").tobytes()],
            "folds": [folds.to_numpy().astype("<i4").tobytes()],
            "size": pa.array([len(rows)], pa.int32()),
            "fold_sizes": pa.array([fold_sizes], pa.map_(pa.int32(), pa.int32())),
        }
    )


def _deserialize_block(
    steps: Sequence[Callable[[DenseBlock], DenseBlock]], row: Row | dict
) -> DenseBlock:
    labels = np.frombuffer(row["labels"], "<f8")
    folds = np.frombuffer(row["folds"], "<i4")
    block = DenseBlock(
        np.frombuffer(row["inputs"], "<f8").reshape(-1, len(labels)), labels, folds
    )
    for step in steps:
        block = step(block)
    return block
