"""Histogram-based training of multiple regression trees on a dataset that is binned only once.

MLlib's tree learner counts, samples, bins and caches its input on every fit. Here the rows are packed into blocks
with one byte per feature, which stay on the executors. Each tree level is one Spark job that aggregates the blocks'
histograms, and only the histograms are collected to the driver. Binning and splitting follow MLlib's rules, and MLlib
scores, saves and loads the trees.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, Row

from featureyard.kernels.histograms import (
    ROOT,
    Block,
    HistogramRequest,
    Split,
    Tree,
    histograms,
    less,
    squared_error,
)
from featureyard.models.dense import BLOCK_ROWS, DenseRows, DenseBlock
from featureyard.operators.splits import SEED
from featureyard.session import checkpoint

TREE_SETTINGS = {"maxBins": 64, "minInstancesPerNode": 10, "seed": SEED}
_MAX_DEPTH = 30
# Approximate sample size for computing bin edges, as in MLlib. Trees are trained on all rows.
_EDGE_SAMPLE_ROWS = 10_000
# Gains within this relative tolerance differ only by rounding error and are treated as ties.
_TIE_TOLERANCE = 1e-9
_BLOCK_ROWS = BLOCK_ROWS
# A pass does little work per row, so tasks must be large to amortize their startup overhead.
_MIN_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 4_000_000
# Limits on the task result size and the treeReduce fan-in.
_NODES_PER_PASS, _RESULTS_PER_SUM = 128, 32
# Checkpoint the residuals after this many updates to bound recomputation when an executor is lost.
_UPDATES_PER_CHECKPOINT = 16
_BLOCK_SCHEMA = "bins binary, residuals binary, held_out boolean"


class Bins(NamedTuple):
    """Ascending upper bin edges for each feature, excluding the last bin."""

    edges: Sequence[np.ndarray]

    @classmethod
    def fit(cls, rows: DenseRows) -> Bins:
        """Fit approximately equal-frequency bins on the training rows."""
        # Derive the seed as MLlib does, so that both draw the same sample.
        seed = getattr(
            rows.packed.sparkSession._jvm, "org.apache.spark.util.random.XORShiftRandom"
        )(SEED).nextInt()
        expected_size = min(rows.count, _EDGE_SAMPLE_ROWS)
        return cls(
            [
                _compute_bin_edges(values, expected_size)
                for values in rows.sample(expected_size / rows.count, seed)
            ]
        )

    @property
    def width(self) -> int:
        return max(map(len, self.edges)) + 1

    def blocks(self, rows: DenseRows) -> DataFrame:
        """Checkpoint the bin indices and labels, with one row per block. Held-out rows go into separate blocks."""
        edges, held_out_fold = self.edges, rows.held_out

        def bin_block(block: DenseBlock) -> Iterator[dict[str, bytes | bool]]:
            subsets = {
                False: block.without(held_out_fold),
                True: block.only(block.folds == held_out_fold),
            }
            for held_out, (features, labels, _) in subsets.items():
                if not (np.isfinite(features).all() and np.isfinite(labels).all()):
                    raise ValueError("Trees need finite features and labels")
                if len(labels):
                    yield _serialize_block(
                        (
                            np.array(list(map(_bin_indices, edges, features))),
                            labels,
                            held_out,
                        )
                    )

        return checkpoint(
            rows.packed.sparkSession.createDataFrame(
                rows.blocks().flatMap(bin_block), _BLOCK_SCHEMA
            )
        )


def as_dense(rows: DataFrame | DenseRows, label: str) -> DenseRows:
    """Convert rows with ``features`` and a ``label`` to ``DenseRows``, unless already converted."""
    return (
        rows
        if isinstance(rows, DenseRows)
        else DenseRows.of_vectors(rows, label, _BLOCK_ROWS)
    )


def bin_rows(rows: DenseRows) -> tuple[Bins, DataFrame]:
    """Fit bins on the rows and return them with the binned blocks."""
    bins = Bins.fit(rows)
    return bins, bins.blocks(rows)


def label_sum(blocks: DataFrame) -> float:
    """Sum the training labels, excluding held-out rows."""
    labels = blocks.filter("NOT held_out").select("residuals").rdd
    return labels.map(
        lambda row: float(np.frombuffer(row.residuals, "<f8").sum())
    ).sum()


class Residuals:
    """Residuals of the trees fitted so far, for ``count`` rows in ``blocks``. Unpersisted on context manager exit."""

    def __init__(
        self, bins: Bins, blocks: DataFrame, count: int, trees: Sequence[Tree] = ()
    ) -> None:
        self._spark = blocks.sparkSession
        self._width = bins.width
        parallelism = min(
            math.ceil(count / _MIN_ROWS_PER_TASK),
            self._spark.sparkContext.defaultParallelism,
        )
        num_partitions = parallelism * math.ceil(
            count / parallelism / _MAX_ROWS_PER_TASK
        )
        self._sum_depth = max(math.ceil(math.log(num_partitions, _RESULTS_PER_SUM)), 1)
        self._blocks = blocks.coalesce(num_partitions).rdd.map(_deserialize_block)
        self._pending, self._updates = list(trees), 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def subtract(self, tree: Tree) -> None:
        """Lazily subtract a tree's predictions from the residuals. The update is applied in the next pass."""
        self._pending.append(tree)

    def held_out_error(self) -> float:
        """Return the mean squared error on the held-out rows."""
        squared_error_sum, count = self._total(squared_error, held_out=True)
        return float(squared_error_sum / count)

    def fit_tree(self, max_depth: int) -> Tree:
        """Fit a tree to the training residuals."""
        return self.fit_trees(max_depth, [None])[0]

    def fit_trees(
        self, max_depth: int, seeds: Sequence[int | None], inputs: int | None = None
    ) -> list[Tree]:
        """Fit one tree on each seed's bootstrap sample, considering ``inputs`` random features at each split.

        The trees share passes over the data. Only the smaller child's histogram is computed; its sibling's is derived
        by subtracting it from the parent's.
        """
        if not 0 <= max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"A tree's depth must be from 0 to {_MAX_DEPTH}, not {max_depth}"
            )
        trees = {seed: Tree({}, {}) for seed in seeds}
        pending_nodes = [(seed, ROOT, None) for seed in seeds]

        def grow_node(seed: int | None, node: int, histogram: np.ndarray) -> None:
            splits, leaves = trees[seed]
            feature_mask = (
                inputs is None
                or np.random.default_rng([seed, node]).permutation(histogram.shape[1])
                < inputs
            )
            if not (
                split := (
                    _find_best_split(histogram, feature_mask) if max_depth else None
                )
            ):
                leaves[node] = _mean(histogram[:, 0])
                return
            splits[node] = split
            left, right = np.split(
                histogram[:, split.input], [split.last_bin + 1], axis=1
            )
            if node.bit_length() == max_depth:
                leaves[2 * node], leaves[2 * node + 1] = _mean(left), _mean(right)
            else:
                pending_nodes.append(
                    (seed, 2 * node + int(right[0].sum() < left[0].sum()), histogram)
                )

        while node_batch := pending_nodes[-_NODES_PER_PASS:]:
            del pending_nodes[-_NODES_PER_PASS:]
            by_tree = groupby(node_batch, key=lambda entry: entry[0])
            requests = [
                HistogramRequest(
                    trees[seed].splits, [node for _, node, _ in group], seed
                )
                for seed, group in by_tree
            ]
            node_histograms = self._total(partial(histograms, requests, self._width))
            for (seed, node, parent_histogram), histogram in zip(
                node_batch, node_histograms, strict=True
            ):
                grow_node(seed, node, histogram)
                if node != ROOT:
                    grow_node(seed, node ^ 1, parent_histogram - histogram)
        return list(trees.values())

    def _total(
        self, compute_stats: Callable[[Block], np.ndarray], held_out: bool = False
    ) -> np.ndarray:
        previous_blocks = self._blocks
        if self._pending or not previous_blocks.is_cached:
            self._blocks = self._updated().persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            selected_blocks = self._blocks.filter(lambda block: block[-1] == held_out)
            return selected_blocks.map(compute_stats).treeReduce(
                np.add, self._sum_depth
            )
        finally:
            if previous_blocks is not self._blocks:
                previous_blocks.unpersist()

    def _updated(self) -> RDD:
        blocks = self._blocks.map(partial(less, self._pending))
        self._pending, self._updates = [], self._updates + 1
        if self._updates % _UPDATES_PER_CHECKPOINT:
            return blocks
        return checkpoint(
            self._spark.createDataFrame(blocks.map(_serialize_block), _BLOCK_SCHEMA)
        ).rdd.map(_deserialize_block)


def to_mllib_tree(tree: Tree, bins: Bins) -> JavaObject:
    """Convert a binned tree to an equivalent JVM ``DecisionTreeRegressionModel`` that scores raw ``features``.

    MLlib weights a node's gain by its row count. These gains are already sums, so every node is given a count of one.
    """
    jvm = SparkContext.getOrCreate()._jvm
    leaf_cls, internal_cls, split_cls, variance_cls, model_cls = (
        getattr(jvm, f"org.apache.spark.{name}")
        for name in (
            "ml.tree.LeafNode",
            "ml.tree.InternalNode",
            "ml.tree.ContinuousSplit",
            "mllib.tree.impurity.VarianceCalculator",
            "ml.regression.DecisionTreeRegressionModel",
        )
    )
    single_row_stats = variance_cls(
        DecisionTreeRegressionModel._new_java_array([1.0, 0.0, 0.0], jvm.double), 1
    )

    def build_node(node: int) -> JavaObject:
        if not (split := tree.splits.get(node)):
            return leaf_cls(tree.leaves[node], 0.0, single_row_stats)
        java_split = split_cls(
            split.input, float(bins.edges[split.input][split.last_bin])
        )
        return internal_cls(
            0.0,
            0.0,
            split.gain,
            build_node(2 * node),
            build_node(2 * node + 1),
            java_split,
            single_row_stats,
        )

    return model_cls(uuid.uuid4().hex, build_node(ROOT), len(bins.edges))


def _compute_bin_edges(sample: np.ndarray, expected_size: int) -> np.ndarray:
    """Compute bin edges as midpoints between values. As in MLlib, the sample is zero-padded to ``expected_size``."""
    nonzero = sample[sample != 0]
    max_bins = TREE_SETTINGS["maxBins"]
    values, counts = np.unique(
        np.pad(nonzero, (0, max(expected_size - len(nonzero), 0))), return_counts=True
    )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints.tolist(), cumulative_counts, cumulative_counts[1:]
    ):
        if current_count + next_count > 2 * (len(edges) + 1) * expected_size / max_bins:
            edges.append(midpoint)
    return np.array(edges)


def _find_best_split(
    histogram: np.ndarray, feature_mask: np.ndarray | bool
) -> Split | None:
    """Return the split that most reduces squared error, if any. Ties go to the first feature, then the lowest edge."""
    left = histogram.cumsum(axis=2)
    (left_counts, left_sums), (right_counts, right_sums) = left, left[:, :, -1:] - left
    is_valid = (
        np.minimum(left_counts, right_counts) >= TREE_SETTINGS["minInstancesPerNode"]
    ) & np.reshape(feature_mask, (-1, 1))
    numerator = (left_sums * right_counts - right_sums * left_counts) ** 2
    denominator = left_counts * right_counts * (left_counts + right_counts)
    gains = np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=is_valid
    )
    if not (best_gain := float(gains.max())):
        return None
    return Split(
        *np.argwhere(gains >= best_gain * (1 - _TIE_TOLERANCE))[0].tolist(), best_gain
    )


def _mean(histogram: np.ndarray) -> float:
    count, total = histogram.sum(axis=1)
    return float(total / count)


def _bin_indices(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index. With so few edges, a vectorized comparison per edge is faster than binary search."""
    bins = np.zeros(len(values), np.uint8)
    for edge in edges:
        bins += (values > edge).view(np.uint8)
    return bins


def _serialize_block(block: Block) -> dict[str, bytes | bool]:
    bins, residuals, held_out = block
    return {
        "bins": bins.tobytes(),
        "residuals": residuals.astype("<f8").tobytes(),
        "held_out": held_out,
    }


def _deserialize_block(row: Row) -> Block:
    residuals = np.frombuffer(row.residuals, "<f8")
    return (
        np.frombuffer(row.bins, np.uint8).reshape(-1, len(residuals)),
        residuals,
        row.held_out,
    )
