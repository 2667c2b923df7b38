"""Per-block histograms and residuals for training regression trees on binned features.

The root is node 1, and node ``n`` has the children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np

ROOT = 1

# Bin indices with shape (features, rows), per-row residuals, and a holdout flag.
type Block = tuple[np.ndarray, np.ndarray, bool]


class Split(NamedTuple):
    """A split that sends rows right if feature ``input`` exceeds ``last_bin``.

    ``gain`` is the reduction in the sum of squared errors.
    """

    input: int
    last_bin: int
    gain: float


class Tree(NamedTuple):
    """A regression tree, stored as internal node splits and leaf values keyed by node id."""

    splits: Mapping[int, Split]
    leaves: Mapping[int, float]

    def scaled(self, factor: float) -> Tree:
        return self._replace(
            leaves={leaf: factor * value for leaf, value in self.leaves.items()}
        )


class HistogramRequest(NamedTuple):
    """A request for histograms of ``leaves`` in a partially built tree, with an optional bootstrap ``seed``."""

    splits: Mapping[int, Split]
    leaves: Sequence[int]
    seed: int | None


def histograms(
    questions: Sequence[HistogramRequest], width: int, block: Block
) -> np.ndarray:
    """Return per-bin row counts and residual sums for the requested leaves, shaped ``(leaves, 2, features, width)``."""
    return np.concatenate(
        [_compute_histograms(request, width, block) for request in questions]
    )


def _compute_histograms(
    request: HistogramRequest, width: int, block: Block
) -> np.ndarray:
    (splits, leaves, seed), (bins, residuals, _) = request, block
    weights = None if seed is None else bootstrap_weights(seed, residuals)
    leaf_rows = _get_leaf_rows(splits, leaves, bins, weights)
    rows = np.concatenate(leaf_rows)
    leaf_sizes = list(map(len, leaf_rows))

    def take_rows(values: np.ndarray) -> np.ndarray:
        return (
            values if leaf_sizes == [len(residuals)] else values.take(rows, mode="wrap")
        )

    # Pack each row's count and residual into one complex number to accumulate both in a single pass.
    row_stats = np.empty(len(rows), complex)
    row_stats.real = 1 if weights is None else take_rows(weights)
    np.multiply(take_rows(residuals), row_stats.real, out=row_stats.imag)
    totals = np.zeros((len(bins), len(leaves) * width), complex)
    leaf_offsets = np.repeat(
        np.arange(0, totals.shape[1], width, np.min_scalar_type(totals.shape[1])),
        leaf_sizes,
    )
    for feature_totals, feature_bins in zip(totals, bins):
        np.add.at(
            feature_totals,
            (leaf_offsets + take_rows(feature_bins)).astype(np.intp),
            row_stats,
        )
    return (
        totals.view(float)
        .reshape(len(bins), len(leaves), width, 2)
        .transpose(1, 3, 0, 2)
    )


def bootstrap_weights(seed: int, labels: np.ndarray) -> np.ndarray:
    """Return a Poisson(1) bootstrap weight for each row of a block, deterministic across passes and task retries."""
    draws = np.random.default_rng([seed, zlib.crc32(labels)]).integers(
        2**16, size=len(labels), dtype=np.uint16
    )
    weights = np.zeros(len(labels), np.uint8)
    scaled_cdf = 0.0
    for count in range(8):
        scaled_cdf += 2**16 / math.e / math.factorial(count)
        weights += draws >= round(scaled_cdf)
    return weights


def less(trees: Sequence[Tree], block: Block) -> Block:
    """Return the block with the trees' predictions subtracted from its residuals."""
    bins, residuals, is_holdout = block
    for tree in trees:
        predictions = np.empty_like(residuals)
        for rows, value in zip(
            _get_leaf_rows(tree.splits, tree.leaves, bins), tree.leaves.values()
        ):
            predictions[rows] = value
        residuals = residuals - predictions
    return bins, residuals, is_holdout


def squared_error(block: Block) -> np.ndarray:
    """Return the sum of squared residuals and the row count."""
    _, residuals, _ = block
    return np.array([np.square(residuals).sum(), len(residuals)])


def staged_squared_errors(
    trees: Sequence[Tree], features: np.ndarray, labels: np.ndarray
) -> list[float]:
    """Return the sum of squared residuals after each tree. Splits must hold feature thresholds, not bin indices."""
    if not (np.isfinite(features).all() and np.isfinite(labels).all()):
        raise ValueError("Trees need finite features and labels")
    block = (np.ascontiguousarray(features), labels, False)
    errors = []
    for tree in trees:
        block = less([tree], block)
        errors.append(squared_error(block)[0])
    return errors


def _get_leaf_rows(
    splits: Mapping[int, Split],
    leaves: Collection[int],
    bins: np.ndarray,
    weights: np.ndarray | None = None,
) -> list[np.ndarray]:
    path_nodes = {
        leaf >> shift for leaf in leaves for shift in range(leaf.bit_length())
    }
    rows_by_leaf = {}
    stack = [(ROOT, np.ones(bins.shape[1], bool) if weights is None else weights > 0)]
    while stack:
        node, mask = stack.pop()
        if split := splits.get(node):
            right_mask = mask & (bins[split.input] > split.last_bin)
            stack += [
                child
                for child in enumerate((mask ^ right_mask, right_mask), 2 * node)
                if child[0] in path_nodes
            ]
        else:
            rows_by_leaf[node] = np.flatnonzero(mask)
    return [rows_by_leaf[leaf] for leaf in leaves]
