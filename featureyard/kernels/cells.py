"""Spatial partitioning and per-block kNN search for distributed nearest-neighbour queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Round squared distances before comparing them so that floating-point error does not affect tie-breaking.
DECIMALS = 8

_DISTANCE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class KDTree:
    """A k-d tree that partitions the whole space with axis-aligned splits. Each leaf node is a cell."""

    axis: np.ndarray
    cut: np.ndarray
    lower_child: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, min_points: int) -> KDTree:
        """Build a tree by median splits on the highest-variance axis, while both children keep ``min_points``."""
        node_points, nodes = [sample], []
        while len(nodes) < len(node_points):
            axis, threshold, children = _split_node(node_points[len(nodes)], min_points)
            node_points[len(nodes)] = None
            nodes.append((axis, threshold, len(node_points)))
            node_points.extend(children)
        return cls(*map(np.array, zip(*nodes)))

    def within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all cells within each point's radius, including its own.

        Returns parallel arrays of point indices and cell ids, sorted by point index.
        """
        rows = np.arange(len(points))
        nodes = np.zeros_like(rows)
        axis_sq_dists = np.zeros_like(points)
        matched_rows, matched_cells = [], []
        while len(rows):
            is_leaf = self.axis[nodes] < 0
            matched_rows.append(rows[is_leaf])
            matched_cells.append(nodes[is_leaf])
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            axis_sq_dists = axis_sq_dists[~is_leaf]

            offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            far_axis_sq_dists = axis_sq_dists.copy()
            far_axis_sq_dists[np.arange(len(rows)), self.axis[nodes]] = offset**2
            crosses_split = far_axis_sq_dists.sum(axis=1) <= squared_radius[rows]
            near_child = self.lower_child[nodes] + (offset > 0)
            far_child = self.lower_child[nodes] + (offset <= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_child, far_child[crosses_split]])
            axis_sq_dists = np.concatenate(
                [axis_sq_dists, far_axis_sq_dists[crosses_split]]
            )
        rows = np.concatenate(matched_rows)
        cells = np.concatenate(matched_cells)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def _split_node(
    points: np.ndarray, min_points: int
) -> tuple[int, float, list[np.ndarray]]:
    if len(points) >= 2 * min_points:
        for axis in np.argsort(-points.std(axis=0)):
            ordered = points[np.argsort(points[:, axis])]
            candidates = np.flatnonzero(np.diff(ordered[:, axis])) + 1
            candidates = candidates[
                (candidates >= min_points) & (candidates <= len(points) - min_points)
            ]
            if len(candidates):
                idx = candidates[np.abs(candidates - len(points) / 2).argmin()]
                return (
                    axis,
                    ordered[idx - 1, axis] / 2 + ordered[idx, axis] / 2,
                    [ordered[:idx], ordered[idx:]],
                )
    return -1, 0.0, []


def nearest_in_block(
    points: np.ndarray, examples: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest examples, breaking ties by index."""
    k = min(k, len(examples))
    indices = np.empty((len(points), k), np.int64)
    sq_dists = np.empty((len(points), k))
    examples_by_axis = np.ascontiguousarray(examples.T)
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(examples))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        batch_sq_dists = sum(
            (batch[:, axis, None] - values) ** 2
            for axis, values in enumerate(examples_by_axis)
        )
        rounded_sq_dists = np.minimum(
            batch_sq_dists.round(DECIMALS), np.finfo(float).max
        )
        rows = np.arange(len(batch))
        for rank in range(k):
            nearest = rounded_sq_dists.argmin(axis=1)
            indices[start + rows, rank], sq_dists[start + rows, rank] = (
                nearest,
                batch_sq_dists[rows, nearest],
            )
            rounded_sq_dists[rows, nearest] = np.inf
    return indices, sq_dists
