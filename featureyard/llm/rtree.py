"""An R-tree over labelled vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997).

Spark range-partitions the rows into slabs by label and first coordinate, then each slab into segments by the second
coordinate. Each task continues tiling its segment down to the leaves and builds the bounding boxes above them.

For a given query, a bounding box limits each term of the inner product to an interval, and their sum bounds every
score in the box. The search pops boxes from a priority queue, highest upper bound first. It prunes boxes outside all
score windows or strictly below the current k-th score, since an equal score may still win the tie-break on id. Pruning
is effective on data of low intrinsic dimensionality, but adds little to the label filter if it spans all dimensions.

A block of queries shares one queue, where each box tracks the windows it can still contribute to. Each leaf is
therefore visited at most once, and a single matrix product scores it for all queries that need it.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import sizes_to_offsets, sizes_to_parent_indices
from featureyard.llm.shards import SEGMENTS_PER_SHARD, ShardedIndex
from featureyard.llm.tables import count_partitions
from featureyard.llm.vectors import SCORE_LIMIT, checked_score, component_matrix
from featureyard.operators.ordering import top_per_group

_HIT_FIELDS = ("query_id", "window_id", "vec_id", "score")
# Doubles add integers exactly up to this magnitude. Fall back to Python integers when a score could approach it.
_MAX_EXACT_DOUBLE_INT = 2**53


def build_index(
    vectors: DataFrame,
    path: str,
    segment_rows: int = 16_384,
    leaf_rows: int = 256,
    fan_out: int = 16,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> ShardedIndex:
    """Build an R-tree index of quantised vectors with an integer ``label`` in the new directory ``path``.

    The id is the last sort key, so a frequent label or many identical vectors do not cause partition skew.
    """
    n_segments = count_partitions(vectors.count(), segment_rows)

    def partition_by_axis(rows: DataFrame, n_tiles: int, axis: int) -> DataFrame:
        partitioned = rows.repartitionByRange(
            n_tiles, "tile", "label", F.get("components", axis), "vec_id"
        )
        return partitioned.withColumn("tile", F.spark_partition_id())

    def pack_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            rows = pa.Table.from_batches(batch_list).sort_by("vec_id")
            ids = rows["vec_id"].to_numpy()
            labels = rows["label"].to_numpy()
            tree = RTree.pack(ids, labels, component_matrix(rows), leaf_rows, fan_out)
            yield pa.record_batch(
                {"segment": batch_list[0]["tile"][:1], "tree": [tree.to_bytes()]}
            )

    rows = vectors.select(
        "vec_id", F.col("label").cast("bigint"), "components", F.lit(0).alias("tile")
    )
    tiled = partition_by_axis(
        partition_by_axis(rows, math.isqrt(n_segments - 1) + 1, 0), n_segments, 1
    )
    return ShardedIndex.write(
        tiled.mapInArrow(pack_segment, "segment int, tree binary"),
        path,
        segments_per_shard,
    )


def search(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    same_label: bool,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the top ``k`` matches in each score window of each query, excluding the query itself.

    Matches have the query's label if ``same_label`` is true, and a different label otherwise.

    Queries are quantised vectors with a ``label`` and ``windows``: structs of ``window_id`` and the inclusive bounds
    ``low`` and ``high``, where null means unbounded. Returns ``query_id``, ``window_id``, ``rank``, ``vec_id`` and
    ``score``. Ties go to the smaller id.
    """

    def search_block(block: pa.Table, segments: Iterator[pa.Table]) -> pa.Table:
        probes = [
            Probe(
                query["vec_id"],
                query["label"],
                point,
                [Window(k, **window) for window in query["windows"]],
            )
            for query, point in zip(
                block.drop_columns("components").to_pylist(), component_matrix(block)
            )
        ]
        for segment in segments:
            RTree.from_bytes(segment["tree"][0].as_py()).search(probes, same_label)
        hits = [
            (
                probe.vec_id,
                window.window_id,
                vec_id,
                max(-SCORE_LIMIT, min(-int(neg_score), SCORE_LIMIT)),
            )
            for probe in probes
            for window in probe.windows
            for neg_score, vec_id in window.best
        ]
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, len(_HIT_FIELDS)).T), _HIT_FIELDS
        )

    query_rows = queries.select(
        "vec_id", F.col("label").cast("bigint"), "components", "windows"
    )
    hits = index.scan(
        query_rows,
        search_block,
        ", ".join(f"{name} bigint" for name in _HIT_FIELDS),
        block_rows,
    )
    return top_per_group(
        hits, ["query_id", "window_id"], [F.desc("score"), "vec_id"], k
    ).select(
        "query_id",
        "window_id",
        F.col("place").alias("rank"),
        "vec_id",
        checked_score(F.col("score")).alias("score"),
    )


class Window:
    """A top-k accumulator for a score range. ``best`` holds ``(-score, id)``; ``low`` rises to the k-th score."""

    def __init__(
        self, k: int, window_id: int, low: int | None, high: int | None
    ) -> None:
        self.k = k
        self.window_id = window_id
        self.best = []
        self.low = -math.inf if low is None else low
        self.high = math.inf if high is None else high

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top k. Their scores must already be within the range."""
        self.best = sorted([*self.best, *zip((-scores).tolist(), ids.tolist())])[
            : self.k
        ]
        if len(self.best) == self.k:
            self.low = -self.best[-1][0]


class Probe(NamedTuple):
    vec_id: int
    label: int
    point: np.ndarray
    windows: list[Window]


class RTree(NamedTuple):
    """A segment's rows in leaf order, with its ``boxes`` stored level by level from the leaves to the root.

    Each box covers the rows or child boxes in the half-open range ``[first, last)``.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    boxes: np.ndarray

    @classmethod
    def pack(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
        leaf_rows: int,
        fan_out: int,
    ) -> RTree:
        order, offsets = _sort_and_tile(labels, points, leaf_rows)
        ids = ids[order]
        labels = labels[order]
        points = points[order]
        levels = [_compute_bounding_boxes(points, points, labels, labels, offsets, 0)]
        levels[0]["is_leaf"] = True
        while len(levels[-1]) > 1:
            level = levels.pop()
            order, offsets = _sort_and_tile(
                level["low_label"], level["low"] + level["high"], fan_out
            )
            bounds = (
                level[name][order]
                for name in ("low", "high", "low_label", "high_label")
            )
            levels += [
                level[order],
                _compute_bounding_boxes(*bounds, offsets, sum(map(len, levels))),
            ]
        return cls(ids, labels, points, np.concatenate(levels))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> RTree:
        return cls(**np.load(io.BytesIO(data)))

    def search(self, probes: Sequence[Probe], same_label: bool) -> int:
        """Update the probes' windows with all candidate rows. Return the number of (probe, leaf) pairs scored."""
        root = self.boxes[-1]
        n_dims = self.points.shape[1]
        points = np.pad(
            np.stack([probe.point for probe in probes]), [(0, 0), (0, n_dims)]
        )[:, :n_dims]
        fits_double = (
            np.abs(points) @ np.maximum(-root["low"], root["high"])
            < _MAX_EXACT_DOUBLE_INT / 2
        )
        return sum(
            _BestFirstSearch(
                self,
                list(compress(probes, mask)),
                points[mask],
                same_label,
                use_doubles,
            ).run()
            for mask, use_doubles in ((fits_double, True), (~fits_double, False))
            if mask.any()
        )


class _BestFirstSearch:
    """A best-first tree traversal for a batch of probes. ``active`` always holds indices into ``self.windows``."""

    def __init__(
        self,
        tree: RTree,
        probes: Sequence[Probe],
        points: np.ndarray,
        same_label: bool,
        use_doubles: bool,
    ) -> None:
        self.tree = tree
        self.same_label = same_label
        self.queue = []
        self.exact = np.asarray if use_doubles else np.frompyfunc(int, 1, 1)
        self.points = self.exact(points)
        self.windows = [window for probe in probes for window in probe.windows]
        self.owners = sizes_to_parent_indices(
            np.array([len(probe.windows) for probe in probes])
        )
        self.ids, self.labels = np.array(
            [(probe.vec_id, probe.label) for probe in probes], np.int64
        )[self.owners].T
        bounds = (
            np.array([(window.low, window.high) for window in self.windows], object)
            .reshape(-1, 2)
            .T
        )
        self.low, self.high = (
            bounds.clip(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT).astype(float)
            if use_doubles
            else bounds
        )

    def run(self) -> int:
        nodes = self.tree.boxes[["is_leaf", "first", "last"]].tolist()
        n_scored = 0
        self._enqueue(slice(len(nodes) - 1, None), np.arange(len(self.windows)))
        while self.queue:
            _, box, active, upper = heapq.heappop(self.queue)
            (is_leaf, start, end), active = (
                nodes[box],
                active[upper >= self.low[active]],
            )
            if len(active) and is_leaf:
                n_scored += self._score(slice(start, end), active)
            elif len(active):
                self._enqueue(slice(start, end), active)
        return n_scored

    def _enqueue(self, page: slice, active: np.ndarray) -> None:
        """Enqueue each box with the windows that its score interval overlaps and its upper bound for each."""
        boxes, (probes, inverse) = self.tree.boxes[page], np.unique(
            self.owners[active], return_inverse=True
        )
        positive = np.maximum(self.points[probes], 0).T
        negative = np.minimum(self.points[probes], 0).T
        low = self.exact(boxes["low"])
        high = self.exact(boxes["high"])
        lower = (low @ positive + high @ negative)[:, inverse]
        upper = (high @ positive + low @ negative)[:, inverse]

        labels = self.labels[active]
        mins = boxes["low_label"][:, None]
        maxs = boxes["high_label"][:, None]
        label_mask = (
            (mins <= labels) & (labels <= maxs)
            if self.same_label
            else (mins != labels) | (maxs != labels)
        )
        overlaps = label_mask & (
            np.maximum(lower, self.low[active]) <= np.minimum(upper, self.high[active])
        )
        for box in np.flatnonzero(overlaps.any(axis=1)).tolist():
            bounds = upper[box, overlaps[box]]
            heapq.heappush(
                self.queue,
                (-bounds.max(), page.start + box, active[overlaps[box]], bounds),
            )

    def _score(self, leaf: slice, active: np.ndarray) -> int:
        """Score a leaf's rows, update the active windows and return the number of distinct probes scored."""
        probes, inverse = np.unique(self.owners[active], return_inverse=True)
        scores = (self.points[probes] @ self.exact(self.tree.points[leaf]).T)[inverse]
        is_candidate = (scores >= self.low[active, None]) & (
            scores <= self.high[active, None]
        )
        has_candidates = is_candidate.any(axis=1)
        ids = self.tree.ids[leaf]
        active = active[has_candidates]
        scores = scores[has_candidates]
        is_candidate = is_candidate[has_candidates]
        is_candidate &= (
            self.tree.labels[leaf] == self.labels[active, None]
        ) == self.same_label
        is_candidate &= ids != self.ids[active, None]
        for i, window_scores, mask in zip(active.tolist(), scores, is_candidate):
            self.windows[i].offer(window_scores[mask], ids[mask])
            self.low[i] = max(self.low.item(i), self.windows[i].low)
        return len(probes)


def _sort_and_tile(
    labels: np.ndarray, points: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that packs neighbouring entries into full pages, and the page offsets.

    The label is the first axis, followed by the coordinates in descending order of range.
    """
    axes = [labels, *points.T[np.argsort(-np.ptp(points, axis=0), kind="stable")]]

    def tile(entries: np.ndarray, axis: int) -> np.ndarray:
        n_pages = count_partitions(len(entries), capacity)
        if n_pages == 1:
            return entries
        if axis:
            n_slabs = max(math.ceil(n_pages ** (1 / (len(axes) - axis))), 2)
        else:
            n_slabs = min(len(np.unique(labels)), math.isqrt(n_pages))
        ordered = entries[np.argsort(axes[axis][entries], kind="stable")]
        size = count_partitions(n_pages, n_slabs) * capacity
        return np.concatenate(
            [
                tile(ordered[start : start + size], axis + 1)
                for start in range(0, len(entries), size)
            ]
        )

    sizes = np.bincount(np.arange(len(labels)) // capacity)
    return tile(np.arange(len(labels)), 0), sizes_to_offsets(sizes)


def _compute_bounding_boxes(
    low: np.ndarray,
    high: np.ndarray,
    low_label: np.ndarray,
    high_label: np.ndarray,
    offsets: np.ndarray,
    base: int,
) -> np.ndarray:
    """Compute the minimum bounding box of each page of entries. Entry indices start at ``base``."""
    corner_dtype = float, low.shape[1:]
    int_fields = [
        (name, np.int64)
        for name in ("low_label", "high_label", "first", "last", "is_leaf")
    ]
    boxes = np.zeros(
        len(offsets) - 1, [("low", *corner_dtype), ("high", *corner_dtype), *int_fields]
    )
    starts = offsets[:-1]
    boxes["low"], boxes["low_label"] = np.minimum.reduceat(
        low, starts
    ), np.minimum.reduceat(low_label, starts)
    boxes["high"], boxes["high_label"] = np.maximum.reduceat(
        high, starts
    ), np.maximum.reduceat(high_label, starts)
    boxes["first"], boxes["last"] = base + starts, base + offsets[1:]
    return boxes
