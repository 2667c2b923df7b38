"""Exact k-nearest-neighbour search between two tables of any size, without a cross join.

A k-d tree partitions the feature space into cells with roughly equal numbers of examples. Each query point first
searches its own cell, which gives an upper bound on the distance to its k-th neighbour. It then searches only the
other cells within that radius, and the results are merged.

Three measures keep tasks small on skewed data. Query points are deduplicated before the search. Among examples
with identical features, only the k lowest ids are indexed, since ties go to the lower id and the rest can never
be returned. Cells with many query points or examples are split into blocks of bounded size.

An index can be saved partitioned by cell, so a search reads only the partitions that its query points need.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import uniform
from featureyard.kernels.cells import DECIMALS, KDTree, nearest_in_block
from featureyard.operators.batches import to_matrix, convert_columns, to_list_array
from featureyard.operators.joins import lookup
from featureyard.operators.ordering import top_per_group
from featureyard.session import checkpoint, create_local_df
from featureyard.sources.files import Folder

# Maximum number of examples sampled to choose the k-d tree splits, which also bounds the number of cells.
# The sample only affects how the work is partitioned, never the results of an exact search.
MAX_SAMPLE = 1_000_000
_SAMPLE_PER_CELL = 16


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of labelled examples for Euclidean nearest-neighbour search over finite ``features``.

    ``examples`` is a DataFrame with a ``cell`` column, or a folder holding that data partitioned by cell.
    ``pieces`` maps each non-empty cell to its number of blocks of ``block_rows`` examples.
    """

    features: Sequence[str]
    k: int
    block_rows: int
    label_type: str
    cells: KDTree
    pieces: Mapping[int, int]
    examples: DataFrame | Folder

    @classmethod
    def build(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        id_col: str,
        label_col: str,
        k: int,
        cell_rows: int = 512,
        block_rows: int = 32_768,
    ) -> NeighbourIndex:
        """Build an index, targeting at least ``cell_rows`` examples per cell.

        ``block_rows`` is the target maximum number of query points, and of examples, in one search block.
        """
        rows = examples.select(
            _point(features), F.col(id_col).cast("bigint"), label_col
        ).toDF("point", "id", "label")
        rows = checkpoint(top_per_group(rows, ["point"], ["id"], k).drop("place"))

        sample_fraction = min(
            _SAMPLE_PER_CELL / cell_rows, 0.9 * MAX_SAMPLE / max(rows.count(), 1)
        )
        sample = (
            rows.filter(uniform(0, "id") < sample_fraction)
            .select("point")
            .limit(MAX_SAMPLE)
            .toArrow()
        )
        tree = KDTree.of(to_matrix(sample["point"], len(features)), _SAMPLE_PER_CELL)
        indexed = checkpoint(_with_containing_cell(rows, tree, len(features)))
        label_type = rows.schema["label"].dataType.simpleString()
        return cls(
            list(features),
            k,
            block_rows,
            label_type,
            tree,
            _blocks_per_cell(indexed, block_rows),
            indexed,
        )

    def save(self, folder: Folder) -> None:
        by_cell = self.examples_in(list(self.pieces)).hint("rebalance", "cell")
        by_cell.write.partitionBy("cell").parquet(folder / "examples")
        settings = {
            name: getattr(self, name)
            for name in ("features", "k", "block_rows", "label_type")
        }
        splits = [values.tolist() for values in vars(self.cells).values()]
        folder.write_json(
            "index.json",
            {"settings": settings, "cuts": splits, "pieces": list(self.pieces.items())},
        )

    @classmethod
    def load(cls, folder: Folder) -> NeighbourIndex:
        """Load the index from its small metadata file, without listing or reading the example files."""
        metadata = folder.read_json("index.json")
        tree = KDTree(*map(np.array, metadata["cuts"]))
        examples = Folder(folder.spark, folder / "examples")
        return cls(
            **metadata["settings"],
            cells=tree,
            pieces=dict(metadata["pieces"]),
            examples=examples,
        )

    def examples_in(self, cell_ids: Sequence[int]) -> DataFrame:
        """Return the examples in the given cells, each of which must be non-empty."""
        if isinstance(self.examples, DataFrame):
            return self.examples.filter(
                f"cell IN ({', '.join(map(str, cell_ids)) or 'NULL'})"
            )
        schema = f"point array<double>, id bigint, label {self.label_type}, cell int"
        if not cell_ids:
            return create_local_df(self.examples.spark, [], schema)
        reader = self.examples.spark.read.schema(schema).option(
            "basePath", self.examples.path
        )
        return reader.parquet(*[self.examples / f"cell={cell}" for cell in cell_ids])

    def search(self, df: DataFrame, epsilon: float = 0.0) -> DataFrame:
        """Add ``neighbours``, an array of structs with ``id``, ``label`` and ``distance``, nearest first.

        The array is null if the row has a missing feature or the index is empty.
        A positive ``epsilon`` makes the search approximate, skipping cells that could only improve a distance by less
        than that fraction. Each neighbour is then at most ``1 + epsilon`` times as far as the true one of that rank.
        """
        queries = df.withColumn("point", _point(self.features))
        points = queries.dropna(subset=list(self.features)).select("point").distinct()
        points = checkpoint(
            _with_containing_cell(points, self.cells, len(self.features))
        )
        first_pass = (
            self._search_cells(points).groupBy("point", "cell").agg(self._merged())
        )

        upper_bound = F.coalesce(
            F.get("neighbours", self.k - 1)["rank"], F.lit(math.inf)
        )
        squared_radius = (upper_bound * (1 + 1e-12) + 10.0**-DECIMALS) / (
            1 + epsilon
        ) ** 2
        first_pass = checkpoint(
            _with_cells_in_radius(
                first_pass, self.cells, len(self.features), squared_radius
            )
        )
        probes = first_pass.select(
            "point", F.explode(F.array_remove("cells", F.col("cell"))).alias("cell")
        )

        candidates = first_pass.drop("cells").unionByName(self._search_cells(probes))
        nearest = candidates.groupBy("point").agg(self._merged())
        return lookup(queries, nearest, ["point"], keys_like=queries).drop("point")

    def _merged(self) -> Column:
        return F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self.k
        ).alias("neighbours")

    def _search_cells(self, probes: DataFrame) -> DataFrame:
        """For each (``point``, ``cell``) row, find the nearest examples in every block of that cell.

        Within a cell, query points are hashed into ``lane`` buckets and examples into ``piece`` buckets.
        A block pairs one query bucket with one example bucket.
        """
        query_buckets = _blocks_per_cell(probes, self.block_rows)
        counts = [
            (cell, query_buckets[cell], count)
            for cell, count in self.pieces.items()
            if cell in query_buckets
        ]
        counts_df = F.broadcast(
            create_local_df(
                probes.sparkSession, counts, "cell int, lanes int, pieces int"
            )
        )

        def hash_bucket(count_col: str, key: str) -> Column:
            return F.pmod(F.xxhash64(key), F.col(count_col)).cast("int")

        def explode_buckets(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        points = probes.join(counts_df, "cell").select(
            "cell",
            hash_bucket("lanes", "point").alias("lane"),
            explode_buckets("pieces").alias("piece"),
            "point",
        )
        examples = (
            self.examples_in([cell for cell, *_ in counts])
            .join(counts_df, "cell")
            .select(
                "cell",
                explode_buckets("lanes").alias("lane"),
                hash_bucket("pieces", "id").alias("piece"),
                "point",
                "id",
                "label",
            )
        )
        neighbour_type = f"struct<rank: double, id: bigint, label: {self.label_type}, distance: double>"
        k = self.k
        num_dims = len(self.features)
        block_keys = ("cell", "lane", "piece")
        return (
            points.groupBy(*block_keys)
            .cogroup(examples.groupBy(*block_keys))
            .applyInArrow(
                lambda points, examples: _search_block(points, examples, k, num_dims),
                f"point array<double>, cell int, neighbours array<{neighbour_type}>",
            )
        )


def _point(features: Sequence[str]) -> Column:
    # Adding zero normalises -0.0 to 0.0.
    return F.array(*[F.col(name).cast("double") + 0.0 for name in features]).alias(
        "point"
    )


def _with_containing_cell(df: DataFrame, tree: KDTree, num_dims: int) -> DataFrame:
    return (
        _with_cells_in_radius(df, tree, num_dims, F.lit(-1.0))
        .withColumn("cell", F.col("cells")[0])
        .drop("cells")
    )


def _with_cells_in_radius(
    df: DataFrame, tree: KDTree, num_dims: int, squared_radius: Column
) -> DataFrame:
    def find_cells(points: pa.Array, squared_radii: pa.Array) -> pa.Array:
        row_indices, cell_ids = tree.within(
            to_matrix(points, num_dims), squared_radii.to_numpy()
        )
        offsets = np.searchsorted(row_indices, np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cell_ids.astype(np.int32)
        )

    radius_queries = df.withColumns(
        {"_centre": F.col("point"), "_radius": squared_radius}
    )
    return convert_columns(
        radius_queries, ["_centre", "_radius"], "cells array<int>", find_cells
    )


def _blocks_per_cell(df: DataFrame, block_rows: int) -> dict[int, int]:
    return dict(df.groupBy("cell").agg(F.ceil(F.count("*") / block_rows)).collect())


def _search_block(
    points: pa.Table, examples: pa.Table, k: int, num_dims: int
) -> pa.Table:
    examples = examples.sort_by("id")
    indices, sq_dists = nearest_in_block(
        to_matrix(points["point"], num_dims), to_matrix(examples["point"], num_dims), k
    )
    nearest = examples.select(["id", "label"]).take(indices.ravel())
    fields = {
        "rank": sq_dists.ravel().round(DECIMALS),
        "id": nearest["id"].combine_chunks(),
        "label": nearest["label"].combine_chunks(),
        "distance": np.sqrt(sq_dists.ravel()),
    }
    neighbours = to_list_array(
        indices.shape[1], pa.StructArray.from_arrays(fields.values(), list(fields))
    )
    return points.select(["point", "cell"]).append_column("neighbours", neighbours)


def majority_vote(neighbours: Column) -> Column:
    """Return a struct with the neighbours' most common ``label`` and its ``votes``. Ties go to the smallest label."""
    labels = neighbours["label"]

    def count_votes(label: Column) -> Column:
        votes = F.size(labels) - F.size(F.array_remove(labels, label))
        return F.struct(
            (-votes).alias("order"), label.alias("label"), votes.alias("votes")
        )

    return F.array_min(F.transform(labels, count_votes))
