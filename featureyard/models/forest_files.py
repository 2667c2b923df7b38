"""Convert a forest to an MLlib model by writing and loading MLlib's persistence format.

Building the JVM objects from Python would take several Py4J calls per node, and a forest has around 10,000 nodes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from featureyard.kernels.histograms import Tree
from featureyard.models.binned import Bins
from featureyard.session import get_shared_dir, run_concurrently, create_local_df
from featureyard.sources.files import TemporaryFolder

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_NONE = -1


def to_mllib_forest(
    spark: SparkSession, trees: Sequence[Tree], bins: Bins
) -> RandomForestRegressionModel:
    """Build an MLlib model that averages ``trees``, converting their bin splits to thresholds on ``features``."""

    def build_metadata(model_type: str, **params: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
                "uid": uuid.uuid4().hex,
                "timestamp": 0,
                "sparkVersion": spark.version,
                "numFeatures": len(bins.edges),
                **params,
                "paramMap": {"impurity": "variance", **params},
                "defaultParamMap": {},
            }
        )

    def write(name: str, file_format: str, rows: Sequence[tuple], schema: str) -> None:
        create_local_df(spark, rows, schema).coalesce(1).write.save(
            folder / name, file_format
        )

    tree_rows = [
        (tree_id, build_metadata("DecisionTree"), 1.0) for tree_id in range(len(trees))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_nodes(tree, bins)
    ]
    with TemporaryFolder(spark, get_shared_dir(spark)) as folder:
        run_concurrently(
            spark,
            [
                partial(
                    write,
                    "metadata",
                    "text",
                    [(build_metadata("RandomForest", numTrees=len(trees)),)],
                    "value string",
                ),
                partial(
                    write,
                    "treesMetadata",
                    "parquet",
                    tree_rows,
                    "treeID int, metadata string, weights double",
                ),
                partial(write, "data", "parquet", node_rows, _NODE_SCHEMA),
            ],
        )
        return RandomForestRegressionModel.load(folder.path)


def _iter_nodes(tree: Tree, bins: Bins) -> Iterator[tuple]:
    """Yield MLlib node records in pre-order. Gains are already summed over rows, so each node gets a row count of 1."""
    node_ids = {
        node: node_id
        for node_id, node in enumerate(sorted([*tree.splits, *tree.leaves], key=bin))
    }
    single_row_stats = 0.0, [1.0, 0.0, 0.0], 1
    for node, node_id in node_ids.items():
        if split := tree.splits.get(node):
            split_data = (
                split.input,
                [float(bins.edges[split.input][split.last_bin])],
                _NONE,
            )
            yield node_id, 0.0, *single_row_stats, split.gain, node_ids[
                2 * node
            ], node_ids[2 * node + 1], split_data
        else:
            yield node_id, tree.leaves[node], *single_row_stats, float(
                _NONE
            ), _NONE, _NONE, (_NONE, [], _NONE)
