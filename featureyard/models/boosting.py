"""Gradient boosting with squared error loss and a learning rate that applies to every tree.

MLlib's GBT gives its first tree full weight, so with a small learning rate that tree dominates the model. Here the
model is initialized with the label mean, and regression trees are fitted sequentially to the residuals. The result is
a standard ``GBTRegressionModel`` whose first tree is a single leaf, so it scores, saves and loads like any other.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.kernels.histograms import ROOT, Split, Tree, staged_squared_errors
from featureyard.models.binned import (
    Residuals,
    as_dense,
    bin_rows,
    label_sum,
    to_mllib_tree,
)
from featureyard.models.dense import BLOCK_ROWS, DenseRows, rebatch, input_matrix
from featureyard.sources.files import Folder

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class BoostingParams(NamedTuple):
    """Hyperparameters for ``trees`` boosting rounds, starting from the mean and each scaled by ``learning_rate``.

    A positive ``patience`` enables early stopping: the last fold is held out, and training stops after that many
    consecutive trees fail to reduce the validation error. The model is then truncated to its best iteration.
    """

    max_depth: int = 6
    trees: int = 30
    learning_rate: float = 0.3
    patience: int = 0


@dataclass(frozen=True)
class Ensemble:
    """The trees fitted so far. If a fold was held out, ``errors`` holds the validation MSE after 0, 1, ... trees."""

    mean: DecisionTreeRegressionModel
    trees: Sequence[DecisionTreeRegressionModel]
    learning_rate: float
    errors: Sequence[float]

    @property
    def best_length(self) -> int:
        return self.errors.index(min(self.errors)) if self.errors else len(self.trees)

    def model(self) -> GBTRegressionModel:
        return self._first(self.best_length)

    def save(self, folder: Folder) -> None:
        self._first(len(self.trees)).save(folder / "trees")
        folder.write_json(
            "ensemble.json",
            {"learning_rate": self.learning_rate, "errors": self.errors},
        )

    @classmethod
    def load(cls, folder: Folder) -> Ensemble:
        mean, *trees = GBTRegressionModel.load(folder / "trees").trees
        return cls(mean, trees, **folder.read_json("ensemble.json"))

    def residuals(self, rows: DataFrame) -> DataFrame:
        return _subtract_predictions(rows, self._first(len(self.trees)))

    def _first(self, num_trees: int) -> GBTRegressionModel:
        return _build_gbt_model(
            [self.mean, *self.trees[:num_trees]],
            [1.0] + [self.learning_rate] * num_trees,
        )


class BinnedDataset:
    """A non-empty dataset with ``features`` and a label, binned once for all ensembles with the same ``patience``."""

    def __init__(
        self, rows: DataFrame | DenseRows, label: str, patience: int = 0
    ) -> None:
        dense = as_dense(rows, label)
        self._rows = dense.holding_out_last_fold() if patience else dense
        self.holds_out, self._count = self._rows.held_out is not None, self._rows.count
        self._bins, self._blocks = self._rows.once(bin_rows)
        mean = label_sum(self._blocks) / self._count
        self._own_trees: dict[str, Tree] = {}
        self.mean = self.as_model(Tree({}, {ROOT: mean}))

    def as_model(self, tree: Tree) -> DecisionTreeRegressionModel:
        """Convert a tree fitted on this dataset to an MLlib model that scores raw ``features``."""
        model = DecisionTreeRegressionModel(to_mllib_tree(tree, self._bins))
        self._own_trees[model.uid] = tree
        return model

    def residuals(self, ensemble: Ensemble) -> Residuals:
        """Return the ensemble's residuals. Trees fitted elsewhere may split within a bin, so they score the raw rows."""
        mean, *trees = (
            self._own_trees.get(model.uid) for model in (ensemble.mean, *ensemble.trees)
        )
        if not (mean and all(trees)):
            residual_rows = as_dense(
                ensemble.residuals(self._rows.vectors("residual")), "residual"
            )
            return Residuals(
                self._bins,
                self._bins.blocks(replace(residual_rows, held_out=self._rows.held_out)),
                self._count,
            )
        scaled_trees = [tree.scaled(ensemble.learning_rate) for tree in trees]
        return Residuals(self._bins, self._blocks, self._count, [mean, *scaled_trees])


def boost(
    rows: DataFrame | DenseRows | BinnedDataset,
    label: str,
    boosting: BoostingParams,
    start: Ensemble | None = None,
) -> Ensemble:
    """Train an ensemble on non-empty data with ``features``, or warm-start from a smaller one with the same settings.

    Early stopping requires a ``fold`` column with at least two distinct values; with only one, all trees are fitted.
    """
    if not 0 < boosting.learning_rate <= 1:
        raise ValueError(
            f"learning_rate must be above 0 and at most 1, not {boosting.learning_rate}"
        )
    dataset = (
        rows
        if isinstance(rows, BinnedDataset)
        else BinnedDataset(rows, label, boosting.patience)
    )

    def compute_validation_errors() -> list[float]:
        return [residuals.held_out_error()] if dataset.holds_out else []

    def get_max_trees() -> int:
        return (
            min(boosting.trees, ensemble.best_length + boosting.patience)
            if dataset.holds_out
            else boosting.trees
        )

    ensemble = start or Ensemble(dataset.mean, [], boosting.learning_rate, [])
    with dataset.residuals(ensemble) as residuals:
        if start is None:
            ensemble = replace(ensemble, errors=compute_validation_errors())
        while len(ensemble.trees) < get_max_trees():
            tree = residuals.fit_tree(boosting.max_depth)
            residuals.subtract(tree.scaled(boosting.learning_rate))
            trees, errors = [*ensemble.trees, dataset.as_model(tree)], [
                *ensemble.errors,
                *compute_validation_errors(),
            ]
            ensemble = replace(ensemble, trees=trees, errors=errors)
    return ensemble


def staged_errors(
    model: GBTRegressionModel, rows: DataFrame, label: str
) -> list[float]:
    """Compute the mean squared error after each tree in a single pass. ``rows`` must not be empty."""
    return count_and_errors(model, rows, [vector_to_array("features")], label)[1]


def count_and_errors(
    model: GBTRegressionModel,
    rows: DataFrame,
    feature_cols: Sequence[str | Column],
    label: str,
) -> tuple[int, list[float]]:
    """Return the row count and ``staged_errors`` (empty if there are no rows). Features are numeric scalars or arrays.

    MLlib's ``evaluateEachIteration`` builds a vector and traverses every tree for each row. Here each tree scores a
    whole block at once, and each task emits one sum per tree.
    """
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(_weighted_trees(model))

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        sse = np.zeros(len(broadcast_trees.value))
        for block in rebatch(batches, BLOCK_ROWS):
            *columns, labels = block.columns
            count += len(labels)
            sse += staged_squared_errors(
                broadcast_trees.value, input_matrix(columns), labels.to_numpy()
            )
        if count:
            yield pa.record_batch(
                {"tree": range(len(sse)), "rows": [count] * len(sse), "squares": sse}
            )

    eval_df = rows.select(*feature_cols, F.col(label).cast("double"))
    partial_sums = eval_df.mapInArrow(
        sum_squared_errors, "tree long, rows long, squares double"
    )
    totals = sorted(partial_sums.groupBy("tree").sum("rows", "squares").collect())
    broadcast_trees.unpersist()
    return totals[0][1] if totals else 0, [sse / count for _, count, sse in totals]


def _weighted_trees(model: GBTRegressionModel) -> list[Tree]:
    """Extract the model's trees, scaled by their weights and with thresholds in place of bin indices.

    ``toDebugString`` lists the nodes depth-first at full precision, and takes one JVM call regardless of model size.
    """
    trees, node_stack = [], []
    for feature, threshold, value in _NODE_PATTERN.findall(model.toDebugString):
        if not node_stack:
            trees.append(Tree({}, {}))
        node = node_stack.pop() if node_stack else ROOT
        if value:
            trees[-1].leaves[node] = float(value)
        else:
            trees[-1].splits[node] = Split(int(feature), float(threshold), 0.0)
            node_stack += [2 * node + 1, 2 * node]
    return [
        tree.scaled(weight)
        for tree, weight in zip(trees, model.treeWeights, strict=True)
    ]


# MLlib's Python wrappers transfer every param to and from the JVM on each fit and transform. That costs hundreds of
# Py4J calls per tree, so steps that run once per tree use the JVM objects directly.


def _subtract_predictions(rows: DataFrame, model: GBTRegressionModel) -> DataFrame:
    predictions = DataFrame(model._java_obj.transform(rows._jdf), rows.sparkSession)
    return predictions.selectExpr(
        "features", "residual - prediction AS residual", "fold"
    )


def _build_gbt_model(
    trees: Sequence[DecisionTreeRegressionModel], weights: Sequence[float]
) -> GBTRegressionModel:
    """Build a GBT model from trees and weights using MLlib's public Scala constructor, which has no Python wrapper."""
    jvm = SparkContext.getOrCreate()._jvm
    to_java_array = GBTRegressionModel._new_java_array
    package = "org.apache.spark.ml.regression"
    java_trees = to_java_array(
        [tree._java_obj for tree in trees],
        getattr(jvm, f"{package}.DecisionTreeRegressionModel"),
    )
    java_weights = to_java_array(list(map(float, weights)), jvm.double)
    return GBTRegressionModel(
        getattr(jvm, f"{package}.GBTRegressionModel")(
            uuid.uuid4().hex, java_trees, java_weights
        )
    )
