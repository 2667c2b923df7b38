"""Tests for the stacked ensemble's random forest, using synthetic data."""

from unittest.mock import Mock

import numpy as np
import pytest
from py4j.java_gateway import JavaClass
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor

from featureyard.kernels.histograms import (
    ROOT,
    HistogramRequest,
    Split,
    Tree,
    bootstrap_weights,
    histograms,
)
from featureyard.models.binned import TREE_SETTINGS, Bins, to_mllib_tree
from featureyard.models.forest_files import to_mllib_forest
from featureyard.models.price import BaggingParams
from featureyard.models.training import with_feature_vector


def test_bootstrap_histogram_weights_rows_by_sample_count():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (3, 50_000), np.uint8)
    labels = rng.normal(size=50_000)
    weights = bootstrap_weights(1, labels)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), rel=0.03
    )
    assert abs(np.corrcoef(weights, bootstrap_weights(2, labels))[0, 1]) < 0.02

    splits = {ROOT: Split(1, 2, 0.0)}
    resampled = (bins.repeat(weights, axis=1), labels.repeat(weights), False)
    actual = histograms([HistogramRequest(splits, [3, 2], 1)], 8, (bins, labels, False))
    assert np.allclose(
        actual, histograms([HistogramRequest(splits, [3, 2], None)], 8, resampled)
    )


def test_forest_size_and_error_are_close_to_mllib(spark):
    feature_exprs = "sin(id) AS a", "cos(id * 7) AS b", "id % 5 AS c", "id % 13 AS d"
    points_df = spark.range(6000, numPartitions=2).selectExpr(
        "id", *feature_exprs, "exp(a) + b * c + sin(id * id) AS price"
    )
    train_df, test_df = (
        with_feature_vector(points_df, "abcd").filter(predicate)
        for predicate in ("id % 3 > 0", "id % 3 = 0")
    )
    mllib_regressor = RandomForestRegressor(
        labelCol="price", numTrees=40, maxDepth=5, featureSubsetStrategy="0.6"
    )
    forests = BaggingParams(40, 5, 0.6).fit(train_df), mllib_regressor.setParams(
        **TREE_SETTINGS
    ).fit(train_df)
    errors = [
        forest.transform(test_df)
        .selectExpr("avg(pow(prediction - price, 2))")
        .first()[0]
        for forest in forests
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.05)
    assert forests[0].totalNumNodes == pytest.approx(forests[1].totalNumNodes, rel=0.05)
    assert forests[0].getNumTrees == 40


def test_mllib_forest_conversion_avoids_per_node_jvm_calls(spark, monkeypatch):
    rng = np.random.default_rng(0)
    bins = Bins([np.arange(7) + 0.5] * 3)
    splits = {
        node: Split(int(rng.integers(3)), int(rng.integers(7)), rng.random())
        for node in range(1, 50)
    }
    tree = Tree(splits, {node: rng.normal() for node in range(50, 100)})
    expected = DecisionTreeRegressionModel(to_mllib_tree(tree, bins))
    constructor_calls = []
    original_call = JavaClass.__call__
    monkeypatch.setattr(
        JavaClass,
        "__call__",
        lambda *args: constructor_calls.append(1) or original_call(*args),
    )
    forest = to_mllib_forest(spark, [tree, tree.scaled(3)], bins)
    assert len(constructor_calls) < 20 and forest.totalNumNodes == 2 * 99
    assert forest.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    for point in map(Vectors.dense, rng.integers(0, 8, (100, 3)).tolist()):
        assert forest.predict(point) == pytest.approx(2 * expected.predict(point))


@pytest.mark.parametrize("depth", [0, 2, 6])
def test_computes_counts_and_sums_in_one_pass_per_feature(monkeypatch, depth):
    rng = np.random.default_rng(0)
    leaves = range(2**depth, 2 ** (depth + 1))
    bins = rng.integers(0, 64, (6, 2000), np.uint8)
    labels = rng.normal(size=2000)
    splits = {
        node: Split(node.bit_length() - 1, 31, 0.0) for node in range(ROOT, 2**depth)
    }
    leaf_by_row = 2**depth + 2 ** np.arange(depth)[::-1] @ (bins[:depth] > 31)
    expected = [
        [
            [
                np.bincount(feature_bins, weights * (leaf_by_row == leaf), 64)
                for feature_bins in bins
            ]
            for weights in (1.0, labels)
        ]
        for leaf in leaves
    ]
    with monkeypatch.context() as patch:
        patch.setattr(
            "featureyard.kernels.histograms.np",
            numpy_spy := Mock(wraps=np, intp=np.intp),
        )
        actual = histograms(
            [HistogramRequest(splits, leaves, None)], 64, (bins, labels, False)
        )
    assert np.array_equal(actual, expected)
    assert numpy_spy.bincount.call_count + numpy_spy.add.at.call_count == len(bins)
