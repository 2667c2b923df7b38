"""Tests for gradient boosting, using synthetic data."""

from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor

from featureyard.models import binned
from featureyard.models.boosting import BoostingParams, Ensemble, boost, staged_errors
from featureyard.models.training import with_feature_vector
from featureyard.session import create_local_df
from featureyard.sources.files import Folder
from tests.support import collect_column, count_jobs

RNG = np.random.default_rng(0)
POINTS = RNG.integers(0, 8, (400, 2)).astype(float)
LABELS = 50 + POINTS[:, 0] + 3 * (POINTS[:, 1] > 4) + RNG.normal(0, 4, 400)
FOLDS = np.arange(400) % 3


@pytest.fixture(scope="module")
def examples(spark):
    records = zip(range(400), FOLDS.tolist(), *POINTS.T.tolist(), LABELS.tolist())
    return with_feature_vector(
        create_local_df(
            spark, records, "id int, fold int, a double, b double, y double"
        ).coalesce(2),
        "ab",
    )


def reference_boosted_stumps(num_trees: int, learning_rate: float) -> list[np.ndarray]:
    stages = [np.full(400, LABELS.mean())]
    for _ in range(num_trees):
        residuals = LABELS - stages[-1]
        split_masks = [
            POINTS[:, feature] <= threshold
            for feature in range(2)
            for threshold in range(7)
        ]
        stumps = [
            np.where(mask, residuals[mask].mean(), residuals[~mask].mean())
            for mask in split_masks
        ]
        stages.append(
            stages[-1]
            + learning_rate
            * stumps[np.argmin([((residuals - stump) ** 2).sum() for stump in stumps])]
        )
    return stages


@pytest.mark.parametrize(("trees", "rate"), [(12, 0.3), (2, 0.00001), (0, 1)])
def test_starts_from_mean_and_applies_shrinkage_to_every_tree(examples, trees, rate):
    model = boost(examples, "y", BoostingParams(1, trees, rate)).model()
    stages = reference_boosted_stumps(trees, rate)
    assert collect_column(model.transform(examples), "prediction") == pytest.approx(
        stages[-1], rel=1e-12
    )
    assert staged_errors(model, examples, "y") == pytest.approx(
        [((LABELS - stage) ** 2).mean() for stage in stages]
    )


def test_stops_early_when_validation_error_stops_improving(spark, examples, tmp_path):
    params = BoostingParams(5, 500, 0.5, patience=3)
    ensemble = boost(examples, "y", params)
    assert (
        0
        < ensemble.best_length
        == np.argmin(ensemble.errors)
        == len(ensemble.trees) - 3
        < 10
    )
    assert staged_errors(
        ensemble.model(), examples.filter("fold = 2"), "y"
    ) == pytest.approx(ensemble.errors[:-3])

    train_only_ensemble = boost(
        examples.filter("fold < 2"), "y", BoostingParams(5, ensemble.best_length, 0.5)
    )
    checkpoint_dir = Folder(spark, str(tmp_path))
    boost(examples, "y", params._replace(trees=ensemble.best_length + 1)).save(
        checkpoint_dir
    )
    resumed_ensemble = boost(examples, "y", params, Ensemble.load(checkpoint_dir))
    assert resumed_ensemble.errors == pytest.approx(ensemble.errors)
    expected = collect_column(ensemble.model().transform(examples), "prediction")
    for other in (train_only_ensemble, resumed_ensemble):
        assert collect_column(
            other.model().transform(examples), "prediction"
        ) == pytest.approx(expected)


def test_single_fold_is_not_held_out(examples):
    assert (
        boost(
            examples.filter("fold = 0"), "y", BoostingParams(1, 3, patience=1)
        ).best_length
        == 3
    )


def test_rejects_out_of_range_learning_rate(examples):
    with pytest.raises(ValueError, match="learning_rate"):
        boost(examples, "y", BoostingParams(learning_rate=0))


def test_each_additional_tree_runs_at_most_one_job_per_level(spark, examples):
    one_tree_jobs, five_tree_jobs = (
        count_jobs(spark, boost, examples, "y", BoostingParams(2, num_trees))
        for num_trees in (1, 5)
    )
    assert five_tree_jobs - one_tree_jobs <= 4 * 2


@pytest.mark.parametrize("count", [3000, 30_000])
def test_fitted_trees_match_mllib(spark, monkeypatch, count):
    limits = {
        "_BLOCK_ROWS": 1,
        "_MIN_ROWS_PER_TASK": 1000,
        "_NODES_PER_PASS": 3,
        "_UPDATES_PER_CHECKPOINT": 2,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(binned, name, limit)
    feature_exprs = (
        "sin(id) AS a",
        "greatest(cos(id * 7), 0) AS b",
        "id % 5 AS c",
        "1 AS d",
    )
    points_df = spark.range(count, numPartitions=2).selectExpr(
        "id", *feature_exprs, "exp(a) + b * c + sin(id * id) AS y"
    )
    points_df = with_feature_vector(points_df, "abcd")
    model = boost(points_df, "y", BoostingParams(5, 2, 0.5)).model()
    residuals_df = points_df
    for tree, depth, learning_rate in zip(
        model.trees, (0, 5, 5), (1, 0.5, 0.5), strict=True
    ):
        expected = DecisionTreeRegressor(
            labelCol="y", maxDepth=depth, **binned.TREE_SETTINGS
        ).fit(residuals_df)
        assert tree.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray()
        )
        residuals_df = expected.transform(residuals_df).selectExpr(
            "id", "features", f"y - {learning_rate}D * prediction AS y"
        )
    actual_residuals_df = model.transform(points_df).selectExpr(
        "id", "y - prediction AS y"
    )
    assert np.allclose(
        collect_column(actual_residuals_df, "y"),
        collect_column(residuals_df, "y"),
        rtol=0,
        atol=1e-10,
    )


def test_staged_errors_match_mllib_without_row_by_row_scoring(
    spark, examples, monkeypatch
):
    model = boost(examples, "y", BoostingParams(4, 5, 0.3)).model()
    # A step of 0.5 puts values exactly on the split thresholds.
    values = np.arange(-1, 9, 0.5).tolist()
    points = [
        (Vectors.dense(a, b), 50.0 + i % 7)
        for i, (a, b) in enumerate(product(values, values))
    ]
    points_df = spark.createDataFrame(points, ["features", "label"])
    expected = model.evaluateEachIteration(points_df, "squared")

    monkeypatch.setattr(
        type(model),
        "evaluateEachIteration",
        lambda *_: pytest.fail("It scores row by row"),
    )
    assert staged_errors(model, points_df, "label") == pytest.approx(
        expected, rel=1e-12
    )
    with pytest.raises(PythonException, match="finite features and labels"):
        staged_errors(
            model,
            spark.createDataFrame([(Vectors.dense(1, np.nan), 50.0)], points_df.schema),
            "label",
        )
