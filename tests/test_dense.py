"""Tests for model fitting on dense row blocks, using synthetic data points and sales."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from featureyard.models import price_inputs
from featureyard.models.binned import Bins
from featureyard.models.boosting import BoostingParams
from featureyard.models.dense import DenseRows
from featureyard.models.linear import fit_least_squares
from featureyard.models.price import (
    BaggingParams,
    PriceModel,
    fit_average,
    fit_boosted,
    stack_learners,
)
from featureyard.models.price_inputs import PriceFeatureEncoder
from featureyard.models.training import with_feature_vector
from featureyard.models.tuning import error_curve
from featureyard.plans.housing import CATEGORY_INPUTS, NUMBER_INPUTS
from featureyard.session import checkpoint
from featureyard.sources.files import Folder
from tests.support import collect_column


@pytest.fixture(scope="module")
def sales(spark):
    numeric_exprs = [
        f"0.3 + sin(id * {i}) / 4 AS {name}" for i, name in enumerate(NUMBER_INPUTS, 1)
    ]
    categorical_exprs = (
        "concat('street ', id % 37) AS street_name",
        "nullif(concat('agency ', id % 7), 'agency 0') AS agency",
    )
    df = spark.range(900, numPartitions=3).selectExpr(
        "id AS row_id", "int(id % 5) AS fold", *numeric_exprs, *categorical_exprs
    )
    return checkpoint(df.selectExpr("*", "sqm * lat + (row_id % 7) / 50 AS price"))


@pytest.mark.parametrize("ridge", [1e-6, 0.1])
def test_least_squares_fit_matches_mllib(sales, ridge):
    feature_cols = ["sqm", "lat", "rooms"]
    expected = LinearRegression(labelCol="price", regParam=ridge).fit(
        with_feature_vector(sales, feature_cols)
    )
    dense_rows = DenseRows.of(
        sales.selectExpr("*", "0.1D AS constant"), [*feature_cols, "constant"], "price"
    )
    intercept, weights = fit_least_squares(dense_rows, ridge)
    assert [intercept, *weights] == pytest.approx(
        [expected.intercept, *expected.coefficients, 0], rel=1e-9
    )


def test_training_features_match_scoring_features(sales):
    encoder, dense_rows = PriceFeatureEncoder.fit(sales, ())
    training_features = np.hstack(
        [block.inputs for block in dense_rows.blocks().collect()]
    ).T
    scoring_features = [
        vector.toArray()
        for vector in collect_column(encoder.transform(sales), "features")
    ]
    assert np.allclose(training_features, scoring_features, rtol=1e-12, atol=0)


def test_ensemble_members_share_binned_rows(spark, sales, tmp_path, monkeypatch):
    binning_calls, original_blocks = [], Bins.blocks
    monkeypatch.setattr(
        Bins,
        "blocks",
        lambda bins, data: binning_calls.append(bins) or original_blocks(bins, data),
    )
    model = fit_average(
        sales,
        stack_learners(BoostingParams(2, 2), BaggingParams(2, 2)),
        CATEGORY_INPUTS,
    )
    assert len(binning_calls) == 1
    model.save(folder := Folder(spark, str(tmp_path)))
    predictions, reloaded_predictions = (
        collect_column(m.transform(sales), "prediction")
        for m in (model, PriceModel.load(folder))
    )
    assert predictions == reloaded_predictions


def test_shuffle_join_is_used_only_for_category_lookups_too_large_to_broadcast(
    spark, sales, monkeypatch, capsys
):
    encoder, _ = PriceFeatureEncoder.fit(sales, CATEGORY_INPUTS)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    results = []
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1")
    try:
        for max_broadcast_bytes, expected_shuffle_joins in [
            (10_000, 0),
            (1000, 1),
            (0, 2),
        ]:
            monkeypatch.setattr(price_inputs, "_BROADCAST_BYTES", max_broadcast_bytes)
            (encoded_df := encoder.transform(sales)).explain()
            assert (
                capsys.readouterr().out.count("SortMergeJoin") == expected_shuffle_joins
            )
            results.append(collect_column(encoded_df, "features"))
    finally:
        spark.conf.set(conf_key, original_threshold)
    assert results[0] == results[1] == results[2]


def test_scoring_imputes_missing_features_without_vector_assembler(sales, monkeypatch):
    encoder, _ = PriceFeatureEncoder.fit(sales, ())
    monkeypatch.setattr(
        VectorAssembler,
        "transform",
        lambda *_: pytest.fail("The assembler checks every value"),
    )
    null_features_df = sales.limit(1).selectExpr(
        "row_id", *[f"double(NULL) AS {name}" for name in NUMBER_INPUTS]
    )
    *numeric_features, trend = collect_column(
        encoder.transform(null_features_df), "features"
    )[0]
    assert (
        numeric_features == [stats.mean for stats in encoder.ranges.values()]
        and 0 < trend < 1
    )


def test_error_curve_assembles_features_only_for_scoring(sales, monkeypatch):
    assemble_calls = []
    original_assemble = PriceFeatureEncoder._assemble
    monkeypatch.setattr(
        PriceFeatureEncoder,
        "_assemble",
        lambda *args: assemble_calls.append(1) or original_assemble(*args),
    )
    row_count, errors = error_curve(
        fit_boosted(sales, (), BoostingParams(2, 3, 0.1)), sales
    )
    assert (
        len(assemble_calls) == 1
        and row_count == 900
        and errors[0] == pytest.approx(np.std(collect_column(sales, "price")))
    )
    assert len(errors) == 4 and (np.diff(errors) < 0).all()


def test_error_curve_avoids_vector_conversion_and_separate_count(sales, monkeypatch):
    model = fit_boosted(sales, CATEGORY_INPUTS, BoostingParams(3, 3, 0.1))
    encoded_df = model.inputs.transform(sales).withColumnRenamed("price", "label")
    expected = np.sqrt(
        model.members["boosted"].evaluateEachIteration(encoded_df, "squared")
    )

    monkeypatch.setattr(
        price_inputs,
        "array_to_vector",
        lambda *_: pytest.fail("A vector costs more than its trees"),
    )
    monkeypatch.setattr(
        type(sales),
        "count",
        lambda *_: pytest.fail("The pass that scores the rows counts them"),
    )
    assert error_curve(model, sales) == (900, pytest.approx(expected, rel=1e-12))
    assert error_curve(model, sales.filter("row_id < 0")) == (0, [])
