"""Tests for price model accuracy on held-out sales and for the valuations the models serve."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from featureyard.jobs import housing, price_models, valuation
from featureyard.jobs.price_models import MODEL_NAMES, PriceTrainer
from featureyard.models import tuning
from featureyard.models.binned import Bins
from featureyard.models.boosting import BoostingParams, boost, staged_errors
from featureyard.models.price import PriceModel, fit_boosted
from featureyard.models.training import with_feature_vector
from featureyard.operators.metrics import regression_metrics
from featureyard.plans.housing import (
    CATEGORY_INPUTS,
    NUMBER_INPUTS,
    split_inputs_and_labels,
)
from featureyard.sources.files import Folder
from featureyard.sources.registry import UnknownModel
from featureyard.sources.tables import read_table
from featureyard.workspace import Workspace
from tests.support import assert_same_rows, read_arrow, rows, run_statement


@pytest.fixture(scope="module")
def shared(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture(scope="module")
def scored(spark, medium_dir, shared) -> dict:
    """Train version 1 of each model type once for this module and return the predictions by type."""
    return {
        "numeric": price_models.train_numeric_price_model(
            spark, medium_dir, shared.root
        ),
        "boosted": price_models.train_price_model(spark, medium_dir, shared.root),
        "stack": price_models.train_stacked_price_model(spark, medium_dir, shared.root),
    }


@pytest.fixture(scope="module")
def trainer(medium_dir, shared) -> PriceTrainer:
    return PriceTrainer(shared, medium_dir)


@pytest.fixture(scope="module")
def split(medium_dir):
    return run_statement("housing_training_split", medium_dir).to_pandas()


def _mae_ratio_to_baseline(predictions) -> float:
    train = predictions[predictions.split_name == "train"]
    test = predictions[predictions.split_name == "test"]
    return (test.prediction - test.price).abs().mean() / (
        train.price.mean() - test.price
    ).abs().mean()


@pytest.mark.parametrize("kind", MODEL_NAMES)
def test_model_scores_every_row_and_beats_mean_baseline(scored, split, shared, kind):
    predictions = scored[kind].toPandas()
    assert sorted(zip(predictions.row_id, predictions.split_name)) == sorted(
        zip(split.row_id, split.split_name)
    )
    assert (
        np.isfinite(predictions.prediction).all()
        and _mae_ratio_to_baseline(predictions) < 0.4
    )
    test = predictions[predictions.split_name == "test"]
    metrics = shared.models.card(MODEL_NAMES[kind], 1)["metrics"]
    assert metrics["test_mae"] == pytest.approx(
        (test.prediction - test.price).abs().mean()
    )


@pytest.mark.parametrize("kind", MODEL_NAMES)
def test_reloaded_model_reproduces_predictions_and_handles_missing_inputs(
    scored, shared, trainer, kind
):
    model = shared.models.load(PriceModel, MODEL_NAMES[kind], 1)
    inputs_df, _ = split_inputs_and_labels(trainer.split("train", "test"))
    assert not {"price", "area", "brf", "link"} & set(inputs_df.columns)
    assert rows(model.transform(inputs_df), "row_id", "prediction") == rows(
        scored[kind], "row_id", "prediction"
    )

    nulls = {name: F.lit(None).cast("double") for name in NUMBER_INPUTS}
    unknown_df = inputs_df.withColumns(
        {**nulls, "street_name": F.lit("Unseen"), "agency": F.lit(None).cast("string")}
    )
    ((prediction,),) = rows(model.transform(unknown_df).select("prediction").distinct())
    assert math.isfinite(prediction)


def test_stacked_model_is_comparable_to_best_base_model(scored, shared):
    test_df = scored["stack"].where("split_name = 'test'")
    stack_rmse, member_rmse = (
        regression_metrics(test_df, "price", name).first().rmse
        for name in ("prediction", "member_prediction")
    )
    assert stack_rmse <= 1.1 * member_rmse
    weights = shared.models.load(
        PriceModel, MODEL_NAMES["stack"]
    ).combiner.weights.values()
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert rows(shared.table("price_leaderboard").read(), "member") == [
        ("boosted",),
        ("forest",),
        ("linear",),
        ("stack",),
    ]


def test_combiner_is_fitted_on_all_training_rows(scored, shared, split):
    settings = shared.models.card(MODEL_NAMES["stack"])["settings"]
    assert settings["held_out_rows"] == (split.split_name == "train").sum()


def test_stacked_model_is_independent_of_test_rows_and_file_layout(
    spark, small_dir, tables
):
    before_df = price_models.train_stacked_price_model(spark, small_dir)
    assert _mae_ratio_to_baseline(before_df.toPandas()) < 0.7
    raw = read_arrow(small_dir, "raw_sales")
    is_test = pc.is_in(
        raw["row_id"],
        pa.array(
            [row.row_id for row in before_df.where("split_name = 'test'").collect()]
        ),
    )
    for name, value in {"price": "60000000", "sqm": "700", "agency": "Other"}.items():
        raw = raw.set_column(
            raw.schema.get_field_index(name),
            name,
            pc.if_else(is_test, value, raw[name]),
        )
    tables.add_file("raw_sales", raw[500:])
    tables.add_file("raw_sales", raw[:500])
    tables.copy(small_dir, "gazetteer", "macro_series")
    after_df = price_models.train_stacked_price_model(spark, tables.dir)
    assert_same_rows(
        *(rows(df.where("split_name = 'train'")) for df in (before_df, after_df))
    )


def test_cross_validation_matches_standalone_fit(spark, small_dir, workspace):
    grid = tuning.ParamGrid(depths=[2], trees=[1, 3], learning_rates=[0.1])
    scores = price_models.tune_price_model(
        spark, small_dir, workspace.root, grid=grid
    ).toPandas()
    train_df = PriceTrainer(workspace, small_dir).split("train")
    standalone_model = fit_boosted(
        train_df.where("fold != 2"), CATEGORY_INPUTS, BoostingParams(2, 1, 0.1)
    )
    expected = regression_metrics(
        standalone_model.transform(train_df.where("fold = 2")), "price", "prediction"
    ).first()
    row = scores.query("trees == 1 and fold == 2").iloc[0]
    assert (row.fold_rows, row.r2) == (expected.pairs, pytest.approx(expected.r2))

    assert np.allclose(scores.mean_r2, scores.groupby("trees").r2.transform("mean"))
    assert scores.best.sum() == 5 and set(scores[scores.best].mean_r2) == {
        scores.mean_r2.max()
    }
    assert (
        workspace.models.card(MODEL_NAMES["boosted"])["settings"]["trees"]
        == scores[scores.best].trees.iloc[0]
    )


def test_cross_validation_bins_each_fold_once(spark, trainer, tmp_path, monkeypatch):
    calls, original_blocks = [], Bins.blocks
    monkeypatch.setattr(
        Bins, "blocks", lambda bins, df: calls.append(bins) or original_blocks(bins, df)
    )
    grid = tuning.ParamGrid(depths=[1, 2], trees=[1, 2], learning_rates=[0.1])
    two_folds_df = trainer.split("train").where("fold < 2")
    scores = tuning.cross_validate(
        two_folds_df, grid, tuning.SearchLog(Folder(spark, str(tmp_path)))
    )
    assert sum(score.r2 is not None for score in scores) == 8 and len(calls) == 2


def test_interrupted_grid_search_resumes_with_same_results(
    spark, small_dir, workspace, monkeypatch
):
    grid, boost_calls, max_trees = (
        tuning.ParamGrid(depths=[2], trees=[2, 3], learning_rates=[0.5]),
        [],
        2,
    )

    def boost_spy(df, label, params, start):
        if params.trees > max_trees:
            raise InterruptedError
        boost_calls.append((len(start.trees) if start else 0, params.trees))
        return boost(df, label, params, start)

    def run_search():
        boost_calls.clear()
        return rows(
            price_models.tune_price_model(spark, small_dir, workspace.root, grid=grid)
        )

    monkeypatch.setattr(tuning, "boost", boost_spy)
    with pytest.raises(InterruptedError):
        run_search()
    assert boost_calls == [(0, 2)] * 5 and not workspace.models.versions(
        MODEL_NAMES["boosted"]
    )

    max_trees = 3
    resumed_rows = run_search()
    assert boost_calls == [(2, 3)] * 5
    assert run_search() == resumed_rows and not boost_calls

    housing.get_feature_table(workspace).compact()
    assert_same_rows(run_search(), resumed_rows)
    assert len(boost_calls) == 10


def test_interrupted_candidate_resumes_from_last_checkpoint(
    spark, tmp_path, monkeypatch
):
    train_df = with_feature_vector(
        spark.range(200, numPartitions=1).selectExpr("id", "sin(id / 9) AS price"),
        ["id"],
    )
    log, candidate, boost_calls, max_trees = (
        tuning.SearchLog(Folder(spark, str(tmp_path))),
        BoostingParams(2, 7, 0.5),
        [],
        5,
    )

    def boost_spy(df, label, params, start):
        if params.trees > max_trees:
            raise InterruptedError
        boost_calls.append((len(start.trees) if start else 0, params.trees))
        return boost(df, label, params, start)

    def fit_and_evaluate(params, fold=0):
        boost_calls.clear()
        return staged_errors(
            tuning.fit_candidate(train_df, params, fold, log).model(), train_df, "price"
        )

    monkeypatch.setattr(tuning, "TREES_PER_SAVE", 2)
    monkeypatch.setattr(tuning, "boost", boost_spy)
    with pytest.raises(InterruptedError):
        fit_and_evaluate(candidate)
    assert boost_calls == [(0, 2), (2, 4)]

    max_trees, expected = 7, staged_errors(
        boost(train_df, "price", candidate).model(), train_df, "price"
    )
    assert fit_and_evaluate(candidate) == pytest.approx(expected) and boost_calls == [
        (4, 6),
        (6, 7),
    ]
    assert fit_and_evaluate(candidate._replace(trees=3)) == pytest.approx(
        expected[:4]
    ) and boost_calls == [(2, 3)]
    for other_params, fold in [
        (BoostingParams(2, 2, 0.5), 1),
        (BoostingParams(2, 2, 0.25), 0),
    ]:
        assert fit_and_evaluate(other_params, fold) and boost_calls == [(0, 2)]


def test_error_curve_matches_registered_model(spark, small_dir, workspace):
    for num_trees in (1, 4):
        price_models.train_numeric_price_model(
            spark, small_dir, workspace.root, boosting=BoostingParams(3, num_trees, 0.1)
        )
    curve = rows(
        price_models.boosting_error_curve(
            spark, small_dir, workspace.root, boosting=BoostingParams(3, 4, 0.1)
        )
    )
    assert_same_rows(
        rows(
            price_models.boosting_error_curve(
                spark, small_dir, workspace.root, model_version=2
            )
        ),
        curve,
    )
    for version, num_trees in enumerate((1, 4), 1):
        metrics = workspace.models.card(MODEL_NAMES["numeric"], version)["metrics"]
        assert curve[num_trees][3:] == pytest.approx(
            (metrics["train_rmse"], metrics["test_rmse"])
        )


def test_tied_candidates_are_ranked_by_simplicity():
    results = {
        BoostingParams(6, 10): 0.8,
        BoostingParams(4, 30): 0.8,
        BoostingParams(4, 10): 0.7,
        BoostingParams(2, 10): None,
    }
    ranked = tuning.mean_scores(
        [tuning.FoldScore(candidate, 0, 9, r2) for candidate, r2 in results.items()]
    )
    assert list(ranked) == [
        BoostingParams(4, 30),
        BoostingParams(6, 10),
        BoostingParams(4, 10),
        BoostingParams(2, 10),
    ]


def test_error_curve_starts_at_mean_baseline_and_train_rmse_never_increases(
    spark, medium_dir, shared, split
):
    curve = (
        price_models.boosting_error_curve(spark, medium_dir, shared.root)
        .toPandas()
        .sort_values("round_no")
    )
    train, test = (split[split.split_name == name].price for name in ("train", "test"))
    baseline = (
        0,
        len(train),
        len(test),
        train.std(ddof=0),
        math.sqrt(((test - train.mean()) ** 2).mean()),
    )
    assert tuple(curve.iloc[0]) == pytest.approx(baseline)
    assert (
        len(curve) == 31
        and curve.train_rmse.is_monotonic_decreasing
        and curve.train_rmse.iloc[-1] < 0.5 * baseline[3]
    )
    assert (curve.train_rmse.pct_change().dropna() >= -0.1).all()


def test_models_are_compared_on_same_test_set(spark, medium_dir, shared, scored, split):
    comparison = (
        price_models.compare_price_models(spark, medium_dir, shared.root)
        .toPandas()
        .set_index("model_name")
    )
    train, test = (split[split.split_name == name].price for name in ("train", "test"))
    assert set(comparison.test_rows) == {len(test)}
    assert comparison.mae["mean"] == pytest.approx((test - train.mean()).abs().mean())
    for kind, name in MODEL_NAMES.items():
        assert comparison.rmse[kind] == pytest.approx(
            shared.models.card(name)["metrics"]["test_rmse"]
        )


def test_both_model_versions_score_full_feature_table(spark, small_dir, workspace):
    predictions = price_models.score_sales_by_version(
        spark, small_dir, workspace.root
    ).toPandas()
    row_ids = sorted(run_statement("clean_sales", small_dir)["row_id"].to_pylist())
    for version in (1, 2):
        scores = predictions[predictions.model_version == version]
        assert sorted(scores.row_id) == row_ids and set(scores.split_name) == {
            "train",
            "test",
            "unused",
        }
        assert (
            np.isfinite(scores.prediction).all()
            and _mae_ratio_to_baseline(scores) < 0.7
        )
        assert (
            "agency" in workspace.models.card("price", version)["input_schema"]
        ) == (version == 2)
    assert np.allclose(
        predictions.residual, predictions.prediction - predictions.price, equal_nan=True
    )


def test_every_request_is_scored_by_requested_model_or_rejected(
    spark, medium_dir, shared, scored
):
    valuations_df = valuation.value_properties(spark, medium_dir, shared.root)
    expected = run_statement("stream_valuations", medium_dir).select(
        ["request_id", "scenario", "scenario_date", "error"]
    )
    assert_same_rows(
        rows(valuations_df, *expected.schema.names), zip(*expected.to_pydict().values())
    )

    requests_df = read_table(spark, medium_dir, "valuation_requests")
    valid = (
        valuations_df.where("error IS NULL").join(requests_df, "request_id").toPandas()
    )
    assert ((valid.model_name == "stack") == valid.use_stack.eq(True)).all()
    assert valid.price_text.tolist() == [
        f"{price:,} SEK".replace(",", ".") for price in valid.price
    ]
    is_large = valid.sqm > valid.sqm.median()
    assert valid[is_large].price.mean() > 1.3 * valid[~is_large].price.mean()
    today = valid[valid.scenario == "today"].set_index("request_id")
    others = valid[valid.scenario != "today"]
    assert today.difference.isna().all() and today.verdict.isna().all()
    assert (
        others.difference == others.price - others.request_id.map(today.price)
    ).all()
    assert ((others.verdict == "more") == (others.difference > 0)).all()


def test_valuation_raises_for_unknown_model_version(spark, medium_dir, shared, scored):
    with pytest.raises(UnknownModel):
        valuation.value_properties(spark, medium_dir, shared.root, stack_version=99)


def test_agencies_are_ranked_by_predicted_price(spark, medium_dir, shared, scored):
    recommendations = valuation.recommend_agencies(
        spark, medium_dir, shared.root
    ).toPandas()
    counts = (
        run_statement("clean_sales", medium_dir)
        .to_pandas()
        .query("agency != 'NoAgency'")
        .agency.value_counts()
    )
    top_agencies = sorted(counts.index, key=lambda agency: (-counts[agency], agency))[
        :20
    ]
    assert sorted(set(zip(recommendations.list_no, recommendations.agency))) == list(
        enumerate(top_agencies, 1)
    )
    for _, request_rows in recommendations.groupby("request_id"):
        ranked = request_rows.sort_values(["price", "list_no"], ascending=False)
        assert (
            ranked.place.tolist() == list(range(1, 21))
            and ranked.recommended.tolist() == [True] * 5 + [False] * 15
        )
        assert np.allclose(
            request_rows.above_mean,
            request_rows.price - request_rows.price.mean(),
            atol=1e-3,
        )

    today_df = valuation.request_date_scenarios(spark, medium_dir).where(
        "scenario = 'today'"
    )
    requests_df = read_table(spark, medium_dir, "valuation_requests")
    stack_requests_df = today_df.join(
        requests_df.where("use_stack"), "request_id", "left_semi"
    )
    stacked_model = shared.models.load(PriceModel, MODEL_NAMES["stack"])
    expected_df = stacked_model.transform(
        stack_requests_df.withColumn("agency", F.lit(top_agencies[3]))
    )
    actual = recommendations[recommendations.list_no == 4]
    assert_same_rows(
        zip(actual.request_id, actual.price),
        rows(expected_df.selectExpr("request_id", "prediction * 69850000 + 150000")),
    )
