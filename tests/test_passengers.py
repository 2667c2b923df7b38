"""Tests for passenger features and the survival models."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featureyard.jobs import passengers, survival
from featureyard.models.knn import KnnClassifier
from featureyard.plans.passengers import AGE_INPUTS, INPUTS, FEATURE_KEY
from featureyard.sources.feature_store import UnknownView
from tests import brute_force
from tests.support import collect_column, read_arrow, rows, run_statement


def _matches_expected_fraction(mask, fraction: float) -> bool:
    return abs(mask.sum() - fraction * len(mask)) <= 2 * math.sqrt(len(mask))


def _accuracy_gain_over_baseline(test, prediction_col: str) -> float:
    return (test[prediction_col] == test.survived).mean() - test.survived.value_counts(
        normalize=True
    ).max()


def test_encode_passengers_encodes_features_and_flags_invalid_values(spark, tables):
    tables.add(
        "passengers",
        dict(age=28.5, sex="1", embarked="Queenstown"),
        dict(age=29.5, survived=2, sex="Male", fare=math.nan),
        dict(age=math.nan, embarked="", sex=None),
        dict(age=1e12, fare=math.inf),
    )
    encoded_df = passengers.encode_passengers(spark, tables.dir)
    assert rows(
        encoded_df, "passenger_id", "survived", "sex", "age", "embarked", "error"
    ) == [
        (1, 0, 1, 28, 2, None),
        (2, None, None, 30, 0, "sex"),
        (3, 0, None, None, None, "embarked"),
        (4, 0, 0, None, 0, "fare"),
    ]


def test_random_split_depends_only_on_id_and_seed(spark, medium_dir, tables):
    split_df = passengers.random_split_passengers(spark, medium_dir)
    pdf = (
        split_df.toPandas()
        .assign(test=lambda df: df.split_name == "test")
        .sort_values("passenger_id")
    )
    subsets = [
        pdf,
        pdf[:1000],
        pdf[1000:],
        *(group for _, group in pdf.groupby("survived")),
    ]
    assert all(_matches_expected_fraction(subset.test, 0.2) for subset in subsets)
    tables.add_file("passengers", read_arrow(medium_dir, "passengers")[::-3])
    assert set(rows(passengers.random_split_passengers(spark, tables.dir))) < set(
        rows(split_df)
    )
    assert rows(passengers.random_split_passengers(spark, medium_dir, seed=1)) != rows(
        split_df
    )


@pytest.fixture(scope="module")
def imputed(spark, medium_dir):
    encoded_df = passengers.read_encoded_passengers(
        spark, medium_dir
    ).withColumnRenamed("age", "known_age")
    return (
        passengers.impute_passenger_ages(spark, medium_dir)
        .join(encoded_df, "passenger_id")
        .toPandas()
    )


def test_age_imputation_beats_mean_baseline_and_preserves_known_ages(imputed):
    train, test, missing = (
        imputed[imputed.split_name == name] for name in ("train", "test", "missing")
    )
    assert (test.estimate - test.exact_age).abs().mean() < 0.8 * (
        train.exact_age.mean() - test.exact_age
    ).abs().mean()
    assert (imputed.imputed == imputed.known_age.isna()).all() and missing.imputed.all()
    assert (imputed.age == imputed.known_age.fillna(imputed.estimate.round())).all()
    assert imputed.estimate.between(train.exact_age.min(), train.exact_age.max()).all()
    assert imputed.groupby(list(AGE_INPUTS)).estimate.nunique().max() == 1
    assert _matches_expected_fraction(
        imputed[~imputed.imputed].split_name == "test", 0.25
    )


def test_feature_load_aggregates_by_feature_key_and_is_idempotent(
    spark, medium_dir, workspace, imputed
):
    counts = (
        imputed.dropna(subset="survived")
        .groupby(list(FEATURE_KEY))
        .imputed.agg([lambda is_imputed: (~is_imputed).sum(), "sum"])
    )
    for _ in range(2):
        features_df = passengers.load_passenger_features(
            spark, medium_dir, workspace.root
        )
        assert sorted(rows(features_df)) == sorted(
            counts.reset_index().itertuples(index=False, name=None)
        )
    passenger_count = len(read_arrow(medium_dir, "passengers"))
    assert (
        workspace.table("unusable_passengers").read().count() + counts.to_numpy().sum()
        == passenger_count
    )


def test_knn_predictions_match_brute_force(spark, medium_dir, workspace):
    result_df = survival.train_survival_knn(spark, medium_dir, workspace.root)
    pdf = result_df.toPandas()
    train = pdf[pdf.split_name == "train"]
    test = pdf[pdf.split_name == "test"]
    assert train.prediction.isna().all() and _matches_expected_fraction(
        pdf.split_name == "test", 0.2
    )
    features = train[list(INPUTS)].to_numpy(float)
    labels = train.survived.to_numpy()
    for point, prediction in zip(test[list(INPUTS)].to_numpy(float), test.prediction):
        distances = ((features - point) ** 2).sum(axis=1).round(8)
        # Ties for the fifth neighbour may be broken in any order, so accept a tie-break favouring either label.
        assert prediction in {
            labels[np.lexsort((sign * labels, distances))[:5]].sum() > 2
            for sign in (1, -1)
        }

    accuracy = workspace.models.card(survival.KNN_MODEL)["metrics"]["accuracy"]
    assert accuracy == pytest.approx((test.prediction == test.survived).mean())
    assert sum(
        collect_column(workspace.table("survival_knn_confusion").read(), "entries")
    ) == len(test)
    test_df = result_df.where("split_name = 'test'")
    rescored_df = workspace.models.load(KnnClassifier, survival.KNN_MODEL).transform(
        test_df.drop("prediction")
    )
    assert rows(rescored_df.drop("votes")) == rows(test_df)


def test_forest_beats_majority_baseline_and_scores_unlabelled_passengers(
    spark, medium_dir, workspace
):
    pdf = survival.train_survival_forest(spark, medium_dir, workspace.root).toPandas()
    test = pdf[pdf.split_name == "test"]
    assert _accuracy_gain_over_baseline(test, "prediction") >= 0.1
    assert (
        pdf.probability.between(0, 1).all()
        and (pdf.prediction == (pdf.probability > 0.5)).all()
    )
    assert ((pdf.split_name == "unlabelled") == pdf.survived.isna()).all()
    assert workspace.last_report("survival_forest")["accuracy"] == {
        "forest": (test.prediction == test.survived).mean()
    }


def test_both_models_beat_majority_baseline_on_shared_holdout(spark, medium_dir):
    pdf = survival.compare_survival_models(spark, medium_dir).toPandas()
    is_test = pdf.split_name == "test"
    assert _matches_expected_fraction(is_test, 0.25)
    for column in ("knn_prediction", "forest_prediction"):
        assert (pdf[column].notna() == is_test).all() and _accuracy_gain_over_baseline(
            pdf[is_test], column
        ) > 0


def test_approximate_neighbours_have_high_recall(spark, medium_dir):
    view_pdf = (
        run_statement("passenger_feature_view", medium_dir)
        .to_pandas()
        .set_index("passenger_id")
    )
    points = view_pdf[list(INPUTS)].astype(float)
    pairs = (
        survival.approx_passenger_neighbours(spark, medium_dir)
        .toPandas()
        .sort_values(["passenger_id", "place"])
    )
    assert (
        pairs.place.tolist() == [1, 2, 3, 4, 5] * len(view_pdf)
        and (pairs.passenger_id != pairs.neighbour_id).all()
    )
    differences = (
        points.loc[pairs.passenger_id].to_numpy()
        - points.loc[pairs.neighbour_id].to_numpy()
    )
    assert np.allclose(pairs.distance, np.linalg.norm(differences, axis=1))
    kth_distances = points.apply(
        lambda point: np.sort(np.linalg.norm(points.to_numpy() - point, axis=1))[5],
        axis=1,
        raw=True,
    )
    assert (
        pairs.distance <= pairs.passenger_id.map(kth_distances) + 1e-9
    ).mean() > 0.95


def test_batch_inference_is_idempotent_per_day_and_skips_single_class_confusion_matrix(
    spark, tables, workspace
):
    def run_inference(day: int):
        return survival.survival_batch_inference(
            spark, tables.dir, workspace.root, run_date=date(2023, 1, day)
        )

    tables.add("passengers", dict(survived=1), dict(survived=0), dict(age=None))
    expected_on_tie = [
        (1, 0, "Died", 1, False),
        (2, 0, "Died", 0, True),
        (3, None, None, 0, None),
    ]
    assert rows(run_inference(1)) == rows(run_inference(1)) == expected_on_tie
    assert workspace.table("survival_history").read().count() == 2
    assert not workspace.table("survival_history_confusion").exists()

    tables.add("passengers", {}, {})
    run_inference(2)
    assert workspace.table("survival_history").read().count() == 6
    assert sorted(
        collect_column(
            workspace.table("survival_history_latest").read(), "passenger_id"
        )
    ) == [1, 2, 2, 4, 5]


def test_history_confusion_matrix_counts_every_labelled_prediction(
    spark, small_dir, workspace
):
    scored_df = survival.survival_batch_inference(
        spark, small_dir, workspace.root
    ).dropna()
    confusion_df = (
        workspace.table("survival_history_confusion").read().where("entries > 0")
    )
    assert rows(confusion_df, "actual", "predicted", "entries") == rows(
        scored_df.groupBy("survived", "prediction").count()
    )


def test_stored_feature_view_is_scored_with_requested_model_version(
    spark, small_dir, workspace
):
    expected_df = survival.train_survival_knn(spark, small_dir, workspace.root)
    workspace.models.register(
        survival.KNN_MODEL,
        KnnClassifier.fit(expected_df.limit(0), INPUTS, "survived", F.lit(0)),
        {},
    )
    scored_df = survival.score_feature_view(
        spark, "no tables are read", workspace.root, model_version=1
    )
    assert rows(scored_df, *FEATURE_KEY, "split_name") == rows(
        expected_df, *FEATURE_KEY, "split_name"
    )
    assert rows(scored_df.where("split_name = 'test'").drop("correct")) == rows(
        expected_df.where("split_name = 'test'")
    )
    assert all(
        row.correct == (row.prediction == row.survived) for row in scored_df.collect()
    )
    with pytest.raises(UnknownView):
        survival.score_feature_view(spark, small_dir, workspace.root, view_version=2)


def test_form_predictions_match_brute_force_knn_for_every_passenger_class(
    spark, small_dir
):
    view_pdf = run_statement("passenger_feature_view", small_dir).to_pandas()
    passengers_by_id = {
        row.passenger_id: row
        for row in passengers.read_encoded_passengers(spark, small_dir).collect()
    }
    predictions = survival.answer_survival_forms(spark, small_dir).collect()
    assert (
        len(predictions)
        == len({prediction[:2] for prediction in predictions})
        == 3 * len(passengers_by_id)
    )
    for prediction in predictions:
        record = passengers_by_id[prediction.passenger_id]
        if null_cols := [
            name
            for name in ("embarked", "sex", "age", "sibsp", "parch", "fare")
            if record[name] is None
        ]:
            assert prediction[2:] == (None, None, null_cols[0])
            continue
        pclass = 1 + ("First", "Second", "Third").index(prediction.class_name)
        point = [
            pclass,
            record.sex,
            record.exact_age,
            record.sibsp,
            record.parch,
            record.fare,
            record.embarked,
        ]
        nearest = brute_force.find_nearest_neighbors(
            point, view_pdf[list(INPUTS)].to_numpy(), view_pdf.passenger_id, 5
        )
        assert prediction[2:] == (
            (1, "Survived", None)
            if view_pdf.survived[nearest].sum() > 2
            else (0, "Died", None)
        )


def test_forms_table_accepts_category_names_and_flags_invalid_values(
    spark, tables, tmp_path
):
    tables.add("passengers", dict(survived=1))
    valid_form = dict(
        class_name="Second",
        sex="female",
        age=0.5,
        sibsp=0,
        parch=1,
        fare=9.0,
        embarked="Cherbourg",
    )
    overrides = [{}, dict(age=math.inf, fare=None), dict(class_name="Fourth")]
    forms = [
        valid_form | override | {"passenger_id": passenger_id}
        for passenger_id, override in enumerate(overrides)
    ]
    pq.write_table(pa.Table.from_pylist(forms), tmp_path / "forms.parquet")
    predictions_df = survival.answer_survival_forms(
        spark, tables.dir, forms=str(tmp_path / "forms.parquet")
    )
    assert [row[3:] for row in rows(predictions_df)] == [
        ("Survived", None),
        (None, "age"),
        (None, "pclass"),
    ]
