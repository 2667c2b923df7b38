"""Tests for random forests in the model registry, using synthetic data points and labels."""

import math

import pytest

from featureyard.jobs import flowers
from featureyard.models.forests import ForestParams, ForestClassifier
from featureyard.session import create_local_df
from featureyard.sources.registry import UnknownModel
from tests.support import collect_column, read_arrow, rows


def points(spark, values, label_type="string"):
    return create_local_df(
        spark,
        [(i, *value) for i, value in enumerate(values)],
        f"id int, x double, label {label_type}",
    )


def test_multiclass_model_fits_and_round_trips_through_registry(spark, workspace):
    train_df = points(spark, [(i / 30, "åaB"[i // 30]) for i in range(90)])
    model = ForestParams(trees=9).fit_classifier(train_df, "id", ["x"], "label")
    workspace.models.register("three", model, {})
    reloaded_model = workspace.models.load(ForestClassifier, "three", 1)

    test_df = points(
        spark, [(x, None) for x in (0.5, 1.5, 2.5, None, math.nan, -math.inf)]
    )
    test_df = test_df.selectExpr("*", "'mine' AS features", "1 AS row")
    assert reloaded_model.classes == ["B", "a", "å"]
    assert collect_column(
        reloaded_model.transform(test_df), "chances"
    ) == collect_column(model.transform(test_df), "chances")
    scored_df = model.transform(test_df).withColumns(
        {"of_a": model.chance_of("a"), "of_z": model.chance_of("z")}
    )
    assert collect_column(scored_df, "prediction") == ["å", "a", "B", None, None, None]
    _, mid_x_row, high_x_row, null_x_row, *_ = rows(
        scored_df, "id", "features", "probability", "of_a", "of_z"
    )
    assert (
        mid_x_row[2] == mid_x_row[3] > 0.9
        and high_x_row[2] > 0.9
        and high_x_row[3] < 0.1
        and mid_x_row[4] == 0
    )
    assert null_x_row == (3, "mine", None, None, None)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (None, None)), ([-7] * 9, (-7, 1))]
)
def test_handles_empty_and_single_class_training_data(spark, labels, expected):
    model = ForestParams(trees=3).fit_classifier(
        points(spark, [(0, label) for label in labels], "int"), "id", ["x"], "label"
    )
    assert rows(
        model.transform(points(spark, [(5, None)])), "prediction", "probability"
    ) == [expected]


def test_feed_is_scored_with_requested_model_version_without_refitting(
    spark, medium_dir, workspace, monkeypatch
):
    train_result_df = flowers.train_flower_forest(spark, medium_dir, workspace.root)
    backfill_df = flowers.load_flower_features(
        spark, medium_dir, mode="backfill"
    ).dropna()
    assert rows(train_result_df, "reading_id", "variety") == rows(
        backfill_df, "reading_id", "variety"
    )
    classes = workspace.models.card(flowers.FOREST_MODEL)["settings"]["classes"]
    assert (
        classes == sorted(set(collect_column(backfill_df, "variety")))
        and len(classes) >= 3
    )

    workspace.models.register(
        flowers.FOREST_MODEL, ForestClassifier(None, [], [], "string"), {}
    )
    monkeypatch.delattr(ForestParams, "fit_classifier")
    scored_df = flowers.score_flower_feed(
        spark, medium_dir, workspace.root, model_version=1
    )
    readings = read_arrow(medium_dir, "flowers").to_pylist()
    feed_by_id = {
        row["reading_id"]: row for row in readings if row["feed"] != "backfill"
    }
    assert collect_column(scored_df, "reading_id") == sorted(feed_by_id)
    for row in scored_df.collect():
        measurements = [
            feed_by_id[row.reading_id][name] for name in flowers.MEASUREMENT_COLUMNS
        ]
        assert (row.prediction is not None) == all(
            value is not None and math.isfinite(value) for value in measurements
        )
        assert row.prediction is None or 1 / len(classes) <= row.probability <= 1

    correct_flags = [
        correct
        for correct in collect_column(scored_df, "correct")
        if correct is not None
    ]
    assert workspace.last_report("flower_feed")["accuracy"] == {
        "flower_forest_v1": sum(correct_flags) / len(correct_flags)
    }
    assert sum(correct_flags) >= 0.85 * len(correct_flags)
    assert sum(
        collect_column(workspace.table("flower_feed_confusion").read(), "entries")
    ) == len(correct_flags)
    with pytest.raises(UnknownModel):
        flowers.score_flower_feed(spark, medium_dir, workspace.root, model_version=3)
