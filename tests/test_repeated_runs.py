"""Tests for rerunning jobs in the same workspace after the input data or registered models change."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from featureyard.jobs import housing, passengers, sales, survival
from featureyard.models.forests import ForestParams
from featureyard.models.knn import KnnClassifier
from featureyard.plans.passengers import INPUTS, LABEL
from featureyard.streaming.listings import stream_sales_refresh
from featureyard.streaming.survival import stream_survival_predictions
from tests.support import (
    InputTables,
    collect_column,
    minutes_after_base,
    build_listing_html,
    read_arrow,
    rows,
    build_search_html,
)

DAY = date(2023, 1, 10)


def test_overlapping_passenger_loads_do_not_create_duplicates(
    spark, medium_dir, tables, workspace
):
    def load_features(work_dir):
        return rows(
            passengers.load_passenger_features(
                spark, tables.dir, work_dir, forest=ForestParams(trees=3)
            )
        )

    all_passengers = read_arrow(medium_dir, "passengers")
    tables.add_file("passengers", all_passengers[:1500])
    load_features(workspace.root)
    tables.add_file("passengers", all_passengers[1500:])
    assert load_features(workspace.root) == load_features(None)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (survival.survival_batch_inference, survival.KNN_MODEL),
        (stream_survival_predictions, survival.SERVING_MODEL),
    ],
)
def test_model_registered_between_runs_does_not_change_predictions(
    spark, tables, workspace, job, name
):
    tables.add("passengers", dict(survived=1))
    job(spark, tables.dir, workspace.root)
    all_negative_df = passengers.read_encoded_passengers(spark, tables.dir).withColumn(
        LABEL, F.lit(0)
    )
    workspace.models.register(
        name,
        KnnClassifier.fit(all_negative_df, INPUTS, LABEL, F.col("passenger_id")),
        {},
    )
    tables.add("passengers", {})
    assert collect_column(job(spark, tables.dir, workspace.root), "prediction") == [
        1,
        1,
    ]


def test_same_day_rerun_logs_late_arriving_passengers_once(spark, tables, workspace):
    for _ in range(2):
        tables.add("passengers", {})
        survival.survival_batch_inference(
            spark, tables.dir, workspace.root, run_date=DAY
        )
    assert collect_column(
        workspace.table("survival_history").read(), "passenger_id"
    ) == [1, 2]


def test_same_day_rerun_adds_late_arriving_sales_to_features(spark, tables, workspace):
    for expected_ids in ([1], [1, 2]):
        tables.add("raw_sales", {})
        features_df = housing.daily_housing_features(
            spark, tables.dir, workspace.root, run_date=DAY
        )
        assert collect_column(features_df, "row_id") == expected_ids


def test_daily_refresh_does_not_overwrite_newer_data_with_stale_page(
    spark, tables, workspace, tmp_path
):
    stream_tables = InputTables(tmp_path / "elsewhere")
    stream_tables.add(
        "listing_pages",
        dict(fetched_at=minutes_after_base(5), html=build_listing_html(["2"])),
    )
    stream_sales_refresh(spark, stream_tables.dir, workspace.root)
    tables.add("search_pages", dict(html=build_search_html(["/a"], ["2022-11-01"])))
    tables.add("listing_pages", dict(html=build_listing_html(["1"])))
    assert collect_column(
        sales.daily_sales_refresh(spark, tables.dir, workspace.root), "price"
    ) == ["2"]


def test_sale_row_ids_are_stable_and_never_reused(spark, tables, workspace):
    def ingest_page_and_get_ids(path):
        tables.add("listing_pages", dict(listing_path=path, html=build_listing_html()))
        stream_sales_refresh(spark, tables.dir, workspace.root)
        return rows(sales.load_current_sales(workspace, tables.dir), "row_id", "link")

    tables.add("raw_sales", dict(link="0-/z"))
    assert ingest_page_and_get_ids("/z") == [(2, "0-/z")]
    assert ingest_page_and_get_ids("/a") == [(2, "0-/z"), (3, "0-/a")]
