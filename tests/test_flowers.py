"""Tests for the iris feature table and its classifier."""

import math

from featureyard.jobs import flowers
from tests.support import BASE_TIME, minutes_after_base, rows


def test_upsert_keeps_latest_reading_across_load_modes(spark, tables, workspace):
    tables.add(
        "flowers",
        dict(
            feed="backfill",
            measured_at=BASE_TIME.replace(microsecond=1),
            variety="newer",
        ),
        dict(variety="older"),
        dict(feed="backfill", petal_width=0.0, variety="replaced"),
        dict(petal_width=-0.0, variety=None),
        dict(sepal_width=math.nan, measured_at=minutes_after_base(9)),
    )

    def load_features(mode: str):
        return rows(
            flowers.load_flower_features(spark, tables.dir, workspace.root, mode=mode),
            "reading_id",
            "variety",
        )

    assert load_features("backfill") == [(1, "newer"), (3, "replaced")]
    assert load_features("daily") == load_features("both") == [(1, "newer"), (4, None)]
    assert rows(workspace.table("incomplete_readings").read()) == [(5, "sepal_width")]


def test_classifier_returns_null_without_labels_and_breaks_ties_by_smallest_label(
    spark, tables
):
    tables.add("flowers", {})
    assert rows(flowers.classify_flowers(spark, tables.dir)) == [(1, None, 0)]
    tables.add(
        "flowers",
        *[dict(petal_width=2 + i, variety=name) for i, name in enumerate("bbBBcb")]
    )
    assert rows(flowers.classify_flowers(spark, tables.dir)) == [(1, "B", 2)]
