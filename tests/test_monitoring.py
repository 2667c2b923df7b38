"""Tests for the monitoring reports built from the prediction log."""

from datetime import date

from featureyard.jobs import monitoring
from tests.support import rows


def test_label_join_keeps_entries_with_unknown_passengers(spark, tables):
    tables.add("passengers", dict(survived=0))
    tables.add(
        "prediction_log",
        *[dict(log_id=1, passenger_id=1, label_text="01")] * 2,
        dict(passenger_id=7),
        dict(label_text=" 1"),
    )
    labelled_df = monitoring.attach_survival_labels(spark, tables.dir)
    assert rows(labelled_df, "log_id", "correct", "logged_label", "label_differs") == [
        (1, False, 1, True),
        (3, None, 1, None),
        (4, None, None, None),
    ]


def test_latest_predictions_are_ordered_by_parsed_timestamp(spark, tables):
    raw_timestamps = [
        "01/01/2023, 00:00:00",
        "12/31/2022, 23:59:59",
        "01/01/2023, 00:00:00",
        "yesterday",
    ]
    entries = [
        dict(log_id=log_id, logged_text=text)
        for log_id, text in enumerate(raw_timestamps)
    ]
    tables.add("prediction_log", *entries, *entries)
    assert rows(
        monitoring.latest_predictions(spark, tables.dir), "place", "log_id"
    ) == [(1, 2), (2, 0), (3, 1)]


def test_late_arriving_entry_is_counted_on_its_event_date(spark, tables):
    tables.add(
        "prediction_log",
        {},
        dict(prediction=2),
        dict(prediction=0, logged_text="01/08/2023, 09:00:00"),
    )
    assert rows(monitoring.daily_monitor_history(spark, tables.dir)) == [
        (1, date(2023, 1, 8), 1, 0, 0, 1, 0, 0.0, False),
        (1, date(2023, 1, 10), 1, 0, 0, 1, 1, 0.5, True),
    ]
