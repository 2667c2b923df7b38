"""Tests for file formats, stored tables, feature groups and the model registry."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from featureyard.models.knn import KnnClassifier
from featureyard.models.price import PriceModel
from featureyard.plans import passengers
from featureyard.session import get_shared_dir, create_local_df
from featureyard.sources import stored, synthetic
from featureyard.sources.layouts import (
    COMMA_DELIMITED,
    KEY_LIST_LAYOUT,
    SEMICOLON_DELIMITED,
)
from featureyard.sources.registry import UnknownModel
from featureyard.workspace import Workspace
from tests.support import BASE_TIME, collect_column, rows

EDGE_CASE_VALUES = [
    "a;b",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    " ",
    "#1",
    "åäö",
    "x" * 50_000,
]


@pytest.fixture
def pairs(spark):
    return lambda *records: create_local_df(spark, records, "k string, v int")


def test_delimited_files_round_trip_text_exactly(spark, workspace):
    df = create_local_df(
        spark,
        [(i, text, text) for i, text in enumerate([*EDGE_CASE_VALUES, "", None])],
        "i int, a string, b string",
    )
    published_df = workspace.table("t", layout=SEMICOLON_DELIMITED).publish(df)
    assert (
        collect_column(published_df, "a")
        == collect_column(published_df, "b")
        == [*EDGE_CASE_VALUES, None, None]
    )


def test_comma_delimited_files_distinguish_empty_string_from_null(workspace, pairs):
    df = pairs(("", None), (None, 1), (None, None))
    assert rows(workspace.table("t", layout=COMMA_DELIMITED).publish(df)) == rows(df)


def test_delimited_files_have_header_and_minimal_quoting(workspace, pairs):
    table = workspace.table("t", layout=SEMICOLON_DELIMITED)
    table.publish(pairs(("plain text", None), ('a;"b"', 2)).coalesce(1))
    (csv_path,) = Path(*table.paths()).glob("*.csv")
    assert csv_path.read_text() == 'k;v\nplain text;\n"a;""b""";2\n'


@pytest.mark.parametrize("header", [True, False])
def test_key_lists_round_trip_every_key(spark, workspace, header):
    keys = [*EDGE_CASE_VALUES, "", "link"]
    table = workspace.table("t", layout=replace(KEY_LIST_LAYOUT, header=header))
    published_df = table.publish(create_local_df(spark, zip(keys), "link string"))
    assert rows(published_df) == sorted(zip(keys))


def test_failed_write_leaves_table_unchanged(workspace, pairs):
    table = workspace.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            pairs(("b", 2))
            .repartition(1)
            .withColumn("k", F.raise_error(F.lit("stopped")).cast("string")),
            "day-2",
        )
    assert rows(table.read()) == [("a", 1)]
    assert rows(table.publish(pairs(("b", 2)), "day-2")) == [("b", 2)]


def test_reader_keeps_snapshot_when_table_is_overwritten(workspace, pairs):
    snapshot_df = workspace.table("t").publish(pairs(("a", 1)))
    workspace.table("t").publish(pairs(("b", 2)))
    assert rows(snapshot_df) == [("a", 1)]


def test_writes_are_idempotent_per_label_even_after_compaction(workspace, pairs):
    log = workspace.table("log")
    log.add(pairs(("a", 1)), "batch-0")
    log.add(pairs(("a", 1)), "batch-1")
    log.compact()
    log.add(pairs(("a", 1)), "batch-1")
    assert rows(log.read()) == [("a", 1), ("a", 1)]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    workspace, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UPDATES", 3)
    table = workspace.table("t", key=["k"])
    table.add(pairs(("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1)))
    table.add(pairs(("a", 3), ("c", 3), ("c", 3)))
    table.add(pairs(("a", 4), ("a", 5)))
    expected = [(None, 1), ("a", 4), ("a", 5), ("b", 1), ("b", 1), ("c", 3), ("c", 3)]
    assert rows(table.read()) == rows(workspace.table("t").read()) == expected
    table.add(pairs())
    assert len(table.paths()) == 3
    table.add(pairs((None, 1)))
    assert rows(table.read()) == expected and len(table.paths()) == 1


@pytest.mark.parametrize("key", [["k"], []])
def test_small_parts_are_compacted_without_rewriting_large_base(
    spark, workspace, pairs, monkeypatch, key
):
    monkeypatch.setattr(stored, "MAX_UPDATES", 5)
    table = workspace.table("t", key=key)
    table.publish(spark.range(20_000).selectExpr("md5(string(id)) AS k", "-1 AS v"))
    (base_path,) = table.paths()
    for batch_id in [*range(20), 0]:
        table.add(pairs((str(batch_id % 7), batch_id)), f"batch-{batch_id}")
        assert table.paths()[0] == base_path and len(table.paths()) <= 5
    assert sorted(collect_column(table.read(), "v")) == [-1] * 20_000 + list(
        range(13 if key else 0, 20)
    )


def test_feature_groups_upsert_and_batch_data_excludes_labels(workspace, pairs):
    group = workspace.features.group("g", 1, ["k"])
    view = workspace.features.view("g", 1, group, ["v"])
    group.upsert(pairs(("a", 5), ("b", 1), ("b", 1)))
    group.upsert(pairs(("a", 2), ("c", 3)))
    assert rows(view.training_data()) == [("a", 2), ("b", 1), ("c", 3)]
    assert view.batch_data().columns == ["k"]
    assert not workspace.features.group("g", 2, ["v"]).table.exists()
    with pytest.raises(ValueError, match="new version"):
        workspace.features.group("g", 1, ["v"])


def test_registry_isolates_versions_and_reports_missing_models(workspace, pairs):
    registry = workspace.models
    for label in ("first", "second"):
        registry.register(
            "m",
            KnnClassifier.fit(pairs((label, 1)), ["v"], "k", F.col("v")),
            {"accuracy": 0.5},
        )
    assert collect_column(
        registry.load(KnnClassifier, "m", 1).transform(pairs(("new", 2))), "prediction"
    ) == ["first"]
    assert collect_column(
        registry.load(KnnClassifier, "m").transform(pairs(("new", 2))), "prediction"
    ) == ["second"]
    card = registry.card("m", 2)
    assert (card["metrics"], card["input_schema"]) == (
        {"accuracy": 0.5},
        "struct<v:int>",
    )
    with pytest.raises(UnknownModel, match="no version 3"):
        registry.card("m", 3)
    with pytest.raises(UnknownModel, match="No model named 'other'"):
        registry.card("other")
    with pytest.raises(TypeError):
        registry.load(PriceModel, "m")


def test_partially_saved_model_is_not_listed_as_version(workspace, pairs):
    Path(workspace.root, "models/m/v1/examples").mkdir(parents=True)
    assert workspace.models.versions("m") == []
    assert (
        workspace.models.register(
            "m", KnnClassifier.fit(pairs(), ["v"], "k", F.col("v")), {}
        )
        == 2
    )


def test_default_workspace_is_under_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_synthetic_passengers_span_their_ranges_and_can_be_encoded(spark):
    encoded_df = passengers.encode(synthetic.generate_passengers(spark, range(20_000)))
    stats_df = encoded_df.agg(
        *[F.array(F.min(name), F.max(name)) for name in synthetic.PASSENGER_RANGES],
        F.count("error"),
    )
    assert list(stats_df.first()) == [
        *map(list, synthetic.PASSENGER_RANGES.values()),
        0,
    ]


def test_synthetic_flowers_are_deterministic_and_within_variety_ranges(spark):
    flowers = synthetic.generate_flowers(spark, range(300), BASE_TIME).collect()
    assert (
        flowers[100:110]
        == synthetic.generate_flowers(spark, range(100, 110), BASE_TIME).collect()
    )
    assert {flower.variety for flower in flowers} == set(synthetic.FLOWER_RANGES)
    for flower in flowers:
        assert all(
            lo <= flower[name] <= hi
            for name, (lo, hi) in synthetic.FLOWER_RANGES[flower.variety].items()
        )
