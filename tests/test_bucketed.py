"""Tests for tables bucketed by key, using synthetic data."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from featureyard.session import create_local_df
from featureyard.sources import bucketed
from featureyard.sources.bucketed import (
    BUCKET_BYTES,
    KEY_BUCKETS,
    MAX_BUCKETS,
    compute_bucket_count,
)
from featureyard.sources.files import Folder
from featureyard.sources.stored import MAX_UPDATES, StoredTable
from featureyard.streaming.flowers import stream_flower_upserts
from featureyard.streaming.listings import stream_sales_refresh
from tests.support import (
    assert_matches_statement,
    collect_column,
    minutes_after_base,
    build_listing_html,
    read_arrow,
    rows,
)


@pytest.fixture
def session(spark):
    bucketed_session = spark.newSession()
    bucketed_session.conf.set(KEY_BUCKETS, 5)
    bucketed_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return bucketed_session


def test_upserts_avoid_base_shuffle_and_key_lookup_prunes_buckets(
    session, tmp_path, capsys
):
    table = StoredTable(session, str(tmp_path / "it's a table"), ["id"])
    table.publish(session.range(1000).selectExpr("id", "'old' AS value"))
    table.add(
        create_local_df(session, [(7, "new"), (7, "too")], "id bigint, value string")
    )
    table.read().explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Exchange" not in plan[: plan.index("Bucketed: true")]
    )
    assert rows(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 999),
        ("too", 1),
    ]

    pruned_df = table.read(for_keys=create_local_df(session, [(8,)], "id int"))
    pruned_df.explain()
    assert "SelectedBucketsCount: 1 out of 5" in capsys.readouterr().out
    assert (
        rows(pruned_df.filter("value = 'old'")) == [(8, "old")]
        and not session.catalog.listTables()
    )


def get_bucket_counts_per_commit(table):
    commit_markers = [
        Folder(table.spark, path).read_json("_table.json") for path in table.paths()
    ]
    return [marker["layout_settings"].get("buckets") for marker in commit_markers]


def test_bucket_count_scales_with_size_unless_set_in_session_config(spark, session):
    sizes = [
        0,
        BUCKET_BYTES,
        BUCKET_BYTES + 1,
        4 * BUCKET_BYTES,
        5 * BUCKET_BYTES,
        10**14,
    ]
    assert [compute_bucket_count(spark, size) for size in sizes] == [
        0,
        0,
        2,
        4,
        8,
        MAX_BUCKETS,
    ]
    assert {compute_bucket_count(session, size) for size in sizes} == {5}
    session.conf.set(KEY_BUCKETS, 0)
    assert {compute_bucket_count(session, size) for size in sizes} == {0}


def test_growing_table_is_rebucketed_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 100_000)
    table = StoredTable(spark, str(tmp_path), ["id"])

    def upsert_batch(batch_id, start, end):
        batch_df = spark.range(start, end, numPartitions=1).selectExpr(
            "id", "sha2(string(id), 256) AS filler"
        )
        table.add(batch_df.selectExpr("*", f"{batch_id} AS load"), f"load{batch_id}")
        return get_bucket_counts_per_commit(table)

    assert upsert_batch(1, 0, 100) == [None]
    assert upsert_batch(2, 50, 2000) == [2]
    assert upsert_batch(3, 7, 8) == upsert_batch(2, 50, 2000) == [2, None]
    assert upsert_batch(4, 2000, 8000) == [8]
    assert rows(table.read().groupBy("load").count()) == [
        (1, 49),
        (2, 1950),
        (3, 1),
        (4, 6000),
    ]

    # Corrupt the other bucket files so the lookup fails if it reads any of them.
    files = Path(table.paths()[0]).glob("*.parquet")
    other_bucket_files = [
        file for file in files if 7 not in pq.read_table(file)["id"].to_pylist()
    ]
    for file in other_bucket_files:
        file.write_bytes(b"no Parquet")
    assert len(other_bucket_files) == 7 and rows(
        table.read(for_keys=spark.range(7, 8)), "id", "load"
    ) == [(7, 3)]
    assert table.read(for_keys=spark.range(0)).isEmpty()


def test_updates_stay_unbucketed_and_compact_without_rewriting_base(session, tmp_path):
    table = StoredTable(session, str(tmp_path), ["id"])
    table.publish(
        session.range(5000).selectExpr("id", "sha2(string(id), 256) AS value")
    )
    for batch_id in range(MAX_UPDATES):
        table.add(
            session.range(batch_id, 30, numPartitions=1).selectExpr(
                "id", f"'{batch_id}' AS value"
            )
        )
        if not batch_id:
            assert len(list(Path(table.paths()[-1]).glob("*.parquet"))) == 1
    assert (
        get_bucket_counts_per_commit(table) == [5, None]
        and table.read().count() == 5000
    )
    assert rows(table.read().filter("id < 30")) == [
        (key, str(min(key, MAX_UPDATES - 1))) for key in range(30)
    ]


def test_upserts_null_nan_and_signed_zero_keys_across_sessions(
    spark, session, tmp_path
):
    keys = [(None, None), (None, 1.0), (1.0, None), (0.0, math.nan), (2.0, 2.0)]

    def upsert_batch(writer_session, batch_keys, batch_id):
        batch_df = create_local_df(
            writer_session,
            [(*key, batch_id) for key in batch_keys],
            "a double, b double, number int",
        )
        StoredTable(writer_session, str(tmp_path), ["a", "b"]).add(batch_df)
        return sorted(
            collect_column(
                StoredTable(spark, str(tmp_path)).read(), "number", by="number"
            )
        )

    upsert_batch(spark, keys, 0)
    assert upsert_batch(session, keys[:2], 1) == [0, 0, 0, 1, 1]
    StoredTable(session, str(tmp_path), ["a", "b"]).compact()
    assert upsert_batch(spark, [(None, 1.0), (-0.0, math.nan)], 2) == [0, 0, 1, 2, 2]


def test_bucketing_does_not_change_streaming_results(session, small_dir, tables):
    measurements = read_arrow(small_dir, "flowers")
    tables.add_file("flowers", measurements[40:])
    tables.add_file("flowers", measurements[:60])
    flowers_df = stream_flower_upserts(session, tables.dir, files_per_batch=1)
    assert_matches_statement(flowers_df, "load_flower_features", small_dir)

    tables.add("raw_sales", {}, dict(link="0-/b"))
    for minutes, price in [(5, "2"), (0, "1")]:
        tables.add(
            "listing_pages",
            dict(
                fetched_at=minutes_after_base(minutes), html=build_listing_html([price])
            ),
        )
    assert rows(
        stream_sales_refresh(session, tables.dir, files_per_batch=1), "price"
    ) == [("2",), ("3500000",)]
