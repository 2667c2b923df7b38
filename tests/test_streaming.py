"""Check that streaming results are unaffected by batch boundaries, input order, duplicates and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from featureyard.jobs.sales import daily_sales_refresh
from featureyard.jobs.survival import load_survival_model
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import SALE_FIELDS
from featureyard.streaming.flowers import stream_flower_upserts
from featureyard.streaming.listings import stream_housing_features, stream_sales_refresh
from featureyard.streaming.survival import (
    stream_prediction_monitor,
    stream_survival_predictions,
)
from featureyard.streaming.valuation import stream_valuations
from tests.brute_force import ElementTextParser
from tests.support import (
    InputTables,
    assert_matches_statement,
    assert_same_rows,
    minutes_after_base,
    build_listing_html,
    read_arrow,
    rows,
    run_statement,
    build_search_html,
)


@pytest.fixture
def interrupted(spark, small_dir, tables, workspace, monkeypatch):
    """Run a job on a shuffled table split into three files, failing once between a batch's write and its commit."""

    def run_with_failure(job, input_table: str, output_table: str, repeats: bool):
        source = read_arrow(small_dir, input_table)
        first_chunk, *remaining_chunks = np.array_split(
            np.random.default_rng(0).permutation(len(source)), 3
        )
        tables.add_file(input_table, source.take(first_chunk))
        job(spark, tables.dir, workspace.root)
        for chunk in remaining_chunks:
            tables.add_file(
                input_table,
                source.take(
                    np.concatenate([chunk, first_chunk[::2]]) if repeats else chunk
                ),
            )

        original_write = StoredTable._write

        def write_then_fail(self, *args):
            original_write(self, *args)
            if output_table in Path(self.folder.path).parts:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(StoredTable, "_write", write_then_fail)
            job(spark, tables.dir, workspace.root, files_per_batch=1)
        return job(spark, tables.dir, workspace.root, files_per_batch=1)

    return run_with_failure


def test_flower_upserts(interrupted, small_dir):
    result_df = interrupted(stream_flower_upserts, "flowers", "flowers", repeats=True)
    assert_matches_statement(result_df, "load_flower_features", small_dir)


def test_valuations(interrupted, tables, small_dir):
    tables.copy(small_dir, "gazetteer", "macro_series")
    result_df = interrupted(
        stream_valuations, "valuation_requests", "valuation_answers", repeats=False
    )
    assert_matches_statement(result_df, "stream_valuations", small_dir)


def test_survival_predictions(interrupted, workspace, small_dir):
    load_survival_model(workspace, small_dir, None)
    result_df = interrupted(
        stream_survival_predictions, "passengers", "survival_log", repeats=False
    )
    assert_matches_statement(result_df, "stream_survival_predictions", small_dir)
    unscored_df = workspace.table("unscored_passengers").read()
    assert result_df.count() + unscored_df.count() == len(
        read_arrow(small_dir, "passengers")
    )


@pytest.mark.parametrize("stop_after", ["monitor_ranges", "monitor_matrices"])
def test_prediction_monitor(interrupted, small_dir, stop_after):
    result_df = interrupted(
        stream_prediction_monitor, "prediction_log", stop_after, repeats=True
    )
    assert_matches_statement(result_df, "stream_prediction_monitor", small_dir)


def test_monitor_deduplicates_late_records_with_compact_state(spark, tables, workspace):
    log_ids = [*range(-20_000, 50_000), -(2**63), 2**63 - 1]
    for batch_log_ids in (log_ids[::2], log_ids[::-1]):
        tables.add(
            "prediction_log",
            *[
                dict(log_id=log_id, prediction=int(log_id % 3 == 0))
                for log_id in batch_log_ids
            ],
        )
        matrix_df = stream_prediction_monitor(spark, tables.dir, workspace.root)
    positive_count = sum(log_id % 3 == 0 for log_id in log_ids)
    assert rows(matrix_df.filter("actual = 1"), "predicted", "entries") == [
        (0, len(log_ids) - positive_count),
        (1, positive_count),
    ]
    assert (
        spark.read.format("statestore")
        .load(workspace.stream_checkpoint("monitor_ranges"))
        .count()
        == 8
    )


def test_monitor_batch_writes_only_affected_id_ranges(spark, tables, workspace):
    tables.add(
        "prediction_log", *[dict(log_id=i << 15, prediction=i % 2) for i in range(50)]
    )
    stream_prediction_monitor(spark, tables.dir, workspace.root)
    tables.add(
        "prediction_log", dict(log_id=0, prediction=0), dict(log_id=1, prediction=0)
    )
    matrix_df = stream_prediction_monitor(spark, tables.dir, workspace.root)
    assert rows(matrix_df.filter("actual = 1"), "predicted", "entries") == [
        (0, 26),
        (1, 25),
    ]
    assert rows(
        spark.read.parquet(workspace.table("monitor_ranges").paths()[-1]),
        "id_range",
        "entries",
    ) == [(0, 2)]


def test_monitor_publishes_version_only_with_exactly_two_predicted_classes(
    spark, tables, workspace
):
    for prediction, expected_cells in enumerate([0, 4, 0]):
        tables.add("prediction_log", dict(prediction=prediction))
        assert (
            stream_prediction_monitor(spark, tables.dir, workspace.root).count()
            == expected_cells
        )
        assert workspace.table("monitor_held_back").read().count() == (
            expected_cells == 0
        )


def test_sales_refresh(interrupted, tables, small_dir, tmp_path):
    tables.copy(small_dir, "raw_sales")
    result_df = interrupted(
        stream_sales_refresh, "listing_pages", "sales", repeats=True
    )

    pages = read_arrow(small_dir, "listing_pages")
    is_valid = [
        {"div.facts", "div.sale"} <= set(ElementTextParser(html or "").found)
        for html in pages["html"].to_pylist()
    ]
    valid_inputs = InputTables(tmp_path / "usable")
    valid_inputs.add_file("listing_pages", pages.filter(is_valid))
    new_records = run_statement("extract_sale_records", valid_inputs.dir).to_pylist()
    refreshed_paths = {record["listing_path"] for record in new_records}
    unchanged_records = [
        row
        for row in run_statement("stored_sales", small_dir).to_pylist()
        if row["listing_path"] not in refreshed_paths
    ]
    expected = [
        (origin, row.get("row_id"), *map(row.get, SALE_FIELDS))
        for origin, records in (("new", new_records), ("stored", unchanged_records))
        for row in records
    ]
    assert_same_rows(rows(result_df), expected)


def test_housing_features_match_full_rebuild(
    interrupted, spark, tables, small_dir, tmp_path
):
    tables.copy(small_dir, "raw_sales", "gazetteer", "macro_series")
    result_df = interrupted(
        stream_housing_features, "listing_pages", "live_housing_features", repeats=True
    )

    final_sales = stream_sales_refresh(spark, small_dir).toArrow()
    rebuild_inputs = InputTables(tmp_path / "rebuild")
    rebuild_inputs.copy(small_dir, "gazetteer", "macro_series")
    rebuild_inputs.add_file(
        "raw_sales",
        final_sales.set_column(1, "row_id", pa.array(range(len(final_sales)))),
    )
    features = zip(
        *run_statement("build_housing_features", rebuild_inputs.dir)
        .to_pydict()
        .values()
    )
    expected = [
        (
            final_sales["origin"][index].as_py(),
            final_sales["row_id"][index].as_py(),
            *values,
        )
        for index, *values in features
    ]
    assert_same_rows(rows(result_df), expected)


def test_uses_latest_valid_page_even_if_cleaning_drops_its_sales(
    spark, tables, workspace
):
    tables.add(
        "raw_sales", dict(link="0-/a"), dict(link="12-/a"), dict(link="0-/b", price="1")
    )
    tables.add(
        "listing_pages",
        dict(
            fetched_at=minutes_after_base(5),
            html=build_listing_html(["5"], facts=[("Våning", "vind")]),
        ),
    )
    tables.add(
        "listing_pages",
        dict(fetched_at=minutes_after_base(1), html=build_listing_html(["late"])),
        dict(fetched_at=minutes_after_base(8), html=build_listing_html(prices=[])),
        dict(
            fetched_at=minutes_after_base(9),
            http_status=500,
            html=build_listing_html(["failed"]),
        ),
        dict(listing_path="/b", html=None),
    )
    sales_df = stream_sales_refresh(
        spark, tables.dir, workspace.root, files_per_batch=1
    )
    assert rows(sales_df, "origin", "link", "price") == [
        ("new", "0-/a", "5"),
        ("stored", "0-/b", "1"),
    ]
    features_df = stream_housing_features(
        spark, tables.dir, workspace.root, files_per_batch=1
    )
    assert rows(features_df, "origin", "link") == [("stored", "0-/b")]


def test_late_page_does_not_overwrite_daily_refresh(spark, tables, workspace, tmp_path):
    tables.add("search_pages", dict(html=build_search_html(["/a"], ["2022-11-01"])))
    tables.add(
        "listing_pages",
        dict(fetched_at=minutes_after_base(5), html=build_listing_html(["5"])),
    )
    daily_sales_refresh(spark, tables.dir, workspace.root)
    late_inputs = InputTables(tmp_path / "arrivals")
    late_inputs.add(
        "listing_pages",
        dict(fetched_at=minutes_after_base(1), html=build_listing_html(["1"])),
    )
    assert rows(
        stream_sales_refresh(spark, late_inputs.dir, workspace.root), "link", "price"
    ) == [("0-/a", "5")]
