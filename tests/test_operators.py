"""Tests for the generic operators, compared with plain Python, NumPy and pandas."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featureyard.operators import metrics, profiles
from featureyard.operators.columns import conform_to_schema, pack_texts, unpack_texts
from featureyard.operators.encoding import ordinal_encode
from featureyard.operators.neighbours import NeighbourIndex
from featureyard.operators.ordering import number_rows, running_total, top_categories
from featureyard.operators.splits import OrderedSplit
from featureyard.operators.timeseries import monthly_series
from featureyard.session import create_local_df
from featureyard.sources.files import Folder
from tests import brute_force
from tests.support import assert_same_rows, collect_column, rows


def test_rows_are_numbered_across_partitions_and_within_groups(spark):
    df = spark.range(3000, numPartitions=5).select(
        (F.col("id") * 7919 % 3001).alias("key")
    )
    df = df.withColumn("side", F.when(F.col("key") % 10 == 0, "rare").otherwise("hot"))
    assert collect_column(number_rows(df, ["key"], "n"), "n") == list(range(1, 3001))
    numbered_df = number_rows(df, ["key"], "n", within="side")
    for group_key in ("rare", "hot"):
        row_numbers = collect_column(numbered_df.where(F.col("side") == group_key), "n")
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_running_totals_carry_across_partitions(spark):
    df = spark.range(2000, numPartitions=3).withColumn("amount", F.col("id") % 7)
    assert (
        collect_column(running_total(df, ["id"], "amount", "total"), "total")
        == np.cumsum(np.arange(2000) % 7).tolist()
    )


def test_top_categories_break_ties_by_name_including_at_limit(spark):
    df = create_local_df(spark, zip("zzzbbaaBBc"), "name string")
    assert rows(top_categories(df, "name", 3), "place", "name", "count") == [
        (1, "z", 3),
        (2, "B", 2),
        (3, "a", 2),
    ]


@pytest.mark.parametrize(
    ("count", "folds"),
    [(1, [None]), (3, [0, 1, None]), (11, [0, 0, 1, 1, 2, 2, 3, 4, None, None, None])],
)
def test_ordered_split_rounds_test_size_up_and_puts_larger_folds_first(
    spark, count, folds
):
    numbered_df = number_rows(spark.range(-5, 10 * count - 5, 10), ["id"], "row_no")
    split_df = OrderedSplit.of(numbered_df, "id").assign(numbered_df)
    assert collect_column(split_df, "fold") == folds
    assert collect_column(split_df, "split_name") == [
        "test" if fold is None else "train" for fold in folds
    ]


def test_conform_to_schema_reorders_adds_casts_and_drops_columns(spark):
    df = create_local_df(spark, [("7", "x", "extra")], "b string, c string, d string")
    assert rows(conform_to_schema(df, "a date, b int, c int")) == [(None, 7, None)]


def test_monthly_series_matches_pandas_resample(spark):
    observed = [
        (date(2022, 9, 21), 1.5),
        (date(2022, 9, 1), 2.0),
        (date(2022, 11, 30), 2.5),
        (date(2024, 3, 2), -1.0),
    ]
    df = create_local_df(
        spark,
        [("a", *row) for row in observed] + [("b", date(2020, 1, 9), 4.0)],
        "k string, d date, v double",
    )
    monthly_df = monthly_series(df, ["k"], "d", F.col("v"))
    daily_values = pd.Series({pd.Timestamp(day): value for day, value in observed})
    expected = daily_values.resample("MS").mean().interpolate("time")
    assert_same_rows(
        rows(monthly_df.where("k = 'a'"), "month_start", "month_value", "month_change"),
        zip(expected.index.date, expected, expected.diff().fillna(0)),
    )
    assert rows(monthly_df.where("k = 'b'")) == [("b", date(2020, 1, 1), 1, 4.0, 0.0)]


def test_profile_matches_numpy(spark):
    values = np.random.default_rng(1).integers(0, 400, 1002).astype(float)
    values[:334] = 7
    records = [(value, None, None, "x") for value in values] + [
        (math.nan, 5, None, None)
    ]
    profile_df = profiles.profile_table(
        create_local_df(
            spark, records, "many double, one int, none double, name string"
        )
    )
    assert_same_rows(
        rows(profile_df),
        [
            (
                "many",
                "number",
                1002,
                1,
                values.mean(),
                values.std(ddof=1),
                *np.percentile(values, [0, 25, 50, 75, 100]),
            ),
            ("one", "number", 1, 1002, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("none", "number", 0, 1003, *[None] * 7),
            ("name", "text", 1002, 1, *[None] * 7),
        ],
    )


def test_distribution_requires_two_distinct_values_and_puts_max_in_last_bin(spark):
    assert profiles.distribution(
        create_local_df(spark, [(1,), (1,)], "x double"), "x", 4
    ).isEmpty()
    histogram_df = profiles.distribution(
        create_local_df(spark, [(0,), (2,), (8,)], "x double"), "x", 4
    )
    assert collect_column(histogram_df, "count") == [1, 1, 0, 1]


def test_regression_metrics_exclude_zero_labels_from_mape(spark):
    records = [
        ("a", 100, 110),
        ("a", 200, 180),
        ("a", 0, 0),
        ("a", 5, None),
        ("b", 0, 3),
        ("b", 0, 3),
    ]
    result_df = metrics.regression_metrics(
        create_local_df(spark, records, "k string, y double, p double"), "y", "p", ["k"]
    )
    assert_same_rows(
        rows(result_df),
        [
            ("a", 3, 1, 10.0, math.sqrt(500 / 3), 0.1, 1 - 500 / 20_000),
            ("b", 2, 2, 3.0, 3.0, None, None),
        ],
    )


def test_class_absent_from_labels_gets_confusion_matrix_entries_and_zero_scores(spark):
    df = create_local_df(
        spark, [(1, 0, 0), (1, 0, 0), (1, 0, 2), (1, None, 5)], "v int, y int, p int"
    )
    counts_df = metrics.outcome_counts(df, "y", "p", ["v"])
    assert rows(metrics.confusion_matrix(counts_df, ["v"])) == [
        (1, 0, 0, 2),
        (1, 0, 2, 1),
        (1, 2, 0, 0),
        (1, 2, 2, 0),
    ]
    assert_same_rows(
        rows(metrics.classification_report(counts_df, ["v"])),
        [
            (1, "0", 3, 1.0, 2 / 3, 0.8, 2 / 3),
            (1, "2", 0, 0.0, 0.0, 0.0, 2 / 3),
            (1, "macro", 3, 0.5, 1 / 3, 0.4, 2 / 3),
            (1, "weighted", 3, 1.0, 2 / 3, 0.8, 2 / 3),
        ],
    )


def test_ordinal_encode_preserves_sort_order_of_each_type(spark):
    records = [
        (1, 10.0, "b", 2**60 + 1),
        (2, -0.0, "", 2**60),
        (3, 0.0, "B", None),
        (4, math.nan, None, 5),
        (5, 9.0, "b", 5),
    ]
    encoded_df = ordinal_encode(
        create_local_df(spark, records, "id int, x double, s string, n bigint"),
        {name: name for name in "xsn"},
    )
    assert rows(encoded_df) == [
        (1, 2, 2, 2),
        (2, 0, 0, 1),
        (3, 0, 1, None),
        (4, None, None, 0),
        (5, 1, 2, 0),
    ]


@pytest.fixture(scope="module")
def cloud():
    """Return points on a coarse grid, so many distances tie. A third are identical, and one is an outlier."""
    points = np.random.default_rng(3).integers(0, 9, (1500, 3)) / 10
    points[::3] = 0.4
    points[7] = 1e6
    return points


def _create_points_df(spark, points):
    return create_local_df(
        spark,
        [(i, *point, i % 3) for i, point in enumerate(points)],
        "id int, x double, y double, z double, c int",
    )


@pytest.mark.parametrize(
    ("k", "cell_rows", "block_rows"), [(5, 16, 10), (70, 16, 1000), (5, 10_000, 200)]
)
def test_neighbour_search_is_exact_regardless_of_cell_and_block_size(
    spark, cloud, k, cell_rows, block_rows
):
    queries = np.concatenate([cloud[:200], cloud[:100] + 0.05, [[-50, 0, 3]]])
    index = NeighbourIndex.build(
        _create_points_df(spark, cloud), "xyz", "id", "c", k, cell_rows, block_rows
    )
    actual = collect_column(
        index.search(_create_points_df(spark, queries)), "neighbours.id"
    )
    assert actual == [
        brute_force.find_nearest_neighbors(point, cloud, np.arange(len(cloud)), k)
        for point in queries
    ]


def test_saved_index_is_exact_and_prunes_partitions_for_small_queries(
    spark, cloud, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    NeighbourIndex.build(
        _create_points_df(spark, cloud), "xyz", "id", "c", 5, cell_rows=16
    ).save(folder)

    def assert_matches_brute_force(queries):
        actual = collect_column(
            NeighbourIndex.load(folder).search(_create_points_df(spark, queries)),
            "neighbours.id",
        )
        assert actual == [
            brute_force.find_nearest_neighbors(point, cloud, np.arange(len(cloud)), 5)
            for point in queries
        ]

    assert_matches_brute_force(cloud[:150] + 0.03)
    origin = np.zeros((1, 3))
    _, nearby_cells = NeighbourIndex.load(folder).cells.within(
        origin, np.array([0.3**2])
    )
    pruned_files = [
        file
        for file in tmp_path.glob("examples/*/*.parquet")
        if int(file.parent.name[5:]) not in nearby_cells
    ]
    assert len(pruned_files) > 4 * len(nearby_cells)
    for file in pruned_files:
        # Corrupt the file so that any read of this cell's partition fails.
        file.write_bytes(b"not Parquet")
    assert_matches_brute_force(origin)


def test_approximate_neighbour_distances_are_within_tolerance(spark):
    points = np.random.default_rng(4).normal(size=(900, 3))
    points_df = _create_points_df(spark, points)
    index = NeighbourIndex.build(points_df, "xyz", "id", "c", 5, cell_rows=16)
    approx_distances = np.array(
        collect_column(index.search(points_df, 0.5), "neighbours.distance")
    )
    exact_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, :5]
    assert np.all(approx_distances >= exact_distances - 1e-9) and np.all(
        approx_distances <= 1.5 * exact_distances + 1e-9
    )
    assert np.any(approx_distances > exact_distances + 1e-9)


def test_pack_and_unpack_texts_round_trip(spark):
    # Synthetic strings that include the control characters used by the packing format.
    texts = [None, "", " å;\n", "\x1f", "\x1b", "\x1bs", "\x1be", "\x1b\x1fs\x1bes"]
    pairs = [(left, right) for left in texts for right in texts]
    packed_df = pack_texts(
        create_local_df(spark, pairs, "a string, b string"), ["a", "b"]
    )
    assert (
        len(packed_df.columns) == 1
        and unpack_texts(packed_df, ["a", "b"]).collect() == pairs
    )
