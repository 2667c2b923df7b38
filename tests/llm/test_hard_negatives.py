import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureyard.llm import jobs, statements
from featureyard.llm.hard_negatives import hard_negatives
from featureyard.llm.rtree import Probe, RTree, Window, build_index
from featureyard.llm.shards import ShardedIndex
from featureyard.llm.vectors import quantise
from tests.llm.support import assert_matches_sql, table
from tests.support import rows


def vectors(spark, records):
    return quantise(
        table(spark, records, "vec_id bigint, label int, embedding array<double>"),
        256,
        "label",
    )


def brute_force_hard_negatives(records, anchors=None):
    quantised = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in records
    }
    for anchor in anchors or sorted(quantised):
        label, point = quantised[anchor]
        ranked = sorted(
            (-math.sumprod(*zip((0, 0), *zip(point, quantised[other][1]))), other)
            for other in quantised
        )
        positives = [
            (other, -neg_score)
            for neg_score, other in ranked
            if quantised[other][0] == label and other != anchor
        ]
        negatives = [
            (other, -neg_score)
            for neg_score, other in ranked
            if quantised[other][0] != label
        ]
        for positive, positive_score in sorted(positives[:5]):
            candidates = [
                (other, score)
                for other, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            yield from (
                (anchor, positive, rank, other, positive_score, score)
                for rank, (other, score) in enumerate(candidates[:3], 1)
            )


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.mine_hard_negatives(spark, medium_dir),
        statements.HARD_NEGATIVES,
        medium_dir,
    )


def test_persisted_index_handles_ties_skewed_labels_and_duplicate_vectors(
    spark, tmp_path
):
    rng = random.Random(1)
    records = [
        (
            (
                vec_id,
                rng.choice([0, 0, 0, 1, 2, vec_id]),
                [rng.randint(-4, 5) / 256 for _ in range(3)],
            )
            if vec_id % 3
            else (vec_id, vec_id % 2, [0.01] * 3)
        )
        for vec_id in range(-20, 380)
    ]
    quantised = vectors(spark, records)
    path = str(tmp_path / "a tree")
    build_index(
        quantised, path, segment_rows=70, leaf_rows=4, fan_out=3, segments_per_shard=2
    )
    index = ShardedIndex(spark, path)
    assert len(index.shards) == 3 and rows(hard_negatives(index, quantised)) == list(
        brute_force_hard_negatives(records)
    )
    assert (
        max(
            len(RTree.from_bytes(row.tree).ids)
            for row in spark.read.parquet(path).collect()
        )
        < 100
    )


@pytest.mark.parametrize(
    ("low", "high"), [(None, None), (20_000, 50_000), (5, 4), (10**7, None)]
)
def test_search_is_exact_and_prunes_most_leaves(low, high):
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (20_000, 2)).astype(float)
    labels = rng.integers(0, 3, 20_000)
    probe = Probe(-1, 0, np.array([300.0, -100.0]), [Window(3, 0, low, high)])
    (window,) = probe.windows
    scores = points @ probe.point
    in_range = np.flatnonzero(
        (labels != 0) & (scores >= window.low) & (scores <= window.high)
    )
    leaves_scanned = RTree.pack(np.arange(20_000), labels, points, 20, 8).search(
        [probe], same_label=False
    )
    assert (
        window.best == sorted(zip(-scores[in_range], in_range))[:3]
        and leaves_scanned < 100
    )


def test_batched_search_prunes_most_leaves():
    rng = np.random.default_rng(1)
    points = rng.integers(-500, 500, (20_000, 2)).astype(float)
    labels = rng.integers(0, 3, 20_000)
    probes = [
        Probe(i, labels[i], points[i], [Window(3, 0, None, None)]) for i in range(200)
    ]
    leaves_scanned = RTree.pack(np.arange(20_000), labels, points, 20, 8).search(
        probes, same_label=False
    )
    assert leaves_scanned < 100 * len(probes)
    for probe in probes:
        negative_ids = np.flatnonzero(labels != probe.label)
        expected_ids = negative_ids[
            np.argsort(-points[negative_ids] @ probe.point, kind="stable")[:3]
        ]
        assert [vec_id for _, vec_id in probe.windows[0].best] == expected_ids.tolist()


VECTOR_COMPONENTS = st.sampled_from(
    [*range(-3, 4)] * 4 + [2**27 + 1, -(2**45) - 1, 2**62, -(2**500)]
)
BOUNDS = (
    st.none()
    | st.integers(-12, 12)
    | st.sampled_from([-(2**63), (2**27 + 1) ** 2, 2**63 - 1])
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), VECTOR_COMPONENTS, VECTOR_COMPONENTS),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.tuples(BOUNDS, BOUNDS), max_size=3),
    st.booleans(),
)
def test_small_and_large_scores_are_exact_across_segments(entries, bounds, same_label):
    ids = np.arange(len(entries))
    labels = np.array([label for label, *_ in entries])
    points = np.array([point for _, *point in entries], float)
    probes = [
        Probe(
            i,
            labels[i],
            points[i],
            [Window(2, 0, *score_range) for score_range in bounds[i % 2 :]],
        )
        for i in ids
    ]
    for segment in np.split(ids, range(7, len(ids), 7)):
        RTree.pack(segment, labels[segment], points[segment], 2, 2).search(
            probes, same_label
        )

    for probe, (label, *point) in zip(probes, entries):
        ranked = sorted(
            (-math.sumprod(point, other_point), i)
            for i, (other_label, *other_point) in enumerate(entries)
            if i != probe.vec_id and (other_label == label) == same_label
        )
        for window, (low, high) in zip(probe.windows, bounds[probe.vec_id % 2 :]):
            in_range = [
                row
                for row in ranked
                if (low is None or -row[0] >= low) and (high is None or -row[0] <= high)
            ]
            assert window.best == in_range[:2]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, 0, [1.0, -2.0]),
        (2, 0, []),
        (3, 1, [0.0]),
        (4, 1, [0.7, -1.0, 9.0]),
        (5, 0, [1.0, -1.5]),
        (6, 0, [3e11, 0.004]),
        (7, 1, [2e11, 0.004]),
        (8, 1, [2e11]),
        (9, 2, [1e30, -3e38]),
        (10, 3, [5.0]),
    ]
    invalid_rows = [
        (1, 0, None),
        (11, 0, [1.0, None]),
        (12, 0, [math.nan]),
        (13, 1, [-math.inf]),
        (14, None, [1.0]),
    ]
    quantised = vectors(
        spark, [*valid_rows, *invalid_rows, valid_rows[3], (None, 0, [1.0])]
    )
    actual = rows(
        hard_negatives(quantised, quantised.filter("vec_id IN (1, 2, 9, 10)"))
    )
    assert actual == list(
        brute_force_hard_negatives(valid_rows, [1, 2, 9, 10])
    ) and any(row[4] > 2**53 for row in actual)


def test_raises_when_required_score_overflows_int64(spark):
    quantised = vectors(spark, [(1, 0, [1e20]), (2, 0, [1e20])])
    with pytest.raises(Exception, match="64 bits"):
        hard_negatives(quantised, quantised)


def test_handles_empty_input(spark):
    assert hard_negatives(vectors(spark, []), vectors(spark, [])).isEmpty()
