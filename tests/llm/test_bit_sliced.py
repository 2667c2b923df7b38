import math
import random

import pytest

from featureyard.llm import jobs, statements
from featureyard.llm.bit_sliced import build_index, search
from featureyard.llm.vectors import quantise
from tests.llm.support import assert_matches_sql, get_query_plan, table
from tests.support import rows


def vectors(spark, embeddings):
    return quantise(
        table(spark, embeddings, "vec_id bigint, embedding array<double>"), 64
    )


def brute_force_top_k(embeddings, k):
    quantised = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in embeddings
    }
    for query_id, query in sorted(quantised.items()):
        candidate_ids = quantised.keys() - {query_id}
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, quantised[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, medium_dir), statements.NEAREST_VECTORS, medium_dir
    )


def test_breaks_ties_across_segments_by_lowest_id(spark, tmp_path, capsys):
    rng = random.Random(1)
    embeddings = [
        (vec_id, rng.choices([-0.03, -0.001, 0.0, 0.02], k=3))
        for vec_id in range(-20, 280)
    ]
    quantised_df = vectors(spark, embeddings)
    index = build_index(
        quantised_df, f"{tmp_path}/index", segment_rows=80, segments_per_shard=2
    )
    hits_df = search(index, quantised_df, k=7, block_rows=150)
    assert rows(hits_df) == list(brute_force_top_k(embeddings, 7))
    assert not any(
        term in get_query_plan(hits_df, capsys)
        for term in ("Cartesian", "Broadcast", "slices")
    )


def test_handles_segments_larger_than_strip_size(spark, tmp_path):
    rng = random.Random(2)
    embeddings = [
        (vec_id, [rng.gauss(0, 3) for _ in range(2)]) for vec_id in range(2200)
    ]
    quantised_df = vectors(spark, embeddings)
    query = [math.floor(64 * x) for x in embeddings[0][1]]
    ranked = sorted(
        (-sum(a * math.floor(64 * x) for a, x in zip(query, vector)), vec_id)
        for vec_id, vector in embeddings[1:]
    )
    hits_df = search(
        build_index(quantised_df, f"{tmp_path}/index"),
        quantised_df.filter("vec_id = 0"),
        k=500,
    )
    assert rows(hits_df) == [
        (0, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(ranked[:500], 1)
    ]


def test_handles_edge_case_and_invalid_vectors(spark, tmp_path):
    valid = [
        (1, [1.0, -2.0]),
        (2, []),
        (3, [-1e6, 3e6, 5.0]),
        (4, [0.0]),
        (5, [2e7, 1e7]),
        (20, [3e7, 0.0]),
    ]
    invalid = [
        (1, None),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    quantised_df = vectors(spark, [*valid, *invalid, valid[0]])
    assert rows(
        search(build_index(quantised_df, f"{tmp_path}/index"), quantised_df)
    ) == list(brute_force_top_k(valid, 20))


def test_raises_only_when_top_k_score_or_component_overflows_int64(spark, tmp_path):
    embeddings = [(1, [1e15]), (2, [-1e15]), (3, [1.0]), (4, [-2.0])]
    quantised_df = vectors(spark, embeddings)
    index = build_index(
        quantised_df, f"{tmp_path}/index", segment_rows=1, segments_per_shard=1
    )
    assert rows(search(index, quantised_df, k=2)) == list(
        brute_force_top_k(embeddings, 2)
    )
    with pytest.raises(Exception, match="inner product .* 64 bits"):
        search(index, quantised_df, k=3).collect()
    with pytest.raises(Exception, match="component .* 64 bits"):
        build_index(vectors(spark, [(1, [1e30])]), f"{tmp_path}/huge")


def test_returns_no_hits_for_empty_inputs_or_single_vector(spark, tmp_path):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [0.5])])
    for i, (indexed_df, queries_df) in enumerate(
        [(empty_df, single_df), (single_df, empty_df), (single_df, single_df)]
    ):
        assert search(build_index(indexed_df, f"{tmp_path}/{i}"), queries_df).isEmpty()
