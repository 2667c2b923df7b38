import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from featureyard.llm import jaccard, jobs, statements
from featureyard.llm.jaccard import cluster_by_jaccard
from featureyard.llm.scratch import ScratchSpace
from featureyard.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    assert_matches_sql,
    create_documents_df,
    lowered,
    generate_text,
    table,
    very_long_text,
    words_of,
)
from tests.support import rows


def brute_force_jaccard_clusters(texts, width=5, percent=80):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, map(lowered, texts))
    ]
    adjacency = [
        [
            doc_id
            for doc_id, other in enumerate(shingle_sets)
            if shingles
            and 100 * len(shingles & other) >= percent * len(shingles | other)
        ]
        for shingles in shingle_sets
    ]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [
            min([root, *(roots[doc_id] for doc_id in neighbours)])
            for root, neighbours in zip(roots, adjacency)
        ]
    return [
        (doc_id, len(shingles), roots[doc_id], len(set(adjacency[doc_id]) - {doc_id}))
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.link_near_duplicates(spark, medium_dir),
        statements.NEAR_DUPLICATE_CLASSES,
        medium_dir,
    )


def test_clusters_near_duplicates_chains_and_edge_cases_with_small_group_size(spark):
    base = generate_text(0, 120)
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 40)
    texts = [
        *[mutate_text(base, seed, seed % 5) for seed in range(90)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)],
        *[f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(10, 70)],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    assert rows(
        cluster_by_jaccard(create_documents_df(spark, texts), group_size=5, buckets=8)
    ) == brute_force_jaccard_clusters(texts)


def test_dense_overlaps_with_custom_width_and_threshold(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 14)))
        for _ in range(250)
    ]
    clusters = cluster_by_jaccard(
        create_documents_df(spark, texts), width=1, percent=60, group_size=8, buckets=2
    )
    assert rows(clusters) == brute_force_jaccard_clusters(texts, 1, 60)


def test_linked_cliques_with_duplicates_and_outliers(spark):
    words = generate_text(4, 230).split()
    bases = [" ".join(words[start : start + 200]) for start in (0, 12, 30)]
    texts = [mutate_text(base, seed, seed % 4) for base in bases for seed in range(70)]
    texts += texts[::7]
    random.Random(1).shuffle(texts)
    assert rows(
        cluster_by_jaccard(create_documents_df(spark, texts), group_size=6, buckets=4)
    ) == brute_force_jaccard_clusters(texts)


@pytest.fixture
def visit_counts(monkeypatch):
    original_visit, counts = jaccard._visit, []

    def spy_visit(groups, visits, percent):
        counts.append(visits.count())
        return original_visit(groups, visits, percent)

    monkeypatch.setattr(jaccard, "_visit", spy_visit)
    return counts


def test_loose_cluster_needs_fewer_comparisons_without_link_counts(spark, visit_counts):
    texts = [
        mutate_text(generate_text(6, 200), seed, 3 if seed % 150 else 5)
        for seed in range(2400)
    ]
    docs = create_documents_df(
        spark, [*texts, very_long_text(), mutate_text(very_long_text(), 0, 9)]
    )
    clusters, clusters_with_counts = (
        cluster_by_jaccard(docs, group_size=64, count_links=enabled)
        for enabled in (False, True)
    )
    assert rows(clusters) == rows(clusters_with_counts.drop("n_links")) and rows(
        clusters
    )[-1] == (2401, 399_996, 2400)
    assert visit_counts[0] < visit_counts[1] / 5, visit_counts


def test_counts_links_in_dense_cluster_without_pairwise_group_comparisons(
    spark, visit_counts
):
    texts = [mutate_text(generate_text(5, 300), seed, 2) for seed in range(1200)]
    actual = rows(
        cluster_by_jaccard(create_documents_df(spark, texts), group_size=8),
        "component_id",
        "n_links",
    )
    assert actual == [(0, 1199)] * 1200
    assert visit_counts[0] <= 1200 / 8


@pytest.mark.parametrize("groups_per_lane", [1, 2, 256])
def test_groups_are_paired_once_unless_in_same_clique(
    spark, monkeypatch, groups_per_lane
):
    monkeypatch.setattr(jaccard, "GROUPS_PER_LANE", groups_per_lane)
    cliques = {1: 1, 2: 1, 3: 3, 4: None, 5: None}
    probes = [
        (group, clique, token) for group, clique in cliques.items() for token in (7, 8)
    ] + [(6, 6, 9)]
    probes = create_local_df(
        spark, probes, "group_id bigint, clique bigint, token bigint"
    )
    with ScratchSpace(spark) as scratch:
        pairs = rows(jaccard._pair_groups_by_token(probes, scratch))
    assert sorted(map(sorted, pairs)) == [
        list(pair) for pair in combinations(cliques, 2) if pair != (1, 2)
    ]


def test_salted_join_distributes_hot_token_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    probes = session.range(4000).selectExpr("id AS host", "7 AS token", "64 AS lanes")
    pairs = jaccard._salted_join(
        probes.filter("host < 10").withColumnRenamed("host", "guest"), probes, "token"
    )
    rows_per_task = [
        count
        for (count,) in rows(
            pairs.groupBy(F.spark_partition_id().alias("task")).count(), "count"
        )
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) < 40_000 / 3


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    docs = table(
        spark,
        [
            (-1, "a b c d e f g h"),
            (2, "a b c d e f g h i"),
            (2, "a b c d e f g h i"),
            (None, "a b c d e f g h"),
            (3, "k l m n o p q"),
            (4, "k l m n o p q r"),
        ],
    )
    assert rows(cluster_by_jaccard(docs)) == [
        (-1, 4, -1, 1),
        (2, 5, -1, 1),
        (3, 3, 3, 0),
        (4, 4, 4, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["nothing in common", "with this"]])
def test_corpora_without_near_duplicates(spark, texts):
    assert rows(
        cluster_by_jaccard(create_documents_df(spark, texts))
    ) == brute_force_jaccard_clusters(texts)
