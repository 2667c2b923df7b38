"""Detect large cliques of provably similar sets, so that their pairwise comparisons can be skipped.

Given a centroid of ``n`` tokens, two sets that are missing ``l1`` and ``l2`` of them and have ``a1`` and ``a2`` extra
tokens have a Jaccard similarity of at least ``(n - l1 - l2) / (n + a1 + a2)``. This meets the threshold ``t`` if
``l + t a <= (1 - t) n / 2`` holds for each set, so all sets within that distance of a centroid form a clique.

The bound holds for any centroid, so the choice of centroids affects only how many comparisons are saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.scratch import ScratchSpace
from featureyard.operators.joins import lookup
from featureyard.session import create_local_df

# Approximate number of members sampled from an LSH bucket to compute its centroid.
_CENTROID_SAMPLE_SIZE = 64


def find_large_lsh_buckets(
    members: DataFrame, size_threshold: int, scratch: ScratchSpace
) -> DataFrame | None:
    """Return ``(node, copies, family, n_members)`` for LSH buckets with more than ``size_threshold`` members.

    Each MinHash in ``sketch`` is a bucket key (``family``). Returns None if no bucket is large enough.
    """
    memberships = members.select("node", "copies", F.explode("sketch").alias("family"))
    bucket_sizes = memberships.groupBy("family").agg(F.count("*").alias("n_members"))
    large_buckets = scratch.table(
        bucket_sizes.filter(F.col("n_members") > size_threshold)
    )
    if large_buckets.isEmpty():
        return None
    return scratch.table(
        lookup(memberships, large_buckets, ["family"]).filter(
            F.col("n_members").isNotNull()
        )
    )


def select_largest_lsh_bucket(bucket_members: DataFrame) -> DataFrame:
    return bucket_members.groupBy("node", "copies").agg(
        F.max(F.struct("n_members", "family"))["family"].alias("family")
    )


def find_cliques(
    bucket_members: DataFrame | None,
    token_sets: DataFrame,
    percent: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(node, clique, links)`` for each clique member, where ``clique`` is the clique's smallest node id.

    ``bucket_members`` comes from ``find_large_lsh_buckets`` and ``token_sets`` has ``(node, n_shingles, tokens)``.
    Each member is compared with the centroid of its largest LSH bucket. ``links`` is the sum of ``copies`` over the
    clique's other members.
    """
    if bucket_members is None:
        return create_local_df(
            token_sets.sparkSession, [], "node bigint, clique bigint, links bigint"
        )
    centroids = scratch.table(_compute_centroids(bucket_members, token_sets))
    assignments = select_largest_lsh_bucket(bucket_members)
    candidates = lookup(
        token_sets.join(assignments, "node"),
        centroids,
        ["family"],
        keys_like=assignments,
    )
    clique_members = scratch.table(_filter_near_centroid(candidates, percent))
    totals = clique_members.groupBy("centre_key").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return scratch.table(
        lookup(clique_members, totals, ["centre_key"]).select(
            "node", "clique", link_count
        )
    )


def _compute_centroids(bucket_members: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Compute each LSH bucket's centroid: the tokens that occur in most of its sampled members.

    Buckets of near duplicates of the same text produce the same centroid.
    """
    sample = bucket_members.filter(
        F.pmod(F.xxhash64("node"), "n_members") < _CENTROID_SAMPLE_SIZE
    ).join(token_sets, "node")
    sample_tokens = sample.select(
        "family", "n_members", F.explode("tokens").alias("token")
    )
    token_counts = sample_tokens.groupBy(*sample_tokens.columns).count()
    majority_tokens = token_counts.filter(
        2 * F.col("count") > F.least("n_members", F.lit(_CENTROID_SAMPLE_SIZE))
    )
    return majority_tokens.groupBy("family").agg(
        F.sort_array(F.collect_list("token")).alias("centre")
    )


def _filter_near_centroid(candidates: DataFrame, percent: int) -> DataFrame:
    centroid_size = F.size("centre").cast("bigint")
    n_common = F.size(F.array_intersect("tokens", "centre"))
    n_missing = centroid_size - n_common
    n_extra = F.col("n_shingles") - n_common
    is_close = (
        2 * (100 * n_missing + percent * n_extra) <= (100 - percent) * centroid_size
    )
    return candidates.filter(is_close).select(
        "node", "copies", F.xxhash64("centre").alias("centre_key")
    )
