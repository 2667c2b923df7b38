"""An exact Jaccard self-join on word shingles using a token-group matrix (based on Li, Yu and Koudas, 2021).

1. Apply the coarsest bound first: prune documents whose overlap with the union of all others is too small for a
   match. The rest keep only their shared shingles, and identical sets are deduplicated into one weighted member.
2. Partition similar members into groups of bounded size. Each group stores its token union and one bitmap over that
   union per member.
3. Generate candidate group pairs by prefix filtering. The matrix has one row per token and group containing it. Two
   members can match only if they share one of their rarest tokens, so only those rows are probed.
4. Verify each candidate pair, treating each member as a query. Its overlap with the other group's union bounds its
   similarity to every member of that group, so exact similarities are computed only if the bound meets the threshold.

Comparing two groups returns link counts and a spanning forest, never the matching pairs themselves. Near duplicates
that span many groups would require comparing every pair of those groups. When a lower bound proves that they all match
(see ``cliques``), their links are counted directly and their groups are compared only with groups outside the clique.

If only the clusters are needed, members already known to be connected need no comparison either. A few rounds of
random grouping connect nearly all of a looser cluster, such as pages from one template, which is then treated as a
clique.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    to_list_array,
    mix64,
    factorize,
    sizes_to_offsets,
    find_runs,
    value_counts,
    make_text_udf,
)
from featureyard.llm.cliques import (
    find_cliques,
    find_large_lsh_buckets,
    select_largest_lsh_bucket,
)
from featureyard.llm.components import connected_components
from featureyard.llm.parcels import PackedShuffle, bucket_count
from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.llm.shared_windows import (
    select_and_salt_windows,
    filter_duplicate_keys,
)
from featureyard.llm.tables import deduplicate_by_id, shuffle_partitions
from featureyard.llm.words import Windows, Words
from featureyard.operators.joins import lookup, with_match

# Start a new group when the total token count would exceed this limit, to bound memory use per comparison.
MAX_GROUP_TOKENS = 1 << 16
# Groups that probe the same token are split into salt buckets (lanes) of about this size, joined by different tasks.
GROUPS_PER_LANE = 256

_GROUP_SCHEMA = (
    "group_id bigint, clique bigint, ids array<bigint>, copies array<bigint>, sizes array<bigint>, "
    "tokens array<bigint>, bits binary"
)
_NUM_MINHASHES = 3


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_size: int = 256,
    buckets: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, linking those whose shingle sets have a Jaccard similarity of at least ``percent`` per cent.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other documents it matches directly). Other input columns are ignored.
    Counting links can take quadratic time in a large, loose cluster; set ``count_links=False`` to omit that column.

    ASCII letters are lower-cased. A text with fewer than ``width`` words is a single shingle. A null text or one with
    no words has no shingles and matches nothing. Long texts are not truncated, and an empty input produces no rows.
    Duplicate and null ids are handled by ``deduplicate_by_id``. ``group_size`` and ``buckets`` affect only performance.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 0 and at most 100 per cent, not {percent}"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    shingle_count_udf = make_text_udf(
        lambda text_batch: _count_distinct_shingles(text_batch, width), "bigint"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        shingle_counts = scratch.table(
            texts.select("doc_id", shingle_count_udf("text").alias("n_shingles"))
        )
        candidate_sets = scratch.table(
            _build_candidate_sets(
                texts, shingle_counts, width, percent, buckets or bucket_count(texts)
            )
        )
        members = candidate_sets.groupBy("set_key", "sketch").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
        token_sets = candidate_sets.select(
            F.col("doc_id").alias("node"), "n_shingles", "tokens"
        )
        bucket_members = find_large_lsh_buckets(members, group_size, scratch)
        cliques = find_cliques(bucket_members, token_sets, percent, scratch)
        if bucket_members is not None and not count_links:
            cliques = _connect_within_lsh_buckets(
                bucket_members, token_sets, cliques, percent, group_size, scratch
            )
            # The few unconnected members are compared with their entire LSH bucket, so co-locate them in the same groups.
            members_with_bucket = members.join(
                select_largest_lsh_bucket(bucket_members), ["node", "copies"], "left"
            )
            members = members_with_bucket.withColumn(
                "sketch", F.array_compact(F.array_prepend("sketch", F.col("family")))
            )
        groups = scratch.table(
            _build_groups(
                token_sets.join(members.join(cliques, "node", "left"), "node"),
                group_size,
            )
        )
        group_matches = scratch.table(
            _visit(
                groups,
                scratch.table(_find_candidate_group_pairs(groups, percent, scratch)),
                percent,
            )
        )
        matches = group_matches.unionByName(
            cliques.withColumnRenamed("clique", "parent")
        )

        roots = connected_components(
            matches.filter(F.col("parent") < F.col("node")).select("node", "parent")
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = (
            members.join(link_counts, "node", "left")
            .join(roots, "node", "left")
            .select(
                "set_key",
                F.coalesce("parent", "node").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            )
        )
        assignments = shingle_counts.join(
            lookup(
                candidate_sets.select("doc_id", "set_key"),
                clusters,
                ["set_key"],
                candidate_sets,
            ),
            "doc_id",
            "left",
        )
        output_columns = {
            "component_id": F.coalesce("root", "doc_id"),
            "n_links": F.coalesce("links", F.lit(0)),
        }
        result = assignments.withColumns(output_columns).select(
            "doc_id", "n_shingles", *output_columns
        )
        return materialize(result if count_links else result.drop("n_links"))


def _connect_within_lsh_buckets(
    bucket_members: DataFrame,
    token_sets: DataFrame,
    cliques: DataFrame,
    percent: int,
    group_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Expand cliques into large connected components by comparing random groups within each LSH bucket.

    Each round costs about ``group_size`` comparisons per member. Iteration continues while the average member is
    unconnected to more than that many others in its bucket and the previous round made progress. Any missed links are
    found later by the comparisons between groups.
    """
    roots = cliques.filter("clique < node").selectExpr("node", "clique AS parent")
    prev_unconnected = math.inf
    for iteration in count():
        assignments = bucket_members.join(roots, "node", "left").withColumn(
            "clique", F.coalesce("parent", "node")
        )
        component_sizes = assignments.groupBy("family", "n_members", "clique").count()
        (avg_unconnected,) = component_sizes.selectExpr(
            "sum(double(count) * (n_members - count)) / sum(count)"
        ).first()
        if not group_size < avg_unconnected < 0.9 * prev_unconnected:
            break
        sort_key = F.array(
            "family", F.xxhash64("node", "family", F.lit(iteration))
        ).alias("sketch")
        keyed_members = bucket_members.select(
            "node", "copies", F.lit(None).cast("bigint").alias("clique"), sort_key
        )
        groups = _as_structs(
            _build_groups(token_sets.join(keyed_members, "node"), group_size),
            "guest",
            "guest_group",
        )
        edges = _compare_group_pairs(
            groups.withColumn("host_group", F.col("guest_group")), percent
        ).filter("parent < node")
        roots = connected_components(roots.union(edges.select("node", "parent")))
        prev_unconnected = avg_unconnected
    if not iteration:
        return cliques
    large_components = with_match(
        assignments, component_sizes.filter(F.col("count") >= group_size), ["clique"]
    )
    return scratch.table(
        large_components.select("node", "clique", F.lit(0).alias("links")).distinct()
    )


def _shingles(texts: pa.Array, width: int) -> Windows:
    return Words(pc.ascii_lower(texts)).windows(width, whole_if_short=True)


def _count_distinct_shingles(texts: pa.Array, width: int) -> pa.Array:
    shingles = _shingles(texts, width)
    uniques, codes = factorize(shingles.hashes + shingles.owners)
    doc_indices = np.empty(len(uniques), np.int64)
    doc_indices[codes] = shingles.owners
    return pa.array(np.bincount(doc_indices, minlength=len(texts)))


def _build_candidate_sets(
    texts: DataFrame, shingle_counts: DataFrame, width: int, percent: int, buckets: int
) -> DataFrame:
    """Return the shared ``tokens`` of each document with enough to match. Identical sets get the same ``set_key``."""

    def emit_shingles(doc_ids: np.ndarray, text_batch: pa.Array) -> np.ndarray:
        shingles = _shingles(text_batch, width)
        selected, salt = select_and_salt_windows(shingles, doc_ids)
        return np.stack(
            [shingles.hashes[selected] ^ salt, doc_ids[shingles.owners[selected]], salt]
        )

    def partition_shared_by_doc(entries: np.ndarray) -> np.ndarray:
        (keys, doc_ids, salt), _ = filter_duplicate_keys(entries)
        return np.stack([mix64(doc_ids) & (buckets - 1), doc_ids, keys ^ salt]).take(
            np.argsort(doc_ids), axis=1
        )

    shuffle = PackedShuffle.from_documents(texts, emit_shingles, buckets).forward(
        partition_shared_by_doc
    )
    shared_tokens = shuffle.receive(
        _collect_token_sets,
        "doc_id bigint, tokens array<bigint>, digest binary, sketch array<bigint>",
    )
    n_shared = F.size("tokens").cast("bigint")
    set_key = F.when(n_shared == F.col("n_shingles"), F.hex("digest")).otherwise(
        F.col("doc_id").cast("string")
    )
    candidates = shared_tokens.join(shingle_counts, "doc_id").filter(
        100 * n_shared >= percent * F.col("n_shingles")
    )
    return candidates.select(
        "doc_id", "n_shingles", "tokens", "sketch", set_key.alias("set_key")
    )


def _collect_token_sets(entries: np.ndarray) -> pa.Table:
    _, doc_ids, tokens = entries.take(np.argsort(entries[1], kind="stable"), axis=1)
    starts, sizes = find_runs(doc_ids)
    token_sets = [
        value_counts(tokens[start:end])[0]
        for start, end in pairwise(sizes_to_offsets(sizes))
    ]
    sketches = np.stack(
        [
            np.minimum.reduceat(mix64(tokens + seed), starts)
            for seed in range(_NUM_MINHASHES)
        ],
        axis=1,
    )
    return pa.table(
        {
            "doc_id": doc_ids[starts],
            "tokens": pa.array(token_sets),
            "digest": [
                hashlib.blake2b(tokens, digest_size=16).digest()
                for tokens in token_sets
            ],
            "sketch": to_list_array(
                sketches.ravel(), np.full(len(token_sets), _NUM_MINHASHES)
            ),
        }
    )


class _Member(NamedTuple):
    node: int
    copies: int
    size: int
    tokens: np.ndarray


class _Group(NamedTuple):
    """A group's member ids, copy counts, full set sizes, token union and per-member bitmaps over that union."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, members: list[_Member]) -> _Group:
        *metadata, token_sets = zip(*members)
        union = value_counts(np.concatenate(token_sets))[0]
        token_mask = np.zeros((len(members), len(union)), bool)
        for row, tokens in zip(token_mask, token_sets):
            row[np.searchsorted(union, tokens)] = True
        return cls(*map(np.array, metadata), union, np.packbits(token_mask, axis=1))

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> _Group:
        arrays = [row[name].values.to_numpy() for name in cls._fields[:-1]]
        return cls(
            *arrays,
            np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(
                len(arrays[0]), -1
            ),
        )

    def to_row(self, clique: int | None) -> pa.RecordBatch:
        id_fields = {"group_id": self.ids[0], "clique": pa.scalar(clique, pa.int64())}
        row = {**id_fields, **self._asdict(), "bits": self.bits.tobytes()}
        return pa.record_batch({name: [value] for name, value in row.items()})

    def holds(self) -> np.ndarray:
        """Unpack the bitmaps into a boolean matrix of shape (members, tokens)."""
        return np.unpackbits(self.bits, axis=1, count=len(self.tokens)).view(bool)


def _build_groups(members: DataFrame, group_size: int) -> DataFrame:
    """Sort members by clique and MinHash sketch, then group them. Range partitioning splits up large LSH buckets."""

    def split_into_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group = []
        n_tokens = 0
        group_bucket = None
        group_clique = None
        for batch in batches:
            metadata = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("clique", "sketch", "node", "copies", "n_shingles")
                )
            )
            for (clique, sketch, *member), tokens in zip(metadata, batch["tokens"]):
                is_full = (
                    len(group) == group_size
                    or n_tokens + len(tokens) > MAX_GROUP_TOKENS
                )
                if group and (
                    is_full or (sketch[0], clique) != (group_bucket, group_clique)
                ):
                    yield _Group.of(group).to_row(group_clique)
                    group, n_tokens = [], 0
                group.append(_Member(*member, tokens.values.to_numpy()))
                n_tokens = n_tokens + len(tokens)
                group_bucket = sketch[0]
                group_clique = clique
        if group:
            yield _Group.of(group).to_row(group_clique)

    sort_keys = "clique", "sketch", "node"
    return (
        members.drop("set_key")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(split_into_groups, _GROUP_SCHEMA)
    )


def _find_candidate_group_pairs(
    groups: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return group pairs ``(guest, host)``, including self-pairs, that may contain a link not counted by a clique."""
    matrix = groups.select("group_id", F.explode("tokens").alias("token"))
    token_frequencies = (
        matrix.groupBy("token")
        .agg(F.count("*").alias("n_groups"))
        .filter(F.col("n_groups") > 1)
    )
    shared_tokens = lookup(matrix, token_frequencies, ["token"]).filter(
        F.col("n_groups").isNotNull()
    )
    shared_by_group = shared_tokens.groupBy("group_id").agg(
        F.collect_list(F.struct("token", "n_groups")).alias("crossing")
    )

    def select_probe_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["group"], batch["crossing"])
            probes = [
                _prefix_filter_tokens(_Group.from_row(row), tokens.values, percent)
                for row, tokens in pairs
            ]
            yield batch.select(["group_id", "clique"]).append_column(
                "probes", pa.array(probes, pa.list_(pa.int64()))
            )

    probes = groups.select(
        "group_id", "clique", F.struct(*_Group._fields).alias("group")
    ).join(shared_by_group, "group_id")
    probes = materialize(
        probes.mapInArrow(
            select_probe_tokens, "group_id bigint, clique bigint, probes array<bigint>"
        )
    )
    cross_group_pairs = _pair_groups_by_token(
        probes.select("group_id", "clique", F.explode("probes").alias("token")), scratch
    )
    return cross_group_pairs.union(
        groups.filter(F.col("clique").isNull() & (F.size("ids") > 1)).select(
            "group_id", "group_id"
        )
    )


def _pair_groups_by_token(probes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the distinct pairs of groups that share a probe token. The joins never produce pairs within a clique."""
    n_salts = F.ceil(F.count("*") / GROUPS_PER_LANE).alias("lanes")
    skewed_tokens = scratch.table(
        probes.groupBy("token").agg(n_salts).filter(F.col("lanes") > 1)
    )
    probes = lookup(probes, skewed_tokens, ["token"]).fillna(1, ["lanes"])

    left, right = (
        probes.toDF(side, f"{side}_clique", "token", "lanes")
        for side in ("guest", "host")
    )
    is_canonical_pair = F.col("host_clique").isNotNull() | (
        F.col("guest") < F.col("host")
    )
    non_clique_pairs = _salted_join(
        left.filter(F.col("guest_clique").isNull()), right, "token"
    ).filter(is_canonical_pair)
    token_cliques = right.select("token", "host_clique").dropna().distinct()
    cross_clique_probes = left.join(token_cliques, "token").filter(
        F.col("guest_clique") < F.col("host_clique")
    )
    cross_clique_pairs = _salted_join(
        cross_clique_probes, right, "token", "host_clique"
    )
    return (
        non_clique_pairs.select("guest", "host")
        .union(cross_clique_pairs.select("guest", "host"))
        .distinct()
    )


def _salted_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Join on ``join_keys``, salting ``right`` into ``lanes`` buckets per token and replicating ``left`` to each.

    A frequent token produces many pairs from few input rows, so AQE's size-based skew handling would not split it.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted_right = right.withColumn("lane", F.pmod(F.xxhash64("host"), "lanes")).drop(
        "lanes"
    )
    return left.withColumn("lane", all_salts).join(salted_right, [*join_keys, "lane"])


def _prefix_filter_tokens(
    group: _Group, shared_tokens: pa.StructArray, percent: int
) -> np.ndarray:
    """Return the tokens that are in some member's rarest-first prefix and also occur in other groups.

    A member with ``n`` tokens shares at least ``ceil(t n)`` with any match, so their rarest common token is among its
    ``n - ceil(t n) + 1`` rarest. Tokens unique to the document sort first.
    """
    n_groups = np.ones(len(group.tokens), np.int64)
    n_groups[np.searchsorted(group.tokens, shared_tokens.field("token").to_numpy())] = (
        shared_tokens.field("n_groups").to_numpy()
    )
    order = np.argsort(n_groups, kind="stable")
    token_mask = group.holds()[:, order]
    min_overlap = -(-percent * group.sizes // 100)
    in_prefix = (
        token_mask.cumsum(axis=1, dtype=np.int32)
        <= (token_mask.sum(axis=1) - min_overlap + 1)[:, None]
    )
    return group.tokens[order][
        (token_mask & in_prefix).any(axis=0) & (n_groups[order] > 1)
    ]


def _visit(groups: DataFrame, visits: DataFrame, percent: int) -> DataFrame:
    """Compare the group pairs in ``visits``, returning each matched member's link count and component root per pair."""
    for side in ("guest", "host"):
        visits = visits.join(_as_structs(groups, side, f"{side}_group"), side)
    return _compare_group_pairs(
        visits.repartition(shuffle_partitions(visits), "guest", "host"), percent
    )


def _compare_group_pairs(visits: DataFrame, percent: int) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                map(_Group.from_row, batch["guest_group"]),
                map(_Group.from_row, batch["host_group"]),
            )
            matches = np.concatenate(
                [_open(left, right, percent) for left, right in pairs], axis=1
            )
            yield pa.record_batch(list(matches), names=["node", "parent", "links"])

    return visits.mapInArrow(
        compare_batches, "node bigint, parent bigint, links bigint"
    )


def _as_structs(groups: DataFrame, key: str, name: str) -> DataFrame:
    return groups.select(
        F.col("group_id").alias(key), F.struct(*_Group._fields).alias(name)
    )


def _open(left: _Group, right: _Group, percent: int) -> np.ndarray:
    _, left_indices, right_indices = np.intersect1d(
        left.tokens, right.tokens, assume_unique=True, return_indices=True
    )
    queries, query_tokens = _filter_candidate_members(
        left, left_indices, right, percent
    )
    if not len(queries):
        return np.empty((3, 0), np.int64)
    targets, target_tokens = _filter_candidate_members(
        right, right_indices, left, percent
    )

    exact_dtype = np.float32 if len(left_indices) < 1 << 24 else np.float64
    overlap = (
        query_tokens.astype(exact_dtype) @ target_tokens.astype(exact_dtype).T
    ).astype(np.int64)
    union = left.sizes[queries, None] + right.sizes[targets] - overlap
    adjacency = 100 * overlap >= percent * union
    query_roots, target_roots = _min_connected_ids(
        adjacency, left.ids[queries], right.ids[targets]
    )

    adjacency &= left.ids[queries, None] != right.ids[targets]
    matches = np.stack(
        [left.ids[queries], query_roots, adjacency @ right.copies[targets]]
    )
    if left.ids[0] != right.ids[0]:
        matches = np.hstack(
            [
                matches,
                np.stack(
                    [right.ids[targets], target_roots, left.copies[queries] @ adjacency]
                ),
            ]
        )
    return matches[:, matches[2] > 0]


def _filter_candidate_members(
    group: _Group, common_indices: np.ndarray, other: _Group, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and common-token masks of members that overlap the union of ``other`` enough to match."""
    token_mask = group.holds()[:, common_indices]
    overlap = token_mask.sum(axis=1)
    min_union = group.sizes + np.maximum(other.sizes.min() - overlap, 0)
    members = np.flatnonzero(100 * overlap >= percent * min_union)
    return members, token_mask[members]


def _min_connected_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest id in each node's connected component, for both sides of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
