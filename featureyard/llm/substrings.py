"""Remove passages duplicated from earlier documents, using De Bruijn graph compaction.

Each k-word window is an edge between the nodes for its first and last k - 1 words, and each document is a
walk along these edges.

1. Group edges by a short fingerprint and drop those that occur in only one document.
2. Locate each repeated edge by its position in the first document that contains it. Its *bundle* identifies the
   set of walks through it: the documents and their position offsets relative to the first.
3. A node is nonbranching if the same bundle both enters and leaves it. Self-join the edges on their nodes to
   remove these nodes, leaving one row per maximal path.
4. Join paths to walks to get the source position of every path occurrence, then verify matches by comparing
   digests of the source words. If a path's digests differ, recheck it edge by edge, so that fingerprint
   collisions cause neither false positives nor false negatives.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    to_list_array,
    to_struct_array,
    interval_mask,
    flatten,
    mix64,
    factorize,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    find_runs,
    make_text_udf,
)
from featureyard.llm.parcels import FAN_OUT, PackedShuffle, bucket_count
from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.llm.shared_windows import (
    select_and_salt_windows,
    filter_duplicate_keys,
    resalt_entries,
)
from featureyard.llm.tables import deduplicate_by_id
from featureyard.llm.words import Words

_RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, removed_spans: array<struct<start: int, end: int>>, text: string>"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    fingerprint_bits: int = 32,
    buckets: int | None = None,
) -> DataFrame:
    """Remove all words covered by a ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of
    word indices), ``kept_text`` and ``document`` (the input row, nested in a struct to avoid column name collisions).

    Windows are matched against the original input, and repeats confined to one document are kept. Texts with
    nothing to remove, including null, empty and short texts, are preserved byte for byte. Otherwise, the remaining
    passages keep their whitespace, and a full duplicate becomes empty. Long texts are not truncated, and empty
    input returns no rows. Duplicate and null IDs are handled by ``deduplicate_by_id``.

    ``fingerprint_bits`` (in addition to the bits used for bucketing) and ``buckets`` only affect performance.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        graph = scratch.table(
            _find_repeated_edges(
                texts, width, fingerprint_bits, buckets or bucket_count(texts)
            )
        )
        occurrences = scratch.table(
            _find_path_occurrences(_compact_paths(graph), graph)
        )
        checked_spans = scratch.table(_verify_matches(occurrences, texts, width))
        collisions = checked_spans.filter("NOT is_repeat")
        if not collisions.isEmpty():
            checked_spans = checked_spans.union(
                _verify_matches(
                    scratch.table(_split_into_edges(collisions)), texts, width
                )
            )
        spans = F.collect_list(F.struct("start", "n_edges")).alias("spans")
        duplicates = materialize(
            checked_spans.filter("is_repeat").groupBy("doc_id").agg(spans)
        )

    remove_spans_udf = make_text_udf(
        lambda text, spans: _remove_duplicate_spans(text, spans, width), _RESULT_SCHEMA
    )
    docs_with_spans = docs.select("doc_id", F.struct("*").alias("document")).join(
        duplicates, "doc_id", "left"
    )
    return docs_with_spans.withColumn(
        "cut", remove_spans_udf(F.col("document.text"), "spans")
    ).select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        "cut.removed_spans",
        F.coalesce("cut.text", "document.text").alias("kept_text"),
        "document",
    )


def _find_repeated_edges(
    texts: DataFrame, width: int, fingerprint_bits: int, buckets: int
) -> DataFrame:
    """Return repeated edges as ``(bundle, null, position)`` rows and their walks as ``(bundle, doc_id, shift)`` rows."""
    # In a multi-stage shuffle one edge represents all its duplicates, so a short fingerprint is not enough.
    hash_mask = (
        min((buckets << fingerprint_bits) - 1, np.iinfo(np.int64).max)
        if buckets <= FAN_OUT
        else -1
    )

    def extract_edges(doc_ids: np.ndarray, batch: pa.Array) -> np.ndarray:
        edges = Words(batch).windows(width)
        indices, salt = select_and_salt_windows(edges, doc_ids)
        return np.stack(
            [
                (edges.hashes[indices] ^ salt) & hash_mask,
                doc_ids[edges.owners[indices]],
                edges.places[indices],
            ]
        )

    def salt_hot_keys(entries: np.ndarray, reached: int) -> np.ndarray:
        if reached > 1:
            indices, salt = resalt_entries(entries, reached)
            entries = entries.take(indices, axis=1)
            entries[0] ^= salt
        return entries

    shuffle = PackedShuffle.from_documents(
        texts, extract_edges, buckets, FAN_OUT, salt_hot_keys
    )
    return shuffle.receive(_bundle_edges, "bundle bigint, doc_id bigint, place int")


def _bundle_edges(entries: np.ndarray) -> pa.Table:
    (_, doc_ids, positions), sizes = filter_duplicate_keys(entries)
    order = np.lexsort((positions, doc_ids, sizes_to_parent_indices(sizes)))
    doc_ids = doc_ids[order]
    positions = positions[order]
    offsets = sizes_to_offsets(sizes)
    first_positions = positions[offsets[:-1]]
    shifts = positions - np.repeat(first_positions, sizes)
    bundles = np.diff(sizes_to_offsets(mix64(mix64(~doc_ids) + shifts))[offsets])

    edges = np.argsort(bundles)
    representatives = edges[find_runs(bundles[edges])[0]]
    walks = ranges(offsets[representatives], sizes[representatives])
    return pa.table(
        {
            "bundle": np.concatenate(
                [
                    bundles[edges],
                    np.repeat(bundles[representatives], sizes[representatives]),
                ]
            ),
            "doc_id": pa.concat_arrays(
                [pa.nulls(len(edges), pa.int64()), pa.array(doc_ids[walks])]
            ),
            "place": np.concatenate([first_positions[edges], shifts[walks]]).astype(
                np.int32
            ),
        }
    )


def _compact_paths(graph: DataFrame) -> DataFrame:
    """Return maximal nonbranching paths as ``(bundle, node, n_edges)``. A bundle's nodes are all in one document."""
    edges = graph.filter(F.col("doc_id").isNull())
    outgoing = edges.select(
        "bundle", F.col("place").alias("node"), F.lit(True).alias("left")
    )
    incoming = edges.select(
        "bundle", (F.col("place") + 1).alias("node"), F.lit(True).alias("entered")
    )
    nodes = outgoing.join(incoming, ["bundle", "node"], "full")
    endpoints = nodes.filter(F.col("left").isNull() | F.col("entered").isNull())
    n_edges = F.lead("node").over(Window.partitionBy("bundle").orderBy("node")) - F.col(
        "node"
    )
    paths = endpoints.withColumn("n_edges", n_edges).filter(
        F.col("left") & (F.col("n_edges") > 0)
    )
    return paths.select("bundle", "node", "n_edges")


def _find_path_occurrences(paths: DataFrame, graph: DataFrame) -> DataFrame:
    """Return the ``spans`` where repeated paths occur in each document."""
    walks = graph.filter(F.col("doc_id").isNotNull()).distinct()
    start = F.col("node") + F.col("place")
    path = F.xxhash64("bundle", "node")
    span = F.struct(start.alias("start"), "n_edges", path.alias("path"))
    return (
        walks.join(paths, "bundle")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )


def _verify_matches(occurrences: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return spans that exactly match an earlier occurrence of their path (``is_repeat``), plus collision spans.

    A collision span is the first with its digest on a path whose digests differ. Salting limits the walks per path.
    """
    digest_udf = make_text_udf(
        lambda text, spans: _hash_spans(text, spans, width), "array<binary>"
    )
    hashed = texts.join(occurrences, "doc_id").select(
        "doc_id", "spans", digest_udf("text", "spans").alias("digest")
    )
    spans = hashed.select("doc_id", F.inline(F.arrays_zip("spans", "digest"))).select(
        "doc_id", "spans.*", "digest"
    )
    path_window = Window.partitionBy("path")
    spans = spans.withColumn(
        "is_disputed",
        F.min("digest").over(path_window) != F.max("digest").over(path_window),
    )
    spans = spans.withColumn(
        "is_repeat",
        F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("path", "digest")),
    )
    return spans.filter("is_repeat OR is_disputed").select(
        "doc_id", "start", "n_edges", "path", "is_repeat"
    )


def _split_into_edges(spans: DataFrame) -> DataFrame:
    """Split spans into single-edge path occurrences, grouped by document."""
    edges = spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_edges") - 1))
    )
    span = F.expr(
        "named_struct('start', start + step, 'n_edges', 1, 'path', xxhash64(path, step))"
    )
    return edges.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def _edge_ranges(
    spans: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's half-open edge range, shifted by its text's offset, and the span count per text."""
    flat_spans, counts = flatten(spans)
    starts = np.repeat(text_offsets, counts) + flat_spans.field("start").to_numpy()
    return starts, starts + flat_spans.field("n_edges").to_numpy(), counts


def _hash_spans(texts: pa.Array, spans: pa.Array, width: int) -> pa.Array:
    words = Words(texts)
    data, offsets = words.joined()
    starts, ends, counts = _edge_ranges(spans, words.offsets[:-1])
    bounds = zip(offsets[starts].tolist(), offsets[ends + width - 1].tolist())
    digests = [
        hashlib.blake2b(data[start:end], digest_size=16).digest()
        for start, end in bounds
    ]
    return to_list_array(pa.array(digests, pa.binary()), counts)


def _remove_duplicate_spans(texts: pa.Array, spans: pa.Array, width: int) -> pa.Array:
    """Return each text's word counts, removed spans and remaining text (null if nothing was removed)."""
    words = Words(texts)
    removed_mask = _removed_words(words, spans, width)
    text_indices = sizes_to_parent_indices(words.counts)
    n_removed = words.sum_by_text(removed_mask)
    starts, sizes = find_runs(text_indices, removed_mask)
    is_removed = removed_mask[starts]
    text_indices = text_indices[starts]

    removed_starts = (starts - words.offsets[text_indices])[is_removed].astype(np.int32)
    removed_spans = to_struct_array(
        start=removed_starts, end=removed_starts + sizes[is_removed].astype(np.int32)
    )
    is_kept = ~is_removed & (n_removed[text_indices] > 0)
    kept_texts = _join_passages(
        words, starts[is_kept], (starts + sizes)[is_kept], text_indices[is_kept]
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        removed_spans=to_list_array(
            removed_spans, np.bincount(text_indices[is_removed], minlength=len(texts))
        ),
        text=pa.array(kept_texts, pa.string(), mask=n_removed == 0),
    )


def _removed_words(words: Words, spans: pa.Array, width: int) -> np.ndarray:
    """Return a mask of the words to remove.

    Each text emits an edge only once, so a match applies to every occurrence of that edge in the text.
    """
    edges = words.windows(width)
    starts, ends, _ = _edge_ranges(
        spans, sizes_to_offsets(np.maximum(words.counts - width + 1, 0))[:-1]
    )
    uniques, codes = factorize(edges.hashes + edges.owners)
    is_repeat = np.zeros(len(uniques), bool)
    is_repeat[codes[interval_mask(starts, ends, len(codes))]] = True
    window_starts = (words.offsets[edges.owners] + edges.places)[is_repeat[codes]]
    return interval_mask(window_starts, window_starts + width, len(words))


def _join_passages(
    words: Words, starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
) -> list[bytes]:
    """Concatenate each text's passages, separated by the whitespace character that originally followed each one."""
    data = memoryview(words.data)
    passages = [
        data[start:end]
        for start, end in zip(words.starts[starts], words.ends[ends - 1] + 1)
    ]
    offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    return [b"".join(passages[start:end])[:-1] for start, end in pairwise(offsets)]
