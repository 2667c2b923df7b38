"""Exact substring deduplication (Lee et al., 2022) using a prefix-free parse, keeping each first occurrence.

Suffixes that share their first ``min_bytes`` bytes form a contiguous block in the corpus suffix array, and the
earliest in each block is the first occurrence, or *original*. All suffixes in a block have the same first trigger, so
the suffix array splits into independent groups, one per trigger, which Spark distributes across tasks.

1. Parse the corpus and shuffle each parse suffix by the closing trigger of its first phrase. Parse suffixes with the
   same phrases up to the comparison depth are equal at every byte, so only the earliest is kept. This makes
   repetitive text cheap: duplicates are combined before and during the shuffle, and are never sorted.
2. Groups left with a single parse suffix need no sorting. For the others, read the phrases from the documents, build
   the suffix arrays of the dictionary and the parse, and combine them into the corpus suffix order.
3. Join the offsets of first occurrences back to each document. Every other offset starts a duplicate.

Within a group, parse suffixes are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten,
    mix64,
    sizes_to_offsets,
    iter_chunk_slices,
    find_runs,
    make_text_udf,
)
from featureyard.llm.parcels import FAN_OUT, PackedShuffle, bucket_count
from featureyard.llm.prefix_free import (
    MIN_DEPTH,
    PrefixFreeParse,
    get_bytes_and_offsets,
)
from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.llm.tables import deduplicate_by_id, count_partitions
from featureyard.operators.joins import with_match, without_match

# Parse in chunks to bound memory use, even for a long run of one byte, where every position is a trigger.
_PARSE_CHUNK_BYTES = 1 << 18
# Sort trigger groups in small batches, since a phrase has dozens of suffixes and each is copied in memory.
_PHRASE_BATCH_SIZE = 500
_KEY_BITS = 24
_MAX_TASKS = 200_000
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_EXCERPTS_SCHEMA = "array<struct<start: int, trigger: bigint, excerpt: binary>>"
_RESULT_SCHEMA = f"struct<n_bytes: bigint, n_removed: bigint, removed_spans: {_SPANS_SCHEMA}, kept: binary>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    phrases_per_sort: int = 10_000,
    buckets: int | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document, where the two
    occurrences may overlap. Substrings never cross documents and are matched against the unmodified input, so the
    first of several identical texts is kept.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` as maximal half-open byte
    ranges, and ``kept``, which is binary because a span may end inside a character. Null is treated as empty, short
    texts are unchanged, long texts are not truncated, and an empty input returns no rows. Duplicate and missing ids
    are handled by ``deduplicate_by_id``, and other columns are ignored.

    ``phrases_per_sort``, ``buckets`` and ``fan_out`` affect only performance.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        phrases = scratch.table(
            _find_distinct_suffixes(
                texts, min_bytes, buckets or bucket_count(texts), fan_out
            )
        )
        excerpts = scratch.table(_read_ambiguous_phrases(phrases, texts, min_bytes))
        spans = _find_first_occurrences(excerpts, min_bytes, phrases_per_sort).union(
            phrases.select("doc_id", F.inline("alone"))
        )
        originals = materialize(
            spans.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )

    result = make_text_udf(partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA)(
        "text", "spans"
    )
    return (
        texts.join(originals, "doc_id", "left")
        .select("doc_id", result.alias("cut"))
        .select("doc_id", "cut.*")
    )


def _find_distinct_suffixes(
    texts: DataFrame, depth: int, buckets: int, fan_out: int
) -> DataFrame:
    """Return, per document, the byte spans of the phrases at which each distinct parse suffix first starts.

    Phrases in ``alone`` have a unique trigger, while those in ``contested`` may share theirs. A shuffle entry holds
    a key derived from the trigger, the suffix hash, ``doc_id``, the start offset, the byte count and a contested flag.
    """
    key_mask = (buckets << _KEY_BITS) - 1

    def build_entries(doc_ids: np.ndarray, batch: pa.Array) -> np.ndarray:
        chunks = [np.empty((6, 0), np.int64)]
        for parse, text_offsets in _parse_in_chunks(batch, depth):
            phrases = np.flatnonzero(parse.n_suffixes)
            text_ids = parse.texts[phrases]
            chunks.append(
                _deduplicate_entries(
                    np.stack(
                        [
                            parse.trigger_hashes(phrases) & key_mask,
                            parse.suffix_hashes(phrases),
                            doc_ids[text_ids],
                            parse.starts[phrases] - text_offsets[text_ids],
                            parse.n_suffixes[phrases],
                            np.zeros_like(phrases),
                        ]
                    )
                )
            )
        return np.hstack(chunks)

    def combine_and_salt(entries: np.ndarray, salt_factor: int) -> np.ndarray:
        """Deduplicate, then salt all but one entry per key, since one is enough to mark a trigger as contested."""
        entries = _deduplicate_entries(entries)
        to_salt = np.flatnonzero(np.diff(entries[0]) == 0) + 1
        entries[0, to_salt] ^= entries[1, to_salt] * salt_factor & key_mask
        return _sort_by_text_position(entries, 2)

    def key_by_document(entries: np.ndarray) -> np.ndarray:
        locations = _sort_by_text_position(_deduplicate_entries(entries)[2:], 0)
        return np.vstack([mix64(locations[0]) & buckets - 1, locations])

    shuffle = PackedShuffle.from_documents(
        texts, build_entries, buckets, fan_out, combine_and_salt
    ).forward(key_by_document)
    return shuffle.receive(
        _group_spans_by_document,
        f"doc_id bigint, alone {_SPANS_SCHEMA}, contested {_SPANS_SCHEMA}",
    )


def _parse_in_chunks(
    texts: pa.Array, depth: int
) -> Iterator[tuple[PrefixFreeParse, np.ndarray]]:
    """Yield each chunk's parse and the text offsets relative to it. Each suffix belongs to exactly one parse."""
    data, offsets = get_bytes_and_offsets(texts)
    for start in range(0, len(data), _PARSE_CHUNK_BYTES):
        chunk = data[start : start + _PARSE_CHUNK_BYTES + depth - 1]
        yield PrefixFreeParse(
            chunk, np.clip(offsets - start, 0, len(chunk)), depth
        ), offsets - start


def _sort_by_text_position(entries: np.ndarray, doc_field: int) -> np.ndarray:
    doc_ranks = np.unique(entries[doc_field], return_inverse=True)[1]
    return entries.take(np.argsort(doc_ranks << 32 | entries[doc_field + 1]), axis=1)


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Keep the earliest entry per key and suffix hash, sorted by key.

    All entries of a key are flagged as contested if it has several distinct suffixes or any entry was already flagged.
    """
    entries = entries.take(np.argsort(entries[0]), axis=1)
    sizes = find_runs(entries[0])[1]
    shared_key_indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
    entries[:, shared_key_indices] = entries[
        :, shared_key_indices[np.lexsort(entries[3::-1, shared_key_indices])]
    ]
    first_indices = find_runs(entries[0], entries[1])[0]
    starts, sizes = find_runs(entries[0, first_indices])
    is_contested = np.maximum.reduceat(entries[5], first_indices[starts]) | (sizes > 1)
    return np.vstack(
        [entries[:5].take(first_indices, axis=1), np.repeat(is_contested, sizes)]
    )


def _group_spans_by_document(entries: np.ndarray) -> pa.Table:
    doc_ids, starts, sizes, is_contested = _sort_by_text_position(entries[1:], 0)
    unique_doc_ids = doc_ids[find_runs(doc_ids)[0]]
    spans = np.stack([np.searchsorted(unique_doc_ids, doc_ids), starts, starts + sizes])
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "alone": _to_span_lists(
                *_merge_spans(*spans[:, is_contested == 0]), len(unique_doc_ids)
            ),
            "contested": _to_span_lists(
                *spans[:, is_contested == 1], len(unique_doc_ids)
            ),
        }
    )


def _read_ambiguous_phrases(
    phrases: DataFrame, texts: DataFrame, depth: int
) -> DataFrame:
    """Return each contested phrase's ``trigger`` and an ``excerpt`` with the bytes needed to compare its suffixes."""
    excerpts = make_text_udf(partial(_extract_excerpts, depth), _EXCERPTS_SCHEMA)(
        "text", "contested"
    )
    contested_docs = texts.join(phrases.filter(F.size("contested") > 0), "doc_id")
    return contested_docs.select("doc_id", excerpts.alias("excerpts")).select(
        "doc_id", F.inline("excerpts")
    )


def _extract_excerpts(depth: int, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Extract the excerpt and trigger hash of each span.

    Excerpts overlap and can total many times the size of their text, so they are also parsed in chunks.
    """
    (data, offsets), (flat_spans, counts) = get_bytes_and_offsets(texts), flatten(spans)
    starts, ends = (
        np.repeat(offsets[:-1], counts) + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    view = memoryview(data)
    excerpts = pa.array(
        (view[start : end + depth - 1].tobytes() for start, end in zip(starts, ends)),
        pa.binary(),
    )
    triggers = np.empty(len(excerpts), np.int64)
    for chunk in iter_chunk_slices(excerpts, _PARSE_CHUNK_BYTES):
        parse = PrefixFreeParse(*get_bytes_and_offsets(excerpts[chunk]), depth)
        triggers[chunk] = parse.trigger_hashes(np.flatnonzero(parse.n_suffixes))
    return to_list_array(
        to_struct_array(
            start=flat_spans.field("start"), trigger=triggers, excerpt=excerpts
        ),
        counts,
    )


def _find_first_occurrences(
    excerpts: DataFrame, depth: int, phrases_per_sort: int
) -> DataFrame:
    """Return the ranges ``(doc_id, start, end)`` in which the excerpts' first occurrences start.

    A trigger in common boilerplate can have more phrases than one task should sort. Such skewed groups are split into
    individual blocks of equal suffixes, whose earliest positions are aggregated map-side before the shuffle.
    """
    hot_keys = (
        excerpts.groupBy("trigger").count().filter(F.col("count") > phrases_per_sort)
    )
    n_sorts = count_partitions(excerpts.count(), phrases_per_sort)

    def sort_and_deduplicate(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("trigger")
        starts = find_runs(rows["trigger"].to_numpy())[0]
        bounds = [*starts[find_runs(starts // _PHRASE_BATCH_SIZE)[0]], len(rows)]
        return pa.concat_tables(
            _deduplicate_sorted_suffixes(rows[start:end], depth)
            for start, end in pairwise(bounds)
        )

    groups = without_match(excerpts, hot_keys, ["trigger"], excerpts).withColumn(
        "sort", F.pmod("trigger", F.lit(n_sorts))
    )
    groups = groups.repartition(min(n_sorts, _MAX_TASKS), "sort").groupBy("sort")

    shifts = F.explode(F.sequence(F.lit(0), F.length("excerpt") - depth))
    suffixes = with_match(excerpts, hot_keys, ["trigger"], excerpts).withColumn(
        "shift", shifts
    )
    blocks = suffixes.groupBy(
        "trigger", F.xxhash64(F.substring("excerpt", F.col("shift") + 1, depth))
    )
    earliest = blocks.agg(
        F.min(
            F.struct("doc_id", (F.col("start") + F.col("shift")).alias("start"))
        ).alias("first")
    )
    return groups.applyInArrow(
        sort_and_deduplicate, "doc_id bigint, start int, end int"
    ).union(earliest.select("first.*", F.col("first.start") + 1))


def _deduplicate_sorted_suffixes(excerpts: pa.Table, depth: int) -> pa.Table:
    """Sort the suffixes of complete trigger groups and keep the earliest in each block of equal suffixes."""
    excerpts = excerpts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = get_bytes_and_offsets(excerpts["excerpt"].combine_chunks())
    suffix_array = PrefixFreeParse(data, offsets, depth).suffix_array()
    block_starts = find_runs(
        sliding_window_view(data, depth)[suffix_array].view(f"S{depth}").ravel()
    )[0]
    earliest = np.sort(np.minimum.reduceat(suffix_array, block_starts))
    rows = np.searchsorted(offsets, earliest, "right") - 1
    starts = (excerpts["start"].to_numpy()[rows] + earliest - offsets[rows]).astype(
        np.int32
    )
    doc_ids = excerpts["doc_id"].to_numpy()[rows].astype(np.int64)
    return pa.table(
        list(_merge_spans(doc_ids, starts, starts + 1)), ["doc_id", "start", "end"]
    )


def _remove_duplicate_spans(
    depth: int, texts: pa.Array, originals: pa.Array
) -> pa.Array:
    """Remove the ``depth``-byte substrings that start outside the first-occurrence spans in ``originals``."""
    (data, offsets), (flat_spans, counts) = get_bytes_and_offsets(texts), flatten(
        originals
    )
    base_offsets = np.repeat(offsets[:-1], counts)
    start_limits = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    gap_starts = np.sort(
        np.concatenate(
            [[0], base_offsets + flat_spans.field("end").to_numpy(), offsets[1:]]
        )
    )[:-1]
    gap_ends = np.sort(
        np.concatenate(
            [base_offsets + flat_spans.field("start").to_numpy(), start_limits]
        )
    )
    starts = gap_starts[gap_starts < gap_ends]
    ends = gap_ends[gap_starts < gap_ends] + depth - 1
    text_ids, starts, ends = _merge_spans(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends
    )

    n_bytes = np.diff(offsets)
    n_removed = np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(n_bytes - n_removed).astype(np.int32)),
        pa.py_buffer(retained_bytes),
    ]
    return to_struct_array(
        n_bytes=n_bytes,
        n_removed=n_removed,
        removed_spans=_to_span_lists(
            text_ids, starts - offsets[text_ids], ends - offsets[text_ids], len(texts)
        ),
        kept=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
    )


def _merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. Both starts and ends must be in ascending order."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (text_ids[1:] != text_ids[:-1]) | (starts[1:] > ends[:-1])
    return text_ids[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _to_span_lists(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    spans = to_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return to_list_array(spans, np.bincount(text_ids, minlength=n_texts))
