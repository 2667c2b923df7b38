"""Byte-level BPE tokenization of a corpus, with long texts split into overlapping chunks and encoded in parallel.

The split pattern has no lookbehind. Once two pre-tokenizations of a text agree on one boundary, they therefore agree
on all later ones, and a pre-tokenization that starts at an arbitrary offset synchronizes within a few characters.
Chunks are thus pre-tokenized independently and merged at the first common boundary in their overlap. If there is
none, because a pre-token is longer than the overlap, the chunks are concatenated and pre-tokenized again.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureyard.llm.arrays import sizes_to_offsets, make_text_udf
from featureyard.llm.byte_pairs import BytePairEncoder
from featureyard.llm.pre_tokens import PreTokenizer, tiktoken_splitter
from featureyard.llm.tables import deduplicate_by_id, shuffle_partitions

# Pre-tokenization that starts mid-text can produce incorrect boundaries only before this character offset.
_SYNC_THRESHOLD = 4
_PRE_TOKENIZED_SCHEMA = (
    "struct<lengths: array<int>, head: array<int>, tail: array<int>, ends: array<int>>"
)
_DECODE_BATCH_ROWS = 256


def encode_documents(
    docs: DataFrame,
    vocabulary: BytePairEncoder,
    chunk_chars: int = 32768,
    overlap: int = 128,
) -> DataFrame:
    """Tokenize each document into one row with its ``doc_id`` and token ``ids``, without special tokens.

    The ids do not depend on ``chunk_chars`` or ``overlap``. Single-chunk texts skip the merge and its shuffles.
    Null text is treated as empty and yields no ids. Duplicate and null ids are handled by ``deduplicate_by_id``,
    other columns are ignored, and empty input returns no rows.
    """
    if not _SYNC_THRESHOLD <= overlap <= chunk_chars:
        raise ValueError(
            f"The overlap must be at least {_SYNC_THRESHOLD} characters and at most a chunk"
        )
    texts = deduplicate_by_id(
        docs.select(
            "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
        )
    )
    splitter = tiktoken_splitter()
    encode_udf = make_text_udf(
        lambda text, lengths: vocabulary.encode(_pre_tokenize(text, lengths, splitter)),
        "array<int>",
    )
    is_single_chunk = F.octet_length("text") <= chunk_chars

    segments = _merge_chunks(
        _pre_tokenize_chunks(texts.filter(~is_single_chunk), chunk_chars, overlap),
        chunk_chars,
    )
    segments = segments.repartition(shuffle_partitions(docs), "doc_id", "stretch_no")
    encoded = segments.select(
        "doc_id",
        F.struct("stretch_no", encode_udf("text", "lengths").alias("ids")).alias(
            "part"
        ),
    )
    long_docs = encoded.groupBy("doc_id").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids")
    )
    short_docs = texts.filter(is_single_chunk).select(
        "doc_id", encode_udf("text", F.lit(None).cast("array<int>")).alias("ids")
    )
    return short_docs.unionByName(long_docs)


def decode(ids: Column | str, vocabulary: BytePairEncoder) -> Column:
    """Decode token ids to raw bytes, which may not be valid UTF-8. Return null for a null list or an unknown id."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                vocabulary.decode(id_lists[start : start + _DECODE_BATCH_ROWS])
                for start in starts
            ]
        )

    return F.arrow_udf(decode_batch, "binary")(ids)


def _pre_tokenize_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return one row per chunk with its pre-token ``lengths`` and the boundaries in its head and tail overlaps.

    A segment may end only at ``ends``, which excludes boundaries after whitespace because the way whitespace splits
    depends on the text that follows it.
    """
    splitter = tiktoken_splitter()

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                [
                    text[start : start + chunk_chars + overlap]
                    for start in range(0, len(text), chunk_chars)
                ]
                for text in batch.to_pylist()
            ]
        )

    def find_boundaries(chunks: pa.Array) -> pa.Array:
        results = []
        for chunk, pattern in zip(chunks.to_pylist(), splitter.patterns(chunks)):
            lengths = np.int32([len(pre_token) for pre_token in pattern.findall(chunk)])
            # Truncation at the end of the chunk may have changed how the last two pre-tokens split.
            stable = sizes_to_offsets(lengths)[:-2].astype(np.int32)
            head, tail = (
                stable[stable < overlap],
                stable[stable >= chunk_chars] - chunk_chars,
            )
            ends = [
                boundary
                for boundary in tail
                if not chunk[chunk_chars + boundary - 1].isspace()
            ]
            results.append(
                {"lengths": lengths, "head": head, "tail": tail, "ends": ends}
            )
        return pa.array(
            results, pa.struct(dict.fromkeys(results[0], pa.list_(pa.int32())))
        )

    chunks = texts.select(
        "doc_id",
        make_text_udf(split_into_chunks, "array<string>")("text").alias("chunks"),
    )
    chunks = chunks.select("doc_id", F.posexplode("chunks").alias("chunk_no", "text"))
    repartitioned = chunks.repartition(shuffle_partitions(texts), "doc_id", "chunk_no")
    return repartitioned.withColumn(
        "reading", make_text_udf(find_boundaries, _PRE_TOKENIZED_SCHEMA)("text")
    ).select(*repartitioned.columns, "reading.*")


def _merge_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Merge chunks into segments delimited by common boundaries. ``lengths`` is null for multi-chunk segments."""
    doc_window = Window.partitionBy("doc_id").orderBy("chunk_no")
    start_boundary = F.array_min(
        F.array_intersect(F.lag("ends").over(doc_window), "head")
    )
    with_bounds = chunks.withColumns(
        {
            "start": F.when(F.col("chunk_no") == 0, 0).otherwise(start_boundary),
            "end": F.array_min(
                F.array_intersect("ends", F.lead("head").over(doc_window))
            ),
        }
    )
    start = F.coalesce("start", F.lit(0))
    end = F.coalesce("end", F.lit(0))
    num_leading = F.size(F.filter("head", lambda boundary: boundary < start))
    num_stable_trailing = F.size(F.filter("tail", lambda boundary: boundary >= end))
    num_trailing = F.when(F.col("end").isNull(), 0).otherwise(num_stable_trailing + 1)
    trimmed_chunk = F.struct(
        "chunk_no",
        F.substring("text", start + 1, chunk_chars + end - start).alias("text"),
        F.slice(
            "lengths", num_leading + 1, F.size("lengths") - num_leading - num_trailing
        ).alias("lengths"),
    )
    numbered = with_bounds.select(
        "doc_id",
        F.count("start").over(doc_window).alias("stretch_no"),
        trimmed_chunk.alias("own"),
    )
    segments = numbered.groupBy("doc_id", "stretch_no").agg(
        F.sort_array(F.collect_list("own")).alias("parts")
    )
    lengths = F.when(F.size("parts") == 1, F.col("parts")[0]["lengths"])
    return segments.select(
        "doc_id",
        "stretch_no",
        F.array_join("parts.text", "").alias("text"),
        lengths.alias("lengths"),
    )


def _pre_tokenize(
    texts: pa.Array, known_lengths: pa.Array, splitter: PreTokenizer
) -> pa.Array:
    """Split each text into pre-tokens, using precomputed lengths if available and the split pattern otherwise."""
    rows = zip(
        texts.to_pylist(),
        known_lengths.to_numpy(zero_copy_only=False),
        splitter.patterns(texts),
    )
    pre_tokens = [
        (
            pattern.findall(text)
            if sizes is None
            else [
                text[start:end]
                for start, end in pairwise(sizes_to_offsets(sizes).tolist())
            ]
        )
        for text, sizes, pattern in rows
    ]
    return pa.array(pre_tokens, pa.list_(pa.string()))
