"""Corpus jobs: each applies one operator to an entire input table and returns row-level results."""

from __future__ import annotations

import hashlib
import os
import uuid
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.llm import bit_sliced, infilling, tokens
from featureyard.llm.arrays import flatten, sizes_to_offsets
from featureyard.llm.byte_pairs import BytePairEncoder
from featureyard.llm.hard_negatives import hard_negatives
from featureyard.llm.jaccard import cluster_by_jaccard
from featureyard.llm.language import fit_language_model
from featureyard.llm.licences import fit_licence_model
from featureyard.llm.packing import pack_sequences
from featureyard.llm.quality import fit_quality_model
from featureyard.llm.repeated_bytes import remove_repeated_bytes
from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.llm.substrings import remove_repeated_passages
from featureyard.llm.suffix_tree import fit_word_model
from featureyard.llm.tables import read_repartitioned, read_table
from featureyard.llm.vectors import quantise
from featureyard.llm.warc import Archive
from featureyard.llm.words import word_count
from featureyard.session import get_shared_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), 64)
    with ScratchSpace(spark) as scratch:
        index = bit_sliced.build_index(vectors, scratch.path())
        return materialize(
            bit_sliced.search(
                index, vectors.filter(F.col("vec_id") % query_every == 0), k
            )
        )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, probability of being high quality, and predicted label."""
    docs = read_repartitioned(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    predictions = docs.select("doc_id", model.judge("text").alias("verdict"))
    return predictions.select(
        "doc_id", "verdict.*", F.lit(model.calibrated).alias("calibrated")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on 75% of the corpus."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id", held_out.alias("held_out"), "guess.*"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 words."""
    docs = read_table(spark, data_dir, "documents")
    return pack_sequences(docs.select("doc_id", word_count("text").alias("n_tokens")))


def link_near_duplicates(
    spark: SparkSession, data_dir: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return cluster_by_jaccard(
        read_repartitioned(spark, data_dir, "documents"), width, percent
    )


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, width: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents, returning removed word counts and digests of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text"), width
    )
    remaining_words = F.array_remove(
        F.split(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]"), ""
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE, returning digests of the token ids and the decoded text.

    ``rank_file`` defaults to the multilingual 50k vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    encoder = BytePairEncoder.load(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return tokens.encode_documents(
        read_repartitioned(spark, data_dir, "documents"), encoder
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_hash_id_lists, "string")("ids").alias("ids_sha256"),
        F.sha2(tokens.decode("ids", encoder), 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on 80% of the corpus."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    scores = fit_word_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive, and read each back by its URL.

    ``archive_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    pages = read_table(spark, data_dir, "pages")
    archive = Archive(
        spark, archive_dir or f"{get_shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    )
    archive.write(pages)
    return archive.read_urls(pages).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families from its paragraphs."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return fit_licence_model(docs).scan(docs)


def rearrange_for_infilling(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
) -> DataFrame:
    """Convert documents to fill-in-the-middle examples, returning digests of each example and its restored text."""
    output, form = F.col("output"), F.col("form")
    part_lengths = {
        part: F.length(infilling.extract_part(output, form, part))
        for part in ("prefix", "middle")
    }
    return infilling.fill_in_middle(
        read_repartitioned(spark, data_dir, "documents"), seed, percent, spm_percent
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        form,
        *[
            length.cast("bigint").alias(f"{part}_chars")
            for part, length in part_lengths.items()
        ],
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infilling.restore(output, form), 256).alias("restored_sha256"),
    )


def cut_repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Remove byte spans seen in earlier text, returning removed byte counts and digests of the remaining bytes."""
    return remove_repeated_bytes(
        read_repartitioned(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mine_hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine positives and hard negatives for each embedding whose id is divisible by ``anchor_every``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), 256, "label")
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % anchor_every == 0))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _hash_id_lists(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list of ids, encoded as little-endian 32-bit integers."""
    ids, sizes = flatten(lists)
    data = ids.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
    )


JOBS = (
    nearest_vectors,
    judge_quality,
    identify_languages,
    pack_documents,
    link_near_duplicates,
    cut_repeated_passages,
    encode_and_decode,
    score_documents,
    archive_pages,
    scan_licences,
    rearrange_for_infilling,
    cut_repeated_bytes,
    mine_hard_negatives,
)
