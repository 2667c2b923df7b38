"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns, including any extra ones. Every stage accepts an empty DataFrame and
processes text of any length without truncation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.llm.jaccard import cluster_by_jaccard
from featureyard.llm.language import fit_language_model
from featureyard.llm.packing import pack_sequences
from featureyard.llm.quality import fit_quality_model
from featureyard.llm.substrings import remove_repeated_passages
from featureyard.llm.tables import deduplicate_by_id, read_repartitioned, read_table
from featureyard.llm.words import word_count
from featureyard.session import get_shared_dir

# Unrelated profiles have a cosine similarity of about 0.02, so text scoring below this matches no known language.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    If no document has a language label, there are no reference profiles and any text containing a letter is kept.
    The filter is applied per row, so duplicate rows and rows with a null ID get no special handling.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or rated low quality by a model trained on ``labels``.

    Documents exactly at a threshold are kept.
    The filter is applied per row, so duplicate rows and rows with a null ID get no special handling.
    """
    return docs.filter(
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")).judge("text")[
            "kept"
        ]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Texts that are null or have no words never match and are kept. Rows are deduplicated by ID; null IDs are dropped.
    """
    canonical = cluster_by_jaccard(docs, count_links=False).filter(
        F.col("doc_id") == F.col("component_id")
    )
    docs = deduplicate_by_id(docs).alias("docs")
    canonical = canonical.alias("firsts")
    return docs.join(
        canonical, F.col("docs.doc_id") == F.col("firsts.doc_id"), "left_semi"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for modified text. Documents with nothing to remove, including null or empty ones,
    are unchanged. Rows are deduplicated by ID; null IDs are dropped.
    """
    deduplicated = remove_repeated_passages(docs)
    is_unchanged = F.col("n_removed") == 0
    document = F.col("document")
    n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(F.length("kept_text"))
    updated_document = document.withField("text", F.col("kept_text")).withField(
        "n_chars", n_chars
    )
    retained_docs = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(updated_document.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences by word count, one row per chunk. Null or empty text yields a chunk with no bin."""
    return pack_sequences(docs.select("doc_id", word_count("text").alias("n_tokens")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under the stage name in ``work_dir``, which defaults to a new directory
    under ``spark.checkpoint.dir``. The chunks refer to the text produced by the second-to-last stage.
    """
    work_dir = work_dir or f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_repartitioned(spark, work_dir, name)
    return docs
