"""Speech transcript processing: tokenization, batch padding, decoding and word error rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureyard.functions.choices import recode
from featureyard.functions.text import words
from featureyard.kernels.edits import word_edit_distance
from featureyard.operators.batches import convert_columns
from featureyard.operators.joins import lookup
from featureyard.operators.keyed import latest_per_key
from featureyard.operators.ordering import number_rows
from featureyard.sources.vocabulary import IGNORED_LABEL, START_TOKEN_ID, Vocabulary

if TYPE_CHECKING:
    from tiktoken import Encoding

# Clips per batch in each split.
BATCH_SIZES = {"train": 16, "test": 8}
CHECKPOINT_KEY = ("run_name", "train_step")


def tokenize(df: DataFrame, vocabulary: Vocabulary = Vocabulary()) -> DataFrame:
    """Replace ``sentence`` with ``labels``: the token ids of the unnormalized text, wrapped in special tokens."""

    def encode_batch(encoding: Encoding, sentences: pa.Array) -> list[list[int] | None]:
        return [
            (
                None
                if text is None
                else [
                    *vocabulary.prefix,
                    *encoding.encode_ordinary(text),
                    *vocabulary.suffix,
                ]
            )
            for text in sentences.to_pylist()
        ]

    return convert_columns(
        df, ["sentence"], "labels array<int>", encode_batch, setup=vocabulary.load
    )


def decode(
    df: DataFrame, ids_column: str, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Replace a column of token ids with ``n_tokens`` and ``transcript``, skipping padding and special tokens.

    Token bytes are concatenated before UTF-8 decoding, since a character may span multiple tokens.
    """

    def decode_batch(encoding: Encoding, sequences: pa.Array) -> list[str]:
        return [
            encoding.decode(tokens.tolist(), errors="replace")
            for tokens in sequences.to_numpy(zero_copy_only=False)
        ]

    text_token_ids = F.filter(
        F.coalesce(ids_column, F.array()),
        lambda token: token.between(0, vocabulary.size - 1),
    )
    filtered = df.withColumn(ids_column, text_token_ids).withColumn(
        "n_tokens", F.size(ids_column)
    )
    return convert_columns(
        filtered, [ids_column], "transcript string", decode_batch, setup=vocabulary.load
    )


def assign_batches(
    clips: DataFrame, batch_sizes: Mapping[str, int] = BATCH_SIZES
) -> DataFrame:
    """Add ``batch_no`` by batching consecutive clips within each split, ordered by ``clip_id``."""
    numbered = number_rows(clips, ["clip_id"], "_row", within="split_name")
    with_batch_size = numbered.withColumn(
        "_size", recode(F.col("split_name"), batch_sizes)
    )
    return with_batch_size.select(
        *clips.columns, F.expr("(_row - 1) div _size").alias("batch_no")
    )


def pad_batches(
    df: DataFrame, batch_keys: Sequence[str], start_id: int = START_TOKEN_ID
) -> DataFrame:
    """Pad ``labels`` to the longest sequence in each batch with ``IGNORED_LABEL``, which the loss ignores.

    The model prepends the start token itself, so it is stripped, but only if every sequence in the batch has it.
    """
    rows = df.withColumn("labels", F.coalesce("labels", F.array()))
    batch_window = Window.partitionBy(*batch_keys)
    max_length = F.max(F.size("labels")).over(batch_window)
    start_offset = (
        F.bool_and(F.get("labels", 0).eqNullSafe(start_id))
        .over(batch_window)
        .cast("int")
    )
    padded = F.concat(
        "labels", F.array_repeat(F.lit(IGNORED_LABEL), max_length - F.size("labels"))
    )
    return rows.withColumn("labels", F.slice(padded, 1 + start_offset, max_length))


def outputs_with_sentences(evals: DataFrame, clips: DataFrame) -> DataFrame:
    """Return the latest output per checkpoint and clip, with the reference ``sentence`` if it contains any words."""
    latest_outputs = latest_per_key(
        evals, [*CHECKPOINT_KEY, "clip_id"], ["eval_id"]
    ).drop("eval_id")
    references = clips.filter(F.size(words(F.col("sentence"))) > 0).select(
        "clip_id", "sentence"
    )
    return lookup(latest_outputs, references, ["clip_id"], keys_like=evals)


def count_word_edits(df: DataFrame) -> DataFrame:
    """Replace ``sentence`` and ``transcript`` with their word counts and word-level edit distance (``edits``)."""
    tokenized = df.withColumns(
        {name: words(F.col(name)) for name in ("sentence", "transcript")}
    )
    with_word_counts = tokenized.withColumns(
        {
            "reference_words": F.size("sentence"),
            "transcript_words": F.size("transcript"),
        }
    )
    # Words contain no spaces, so joining is lossless, and strings are much cheaper to pass to Python than arrays.
    joined = with_word_counts.withColumns(
        {name: F.array_join(name, " ") for name in ("sentence", "transcript")}
    )

    def compute_edit_distances(sentences: pa.Array, transcripts: pa.Array) -> list[int]:
        pairs = zip(sentences.to_pylist(), transcripts.to_pylist())
        return [
            word_edit_distance(*(text.split(" ") if text else [] for text in pair))
            for pair in pairs
        ]

    return convert_columns(
        joined, ["sentence", "transcript"], "edits int", compute_edit_distances
    )


def word_errors(outputs: DataFrame) -> DataFrame:
    """Compute word counts and edit distance for each row of ``outputs_with_sentences`` with a reference sentence."""
    return count_word_edits(
        decode(outputs.filter(F.col("sentence").isNotNull()), "pred_ids").drop(
            "n_tokens"
        )
    )


def compute_word_error_rates(errors: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each group's word error rate: total edits as a percentage of total reference words."""
    totals = errors.groupBy(*group_keys).agg(
        F.count("*").alias("clips"),
        F.sum("reference_words").alias("reference_words"),
        F.sum("edits").alias("edits"),
    )
    return totals.withColumn("wer", 100 * F.col("edits") / F.col("reference_words"))


def score_checkpoints(errors: DataFrame) -> DataFrame:
    """Compute each checkpoint's word error rate and flag the ``best`` checkpoint of each run."""
    ranking_window = Window.partitionBy("run_name").orderBy("wer", "train_step")
    return compute_word_error_rates(errors, CHECKPOINT_KEY).withColumn(
        "best", F.row_number().over(ranking_window) == 1
    )
