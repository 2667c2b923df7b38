"""Jobs that prepare a speech corpus for training, and score model transcripts and player guesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label
from featureyard.functions.text import folded_words, word_overlap
from featureyard.kernels.sound import MODEL_SAMPLE_RATE
from featureyard.plans import audio, spectrograms, transcripts
from featureyard.session import checkpoint, run_concurrently, repartition_if_needed
from featureyard.sources.layouts import Parquet
from featureyard.sources.tables import read_table
from featureyard.sources.vocabulary import IGNORED_LABEL
from featureyard.workspace import Workspace

# A clip's samples or features can take a megabyte. Spark reads thousands of rows per batch, but never across
# row groups, so small row groups bound the memory usage of downstream readers regardless of their configuration.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "16",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
WIDE_ROW_FORMAT = Parquet(options=_SMALL_ROW_GROUP_OPTIONS)
PARTITIONED_WIDE_ROW_FORMAT = Parquet(("split_name",), _SMALL_ROW_GROUP_OPTIONS)
# Number of Mel bands below 4 kHz, the frequency range covered by every sampling rate in use.
LOW_BANDS = 60


def load_split(workspace: Workspace, name: str, split_name: str) -> DataFrame:
    """Load one split of 'speech_splits' or 'speech_features' as stored. Partition pruning skips the other split."""
    return workspace.table(name).read().filter(F.col("split_name") == split_name)


def load_features(workspace: Workspace, split_name: str) -> DataFrame:
    """Load one split of the speech features, decompressing each clip's ``features`` to an 80 x 3000 array."""
    return spectrograms.decompress_features(
        load_split(workspace, "speech_features", split_name)
    )


def filter_valid_clips(
    workspace: Workspace, name: str, clips_df: DataFrame, reason: Column
) -> DataFrame:
    """Return clips with a null rejection ``reason``, and write rejected IDs and reasons to ``<name>_refused``."""
    workspace.table(f"{name}_refused").publish(
        clips_df.select("clip_id", reason.alias("reason")).dropna()
    )
    return repartition_if_needed(clips_df.filter(reason.isNull()))


def _read_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "speech_clips")


def _format_ids(ids: str) -> Column:
    return F.array_join(F.col(ids).cast("array<string>"), ",")


def store_speech_splits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store audio and sentences as train and test splits without metadata, and return per-clip statistics."""
    table = Workspace(spark, work_dir).table(
        "speech_splits", layout=PARTITIONED_WIDE_ROW_FORMAT
    )
    stored_df = table.publish(
        repartition_if_needed(audio.corpus_splits(_read_clips(spark, data_dir)))
    )
    return audio.with_audio_stats(
        stored_df.select(
            "clip_id", "split_name", "sentence", "audio.sampling_rate", "audio"
        )
    )


def resample_clips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every valid clip resampled to 16 kHz, and return its length, RMS amplitude and middle sample."""
    clips_df = _read_clips(spark, data_dir).select(
        "clip_id", F.col("audio.sampling_rate").alias("source_rate"), "audio"
    )
    workspace = Workspace(spark, work_dir)
    valid_df = filter_valid_clips(
        workspace, "resampled_clips", clips_df, audio.audio_rejection_reason()
    )
    stored_df = workspace.table("resampled_clips", layout=WIDE_ROW_FORMAT).publish(
        audio.resampled(valid_df)
    )
    mid_sample = F.get("audio.samples", (F.size("audio.samples") / 2).cast("int")).cast(
        "double"
    )
    rms = F.sqrt(F.col("energy") / F.col("n_samples"))
    stats_df = audio.with_audio_stats(stored_df.withColumn("mid_sample", mid_sample))
    return stats_df.select(
        "clip_id", "source_rate", "n_samples", rms.alias("rms"), "mid_sample"
    )


def segment_clips(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    segments: int = 2,
) -> DataFrame:
    """Store the first five-second segments of every valid clip: by default, a prompt and the continuation to guess."""
    clips_df = _read_clips(spark, data_dir).select("clip_id", "audio")
    workspace = Workspace(spark, work_dir)
    valid_df = repartition_if_needed(
        clips_df.filter(audio.audio_rejection_reason().isNull())
    )
    stored_df = workspace.table("clip_segments", layout=WIDE_ROW_FORMAT).publish(
        audio.segments(valid_df, first=segments)
    )
    positions = {"first_sample": 1, "last_sample": -1}
    boundary_samples = {
        name: F.element_at("audio.samples", pos).cast("double")
        for name, pos in positions.items()
    }
    stats_df = audio.with_audio_stats(stored_df.withColumns(boundary_samples))
    return stats_df.select(
        "clip_id",
        "segment_no",
        "start_sample",
        "n_samples",
        *boundary_samples,
        "energy",
    )


def log_mel_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each 16 kHz clip's log-Mel spectrogram and return per-band statistics. Other rates are rejected."""
    clips_df = _read_clips(spark, data_dir).select("clip_id", "audio")
    reason = F.coalesce(
        audio.audio_rejection_reason(),
        first_matching_label(
            {"other_rate": F.col("audio.sampling_rate") != MODEL_SAMPLE_RATE}
        ),
    )
    workspace = Workspace(spark, work_dir)
    valid_df = filter_valid_clips(workspace, "log_mel", clips_df, reason)
    stored_df = workspace.table("log_mel", layout=WIDE_ROW_FORMAT).publish(
        spectrograms.with_features(valid_df)
    )
    bands_df = spectrograms.with_band_levels(stored_df).select(
        "clip_id", F.posexplode("bands").alias("band", "levels")
    )
    return bands_df.select("clip_id", "band", "levels.*")


def store_speech_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Publish and return ``features``, ``labels`` and ``n_samples`` for every valid clip, partitioned by split."""
    clips_df = audio.corpus_splits(_read_clips(workspace.spark, data_dir))
    reason = F.coalesce(
        audio.audio_rejection_reason(),
        first_matching_label({"no_sentence": F.col("sentence").isNull()}),
    )
    features_df = spectrograms.with_features(
        filter_valid_clips(workspace, "speech_features", clips_df, reason)
    )
    return workspace.table(
        "speech_features", layout=PARTITIONED_WIDE_ROW_FORMAT
    ).publish(transcripts.tokenize(features_df))


def build_speech_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store train and test sets of log-Mel features and label IDs, and return a summary of each stored clip."""
    stored_df = store_speech_features(Workspace(spark, work_dir), data_dir)
    low_band_sum = F.aggregate(
        F.slice("bands.sound_mean", 1, LOW_BANDS),
        F.lit(0.0),
        lambda acc, mean: acc + mean,
    )
    return spectrograms.with_band_levels(stored_df).select(
        "clip_id",
        "split_name",
        "n_samples",
        _format_ids("labels").alias("label_ids"),
        F.array_max("bands.band_max").alias("feature_max"),
        (low_band_sum / LOW_BANDS).alias("low_mean"),
    )


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every sentence as label IDs, including the language and task prefix tokens."""
    tokenized_df = transcripts.tokenize(
        _read_clips(spark, data_dir).select("clip_id", "sentence")
    )
    return tokenized_df.select(
        "clip_id",
        _format_ids("labels").alias("label_ids"),
        F.array_size("labels").alias("n_tokens"),
    )


def pad_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the labels into training and evaluation batches, and pad them to equal length within each batch."""
    clips_df = audio.corpus_splits(_read_clips(spark, data_dir)).drop("audio")
    padded_df = transcripts.pad_batches(
        transcripts.tokenize(transcripts.assign_batches(clips_df)),
        ["split_name", "batch_no"],
    )
    return padded_df.select(
        "clip_id",
        "split_name",
        "batch_no",
        _format_ids("labels").alias("padded_ids"),
        F.size("labels").alias("width"),
        (F.size("labels") - F.size(F.array_remove("labels", IGNORED_LABEL))).alias(
            "padding"
        ),
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the token IDs of every logged prediction into text."""
    outputs_df = read_table(spark, data_dir, "speech_evals").select(
        "eval_id", "pred_ids"
    )
    return transcripts.decode(outputs_df, "pred_ids").select(
        "eval_id", "transcript", "n_tokens"
    )


def _read_eval_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.outputs_with_sentences(
        read_table(spark, data_dir, "speech_evals"), _read_clips(spark, data_dir)
    )


def clip_word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word edits between each checkpoint's output and the reference sentence, for error analysis."""
    return transcripts.word_errors(_read_eval_outputs(spark, data_dir))


def evaluate_speech_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every checkpoint's word error rate over the corpus, and the best checkpoint of each run."""
    workspace = Workspace(spark, work_dir)
    outputs_df = checkpoint(_read_eval_outputs(spark, data_dir))
    wer_df = transcripts.score_checkpoints(transcripts.word_errors(outputs_df))
    scores_df, (output_count, scored_count) = run_concurrently(
        spark,
        [
            lambda: workspace.table("speech_checkpoints").publish(wer_df),
            outputs_df.agg(F.count("*"), F.count("sentence")).first,
        ],
    )
    workspace.table("best_speech_checkpoints").publish(scores_df.filter("best"))
    workspace.report(
        "evaluate_speech_checkpoints",
        outputs=output_count,
        without_sentence=output_count - scored_count,
    )
    return scores_df


def judge_guess_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both players' guesses by word overlap with the actual text, and determine each round's winner."""
    text_cols = ("actual_text", "guess_1", "guess_2")
    rounds_df = read_table(spark, data_dir, "guess_rounds").withColumns(
        {name: folded_words(F.col(name)) for name in text_cols}
    )
    actual, guess_1, guess_2 = map(F.col, text_cols)
    # Duplicate rounds have identical scores, so deduplicate after reducing the text columns to three numbers.
    scores_df = rounds_df.select(
        "round_id",
        F.size(actual).alias("actual_words"),
        word_overlap(guess_1, actual).alias("score_1"),
        word_overlap(guess_2, actual).alias("score_2"),
    ).distinct()
    margin = F.col("score_1") - F.col("score_2")
    return scores_df.withColumn(
        "winner",
        first_matching_label(
            {"player_1": margin > 0, "player_2": margin < 0, "draw": margin == 0}
        ),
    )


JOBS = (
    store_speech_splits,
    resample_clips,
    segment_clips,
    log_mel_features,
    build_speech_features,
    tokenize_sentences,
    pad_label_batches,
    decode_predictions,
    clip_word_errors,
    evaluate_speech_checkpoints,
    judge_guess_rounds,
)
