"""Audio processing for a speech corpus. Every step operates per clip, so none needs a shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label, recode
from featureyard.functions.parsing import is_finite
from featureyard.kernels.sound import MODEL_SAMPLE_RATE, mel_filters, resample
from featureyard.models.speech import (
    FrameNetwork,
    extract_log_mel_frames,
    make_transcriber_udf,
)
from featureyard.operators.batches import convert_columns
from featureyard.sources.files import Folder

# Maps each corpus split in use to its output split.
SPLITS = {"train": "train", "validation": "train", "test": "test"}
SEGMENT_SECONDS = 5


class Transcriber(Protocol):
    def start(self) -> Callable[[np.ndarray], str]:
        """Load the model, once per task, and return a function that transcribes 16 kHz samples."""


def corpus_splits(clips: DataFrame) -> DataFrame:
    """Return the clips that map to the train and test splits, without their metadata."""
    selected_clips = clips.filter(F.col("split_name").isin(*SPLITS))
    return selected_clips.select(
        "clip_id",
        recode(F.col("split_name"), SPLITS).alias("split_name"),
        "audio",
        "sentence",
    )


def audio_rejection_reason() -> Column:
    """Return the reason a clip's audio is invalid, or null if it is valid."""
    return first_matching_label(
        {
            "no_samples": F.coalesce(F.array_size("audio.samples"), F.lit(0)) == 0,
            "no_rate": F.coalesce("audio.sampling_rate", F.lit(0)) <= 0,
        }
    )


def segments(
    clips: DataFrame, seconds: int = SEGMENT_SECONDS, first: int | None = None
) -> DataFrame:
    """Split valid clips into segments of ``seconds``, at most ``first`` per clip if set. The last is not padded.

    Returns ``clip_id``, ``segment_no``, ``start_sample`` and ``audio``.
    """
    samples = F.col("audio.samples")
    rate = F.col("audio.sampling_rate")
    length = F.least(rate.cast("bigint") * seconds, F.size(samples)).cast("int")
    num_segments = F.least(F.ceil(F.size(samples) / length), F.lit(first)).cast("int")
    slices = F.transform(
        F.sequence(F.lit(0), num_segments - 1),
        lambda i: F.slice(samples, i * length + 1, length),
    )
    segmented = clips.select(
        "clip_id", rate, F.posexplode(slices).alias("segment_no", "samples")
    )
    return segmented.select(
        "clip_id",
        "segment_no",
        (F.col("sampling_rate").cast("bigint") * seconds * F.col("segment_no")).alias(
            "start_sample"
        ),
        F.struct(
            _fill_non_finite(F.col("samples")).alias("samples"), "sampling_rate"
        ).alias("audio"),
    )


def _fill_non_finite(samples: Column) -> Column:
    """Replace null and non-finite samples with 0. Most arrays are all finite and skip the slow per-sample transform."""
    # array_contains returns null, not false, if the value is absent and the array holds a null.
    all_finite = (F.array_max(samples) < math.inf) & ~F.array_contains(
        samples, F.lit(-math.inf).cast("float")
    )
    zeroed = F.transform(
        samples,
        lambda sample: F.when(is_finite(sample), sample).otherwise(
            F.lit(0).cast("float")
        ),
    )
    return F.when(all_finite, samples).otherwise(zeroed)


def resampled(clips: DataFrame, target_rate: int = MODEL_SAMPLE_RATE) -> DataFrame:
    """Resample the ``audio`` of valid clips to ``target_rate`` without aliasing."""

    def resample_batch(audio: pa.StructArray) -> pa.Array:
        waveforms = [
            waveform.astype(np.float32)
            for waveform in iter_resampled_audio(audio, target_rate)
        ]
        fields = pa.array(waveforms, pa.list_(pa.float32())), pa.array(
            [target_rate] * len(waveforms), pa.int32()
        )
        return pa.StructArray.from_arrays(fields, ["samples", "sampling_rate"])

    output_schema = "audio struct<samples: array<float>, sampling_rate: int>"
    return convert_columns(
        clips, ["audio"], output_schema, resample_batch, rows_per_call=32
    )


def with_audio_stats(clips: DataFrame) -> DataFrame:
    """Replace ``audio`` with ``n_samples`` and ``energy`` (sum of squares). Both are null for a null sample array."""

    def compute_energy(batch: pa.Array) -> list[float | None]:
        return [
            (
                np.square(_to_finite_array(samples.values)).sum()
                if samples.is_valid
                else None
            )
            for samples in batch
        ]

    samples_df = clips.withColumn("samples", F.col("audio.samples")).drop("audio")
    with_counts = samples_df.withColumn(
        "n_samples", F.array_size("samples").cast("bigint")
    )
    return convert_columns(with_counts, ["samples"], "energy double", compute_energy)


def resampled_length(target_rate: int = MODEL_SAMPLE_RATE) -> Column:
    """Return the sample count of a valid clip's ``audio`` after resampling to ``target_rate``."""
    return F.expr(
        f"(size(audio.samples) * {target_rate}L - 1) div audio.sampling_rate + 1"
    )


def with_frames(clips: DataFrame) -> DataFrame:
    """Replace each valid clip's ``audio`` with all its log-Mel ``frames``, as unpadded little-endian floats."""

    def extract_frames(filters: np.ndarray, audio: pa.StructArray) -> list[bytes]:
        return [
            extract_log_mel_frames(waveform, filters).astype("<f4").tobytes()
            for waveform in iter_resampled_audio(audio, MODEL_SAMPLE_RATE)
        ]

    return convert_columns(
        clips,
        ["audio"],
        "frames binary",
        extract_frames,
        setup=mel_filters,
        rows_per_call=32,
    )


def transcribe_in_batches(features: DataFrame, saved_model: Folder) -> DataFrame:
    """Replace ``frames`` with the ``transcript`` predicted by a saved model, without a shuffle."""
    return features.withColumn(
        "transcript", make_transcriber_udf(saved_model)("frames")
    ).drop("frames")


def transcribed(clips: DataFrame, model: Transcriber) -> DataFrame:
    """Replace each valid clip's ``audio`` with the ``transcript`` that ``model`` predicts at 16 kHz."""

    def transcribe_batch(
        transcribe: Callable[[np.ndarray], str], audio: pa.StructArray
    ) -> list[str]:
        return list(map(transcribe, iter_resampled_audio(audio, MODEL_SAMPLE_RATE)))

    return convert_columns(
        clips, ["audio"], "transcript string", transcribe_batch, setup=model.start
    )


def transcribe_with_models(
    clips: DataFrame, models: Sequence[FrameNetwork]
) -> DataFrame:
    """Return ``model_no`` and ``transcript`` for each valid clip and model. Frames are computed once per clip."""

    def transcribe_batch(filters: np.ndarray, audio: pa.StructArray) -> list[list[str]]:
        spectrograms = (
            extract_log_mel_frames(waveform, filters)
            for waveform in iter_resampled_audio(audio, MODEL_SAMPLE_RATE)
        )
        return [[model.read(frames) for model in models] for frames in spectrograms]

    predictions = convert_columns(
        clips,
        ["audio"],
        "transcripts array<string>",
        transcribe_batch,
        setup=mel_filters,
    )
    return predictions.select(
        "*", F.posexplode("transcripts").alias("model_no", "transcript")
    ).drop("transcripts")


def iter_resampled_audio(
    audio: pa.StructArray, target_rate: int
) -> Iterator[np.ndarray]:
    """Yield each clip of an Arrow batch resampled to ``target_rate``. Runs on executors."""
    for samples, source_rate in zip(
        audio.field("samples"), audio.field("sampling_rate").to_pylist()
    ):
        yield resample(_to_finite_array(samples.values), source_rate, target_rate)


def _to_finite_array(samples: pa.Array) -> np.ndarray:
    """Convert samples to a NumPy array, replacing null and non-finite values with 0."""
    values = samples.to_numpy(zero_copy_only=False).astype(np.float64)
    return np.where(np.isfinite(values), values, 0.0)
