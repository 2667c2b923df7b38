"""Log-Mel spectrogram features for the speech model.

Each clip's 80 by 3000 spectrogram is serialized as a single binary value: little-endian floats in band-major order,
compressed with Zstandard. Nested lists are much slower because Parquet encodes them value by value, and compression
removes nearly all of a short clip's padding before it leaves Python. Use ``decompress_features`` to get nested lists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.kernels.sound import (
    N_MELS,
    N_FRAMES,
    MODEL_SAMPLE_RATE,
    log_mel,
    mel_filters,
    count_unpadded_frames,
)
from featureyard.operators.batches import convert_columns, to_list_array
from featureyard.plans.audio import iter_resampled_audio

# Clips per Arrow batch. Each uncompressed spectrogram takes almost a megabyte.
_CLIPS_PER_BATCH = 16


def with_features(clips: DataFrame) -> DataFrame:
    """Replace the ``audio`` of valid clips with ``n_samples`` (at the model's sample rate) and ``features``."""

    def extract_features(filters: np.ndarray, audio: pa.StructArray) -> list[bytes]:
        return [
            _compress_spectrogram(log_mel(waveform, filters))
            for waveform in iter_resampled_audio(audio, MODEL_SAMPLE_RATE)
        ]

    n_samples = F.ceil(
        F.size("audio.samples").cast("bigint")
        * MODEL_SAMPLE_RATE
        / F.col("audio.sampling_rate")
    )
    with_sample_counts = clips.withColumn("n_samples", n_samples)
    return convert_columns(
        with_sample_counts,
        ["audio"],
        "features binary",
        extract_features,
        setup=mel_filters,
        rows_per_call=_CLIPS_PER_BATCH,
    )


def decompress_features(df: DataFrame) -> DataFrame:
    """Decompress ``features`` into a nested array indexed by band, then frame."""

    def decompress_batch(compressed: pa.Array) -> pa.Array:
        values = pa.array(
            np.concatenate(
                [_decompress_spectrogram(features).ravel() for features in compressed]
            )
        )
        return to_list_array(N_MELS, to_list_array(N_FRAMES, values))

    return convert_columns(
        df,
        ["features"],
        "features array<array<float>>",
        decompress_batch,
        rows_per_call=_CLIPS_PER_BATCH,
    )


def with_band_levels(df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``bands``: each band's maximum, overall mean and mean over unpadded frames."""

    def compute_band_levels(spectrogram: np.ndarray, n_samples: int) -> list[tuple]:
        unpadded = spectrogram[:, : count_unpadded_frames(n_samples)]
        return list(
            zip(
                spectrogram.max(axis=1).tolist(),
                spectrogram.mean(axis=1, dtype=float),
                unpadded.mean(axis=1, dtype=float),
            )
        )

    return _map_spectrograms(
        df,
        "bands array<struct<band_max: double, band_mean: double, sound_mean: double>>",
        compute_band_levels,
    )


def _map_spectrograms(
    df: DataFrame, output_ddl: str, func: Callable[[np.ndarray, int], list]
) -> DataFrame:
    def map_batch(compressed: pa.Array, lengths: pa.Array) -> list:
        return [
            func(_decompress_spectrogram(features), length)
            for features, length in zip(compressed, lengths.to_pylist())
        ]

    clips = df.withColumn("_length", F.col("n_samples"))
    return convert_columns(
        clips,
        ["features", "_length"],
        output_ddl,
        map_batch,
        rows_per_call=_CLIPS_PER_BATCH,
    )


def _compress_spectrogram(spectrogram: np.ndarray) -> bytes:
    return pa.compress(
        spectrogram.astype("<f4", copy=False).data, codec="zstd", asbytes=True
    )


def _decompress_spectrogram(features: pa.BinaryScalar) -> np.ndarray:
    values = pa.decompress(features.as_buffer(), N_MELS * N_FRAMES * 4, codec="zstd")
    return np.frombuffer(values, "<f4").reshape(N_MELS, N_FRAMES)
