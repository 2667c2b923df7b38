"""Resampling and log-Mel feature extraction for a single audio clip."""

from __future__ import annotations

import math

import numpy as np

# Speech model front end (Radford et al. 2022): 30 s at 16 kHz, 25 ms windows, 10 ms hop, 80 Mel bands.
MODEL_SAMPLE_RATE = 16_000
WINDOW_LENGTH = 400
HOP_LENGTH = 160
N_FRAMES = 3000
N_MELS = 80

_MIN_SILENCE = 512
_MAX_PERIOD = 2**22


def resample(
    samples: np.ndarray, source_rate: int, target_rate: int = MODEL_SAMPLE_RATE
) -> np.ndarray:
    """Resample a clip to ``target_rate`` using zero-phase, band-limited interpolation.

    The spectrum is truncated at the Nyquist frequency of the lower rate. The clip is zero-padded by at least its
    own length to avoid circular wraparound.
    """
    if source_rate == target_rate:
        return samples
    output_length = -(-len(samples) * target_rate // source_rate)
    rate_gcd = math.gcd(source_rate, target_rate)
    down = source_rate // rate_gcd
    up = target_rate // rate_gcd
    if down > _MAX_PERIOD:
        # The FFT would be too large for this rate ratio. There are few output samples, so use sinc interpolation.
        times = np.arange(len(samples)) * up / down
        return (
            np.array([samples @ np.sinc(k - times) for k in range(output_length)])
            * up
            / down
        )

    periods = 2 ** max(
        1, math.ceil(math.log2((2 * len(samples) + _MIN_SILENCE) / down))
    )
    spectrum = np.fft.rfft(samples, periods * down)[: periods * min(up, down) // 2 + 1]
    if up > down:
        # Upsampling splits the Nyquist bin into separate positive and negative frequency bins.
        spectrum[-1] /= 2
    return np.fft.irfft(spectrum, periods * up)[:output_length] * up / down


def mel_filters() -> np.ndarray:
    """Return ``N_MELS`` area-normalised triangular filters on the Slaney Mel scale, as weights over the FFT bins."""
    # The scale is linear up to 1 kHz (15 Mel), then logarithmic at 27 Mel per factor of 6.4.
    log_step = math.log(6.4) / 27
    mels = np.linspace(
        0, 15 + math.log(MODEL_SAMPLE_RATE / 2 / 1000) / log_step, N_MELS + 2
    )
    band_edges = np.where(
        mels < 15, mels * 1000 / 15, 1000 * np.exp((mels - 15) * log_step)
    )
    frequencies = np.fft.rfftfreq(WINDOW_LENGTH, 1 / MODEL_SAMPLE_RATE)
    triangles = np.lib.stride_tricks.sliding_window_view(band_edges, 3)
    return np.array(
        [
            np.interp(frequencies, (lo, mid, hi), (0, 2 / (hi - lo), 0))
            for lo, mid, hi in triangles
        ]
    )


def count_unpadded_frames(n_samples: int) -> int:
    """Return the number of frames that start before the clip's padding."""
    return min(N_FRAMES, math.ceil(n_samples / HOP_LENGTH))


def log_mel(samples: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return the ``(N_MELS, N_FRAMES)`` log-Mel spectrogram of a clip sampled at ``MODEL_SAMPLE_RATE``.

    The clip is truncated or padded to 30 s. Only frames that overlap the audio are transformed, since the
    remaining padding frames have a known constant value.
    """
    audio = samples[: N_FRAMES * HOP_LENGTH]
    padded = np.pad(
        audio, (0, min(2 * WINDOW_LENGTH, N_FRAMES * HOP_LENGTH - len(audio)))
    )
    n_audio_frames = min(
        N_FRAMES, math.ceil((len(audio) + WINDOW_LENGTH // 2) / HOP_LENGTH)
    )
    frames = np.lib.stride_tricks.sliding_window_view(
        np.pad(padded, WINDOW_LENGTH // 2, "reflect"), WINDOW_LENGTH
    )[::HOP_LENGTH][:n_audio_frames]
    power = np.abs(np.fft.rfft(frames * np.hanning(WINDOW_LENGTH + 1)[:-1])) ** 2

    log_spec = np.log10(np.maximum(filters @ power.T, 1e-10))
    floor = max(log_spec.max() - 8, -10)
    features = np.full((N_MELS, N_FRAMES), (floor + 4) / 4, np.float32)
    features[:, :n_audio_frames] = (np.maximum(log_spec, floor) + 4) / 4
    return features
