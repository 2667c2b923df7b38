"""Pretrained speech models that predict a symbol for each log-Mel frame."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, Row
from pyspark.sql.types import StringType

from featureyard.kernels.sound import (
    N_MELS,
    N_FRAMES,
    HOP_LENGTH,
    log_mel,
    mel_filters,
    count_unpadded_frames,
)
from featureyard.sources.files import Folder, resolve_arrow_filesystem

CLIPS_PER_BATCH = 32

_WEIGHTS_FILE = "weights.json"


def extract_log_mel_frames(waveform: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return log-Mel features of shape (n_frames, n_mels) for a full 16 kHz clip, computed in 30-second chunks."""
    chunks = (
        waveform[start : start + N_FRAMES * HOP_LENGTH]
        for start in range(0, len(waveform), N_FRAMES * HOP_LENGTH)
    )
    return np.concatenate(
        [
            log_mel(chunk, filters).T[: count_unpadded_frames(len(chunk))]
            for chunk in chunks
        ]
    )


def stored_frames(stored: bytes) -> np.ndarray:
    """Deserialize little-endian float32 bytes into an array of shape (n_frames, n_mels)."""
    return np.frombuffer(stored, "<f4").reshape(-1, N_MELS)


@dataclass(frozen=True)
class FrameNetwork:
    """A frame classifier with one ReLU hidden layer and one output score per symbol.

    Weight matrices have shape (n_outputs, n_inputs).
    """

    input_schema = "audio struct<samples: array<float>, sampling_rate: int>"
    output_schema = "transcript string"

    symbols: Sequence[str]
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def of(cls, stored: Row | Mapping[str, list]) -> FrameNetwork:
        """Build a network from a row of ``speech_models``."""
        hidden_size = len(stored["hidden_bias"])
        return cls(
            stored["symbols"],
            np.reshape(stored["hidden_weights"], (hidden_size, N_MELS)),
            np.array(stored["hidden_bias"]),
            np.reshape(stored["output_weights"], (len(stored["symbols"]), hidden_size)),
            np.array(stored["output_bias"]),
        )

    def save(self, folder: Folder) -> None:
        folder.write_json(
            _WEIGHTS_FILE,
            {name: np.ravel(value).tolist() for name, value in asdict(self).items()},
        )

    @classmethod
    def load(cls, folder: Folder) -> FrameNetwork:
        return cls.of(folder.read_json(_WEIGHTS_FILE))

    @property
    def layers(self) -> tuple[np.ndarray, ...]:
        return (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )

    def parameters(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers], dtype=float)

    def with_parameters(self, parameters: np.ndarray) -> FrameNetwork:
        parts = np.split(parameters, np.cumsum([layer.size for layer in self.layers]))
        return FrameNetwork(
            self.symbols,
            *[part.reshape(layer.shape) for part, layer in zip(parts, self.layers)],
        )

    def scores(self, frames: np.ndarray) -> np.ndarray:
        hidden = np.maximum(frames @ self.hidden_weights.T + self.hidden_bias, 0)
        return hidden @ self.output_weights.T + self.output_bias

    def read(self, frames: np.ndarray) -> str:
        """Transcribe frames by greedy decoding, collapsing consecutive repeated symbols and normalizing spaces."""
        return self.read_batch([frames])[0]

    def read_batch(self, clips: Sequence[np.ndarray]) -> list[str]:
        """Transcribe multiple clips in a single forward pass. See ``read``."""
        symbol_ids = np.split(
            self.scores(np.concatenate(clips)).argmax(axis=1),
            np.cumsum(list(map(len, clips)))[:-1],
        )
        texts = (
            "".join(self.symbols[symbol_id] for symbol_id, _ in groupby(ids.tolist()))
            for ids in symbol_ids
        )
        return [" ".join(filter(None, text.split(" "))) for text in texts]

    def start(self) -> Callable[[np.ndarray], str]:
        filters = mel_filters()
        return lambda waveform: self.read(extract_log_mel_frames(waveform, filters))


def make_transcriber_udf(
    folder: Folder, clips_per_batch: int = CLIPS_PER_BATCH
) -> Callable[[Column | str], Column]:
    """Create a UDF that transcribes serialized frames using the network saved in ``folder``.

    Only the path is serialized with each task. Each Python worker loads the weights once and caches them for reuse.
    """
    uri = folder.uri()

    def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        filesystem, path = resolve_arrow_filesystem(uri)
        with filesystem.open_input_stream(f"{path}/{_WEIGHTS_FILE}") as file:
            model = FrameNetwork.of(json.loads(file.read()))
        return lambda clips: np.array(
            model.read_batch(list(map(stored_frames, clips))), object
        )

    return predict_batch_udf(
        make_predict_fn, return_type=StringType(), batch_size=clips_per_batch
    ).asNondeterministic()
