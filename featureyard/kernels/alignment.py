"""Forced alignment of a clip's audio frames to the symbols of its sentence."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np


def encode_sentence(sentence: str, symbols: Sequence[str]) -> list[int]:
    """Encode a sentence as symbol IDs, with a leading and trailing space for silence.

    Text is lowercased and out-of-vocabulary characters are dropped. The blank symbol separates repeated letters.
    """
    symbol_to_id = {symbol: symbol_id for symbol_id, symbol in enumerate(symbols)}
    normalised = unicodedata.normalize("NFC", sentence).lower()
    filtered = "".join(
        char for char in normalised if char in symbol_to_id or char.isspace()
    )
    tokens: list[str] = []
    for char in " ".join(["", *filtered.split(), ""]):
        tokens += ["", char] if tokens[-1:] == [char] else [char]
    return [symbol_to_id[symbol] for symbol in tokens if symbol in symbol_to_id]


def align(scores: np.ndarray, spelled: Sequence[int]) -> np.ndarray:
    """Return each frame's symbol ID on the Viterbi path through ``spelled``; empty if there are too few frames.

    ``scores`` are model logits of shape (frames, symbols). Each symbol's probabilities are normalised across frames,
    so a symbol that the model never ranks highest is still assigned the frames that its neighbours fit worst.
    """
    if not 0 < len(spelled) <= len(scores):
        return np.empty(0, np.int64)
    log_probs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
    log_probs -= np.logaddexp.reduce(log_probs, axis=0)
    states = np.array(spelled)
    path_scores = np.append(log_probs[0, states[0]], np.full(len(states) - 1, -np.inf))
    backpointers = []
    for frame_log_probs in log_probs[1:]:
        advance_scores = np.append(-np.inf, path_scores[:-1])
        backpointers.append(advance_scores > path_scores)
        path_scores = np.maximum(advance_scores, path_scores) + frame_log_probs[states]
    path = [len(states) - 1]
    for frame_backpointers in reversed(backpointers):
        path.append(path[-1] - int(frame_backpointers[path[-1]]))
    return states[path[::-1]]
