"""Vectorized word and character operations on batches of texts.

A word is a run of characters other than the six ASCII whitespace characters. Words and sliding windows of words
(n-grams) are compared by their 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from featureyard.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    make_text_udf,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WINDOW_BASE = 0x2545F4914F6CDD1D


class Windows(NamedTuple):
    """Word n-grams: each one's hash, the index of its text, and the position of its first word in that text."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


class Words:
    """The words in a text column, indexed consecutively across all texts. A null text has no words."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = _newline_terminated_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Hash each word as ``hash_slices`` does. Most fit in one 8-byte block, so only longer words are split."""
        sizes = self.ends - self.starts
        hashes = _block_hash_terms(self.data, self.starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        hashes[long_indices] += hash_slices(
            self.data, self.starts[long_indices] + 8, self.ends[long_indices]
        )
        return hashes

    def windows(self, width: int, whole_if_short: bool = False) -> Windows:
        """Return each text's n-grams of ``width`` words. With ``whole_if_short``, a shorter non-empty text yields one."""
        padding = width - 1
        padded_starts = self.offsets[:-1] + padding * np.arange(len(self.counts))
        padded_hashes = np.zeros(len(self) + padding * len(self.counts), np.int64)
        padded_hashes[ranges(padded_starts, self.counts)] = self.hashes()
        window_counts = np.maximum(
            self.counts - padding, whole_if_short & (self.counts > 0)
        )
        hashes = hash_windows(padded_hashes, width)[
            ranges(padded_starts, window_counts)
        ]
        return Windows(
            hashes, sizes_to_parent_indices(window_counts), ranges(0, window_counts)
        )

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def joined(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[memoryview, np.ndarray]:
        """Concatenate the selected words, each followed by a space, and return the bytes and word offsets."""
        sizes = (self.ends - self.starts + 1)[selection]
        data = self.data[ranges(self.starts[selection], sizes)]
        offsets = sizes_to_offsets(sizes)
        data[offsets[1:] - 1] = 0x20
        return memoryview(data), offsets


def word_count(text: Column | str) -> Column:
    """Count the words in each text, returning 0 for null."""
    return make_text_udf(lambda texts: pa.array(Words(texts).counts), "bigint")(text)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts, and the count for each text."""
    points = np.frombuffer(
        _newline_terminated_bytes(texts)[0].tobytes().decode().encode("utf-32-le"),
        np.int32,
    )
    return points, pc.utf8_length(texts).fill_null(0).to_numpy() + 1


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of ``data`` in 8-byte blocks."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * ranges(0, block_counts)
    terms = _block_hash_terms(
        data, block_starts, np.repeat(ends, block_counts) - block_starts
    )
    return np.diff(sizes_to_offsets(terms)[sizes_to_offsets(block_counts)])


def _block_hash_terms(
    data: np.ndarray, block_starts: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Compute each block's contribution to its slice's hash. ``remaining_bytes`` is counted from the block's start."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return mix64(
        mix64(
            uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        + remaining_bytes
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.int64)
    for offset in range(width):
        hashes *= _WINDOW_BASE
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def _newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the newline-terminated texts, and the byte offset of each text."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
