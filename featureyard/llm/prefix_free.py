"""Prefix-free parsing (Boucher et al., 2019) and suffix array construction from the parse.

A *trigger* is a fixed-width string selected by a rolling hash of its content alone. A *phrase* runs from one trigger
to the end of the next. No phrase suffix longer than a trigger is a prefix of another, so text suffixes can be ordered
by the phrase suffixes they start with, with ties broken by the phrases that follow.

Here a string is a trigger if its minimum rolling hash is at its first or last position (a closed syncmer; Edgar,
2021). Unlike a modulo test on the hash, this bounds the phrase length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from featureyard.llm.arrays import sizes_to_offsets, ranges
from featureyard.llm.words import hash_slices

MIN_DEPTH = 4

_HASH_BASE = 0x9E3779B97F4A7C15
_SLICE_BATCH_SIZE = 1 << 15


class PrefixFreeParse:
    """A parse of the texts at ``offsets`` in ``data``, used to compare suffixes by their first ``depth`` bytes.

    Shorter suffixes are excluded. Every other suffix belongs to the phrase in which it starts, and contains that
    phrase's closing trigger within its first ``depth`` bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int) -> None:
        gram_size = min(8, depth // MIN_DEPTH)
        self.data = data
        self.depth = depth
        self.trigger_bytes = (depth + gram_size) // 2

        is_boundary = np.zeros(len(data) + 1, bool)
        hits = _find_triggers(data, gram_size, self.trigger_bytes)
        is_boundary[
            hits[
                hits + self.trigger_bytes
                <= offsets[np.searchsorted(offsets, hits, "right")]
            ]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        self.starts = boundaries[:-1]
        self._closings = boundaries[1:]
        self.texts = np.searchsorted(offsets, self.starts, "right") - 1
        text_ends = offsets[self.texts + 1]
        self.ends = np.minimum(self._closings + self.trigger_bytes, text_ends)
        self.n_suffixes = np.maximum(
            np.minimum(self._closings, text_ends - depth + 1) - self.starts, 0
        )
        self._last_of_text = np.searchsorted(self.starts, text_ends) - 1

    def trigger_hashes(self, phrases: np.ndarray) -> np.ndarray:
        """Hash the closing trigger of each phrase. Each phrase must have at least one suffix."""
        return hash_slices(self.data, self._closings[phrases], self.ends[phrases])

    def suffix_hashes(self, phrases: np.ndarray) -> np.ndarray:
        """Hash the parse suffix starting at each phrase, up to the last phrase needed to compare its text suffixes."""
        last = np.searchsorted(self.ends, self._closings[phrases] - 1 + self.depth)
        last = np.minimum(last, self._last_of_text[phrases])
        sums = sizes_to_offsets(
            hash_slices(self.data, self.starts, self.ends)
            * _powers(_HASH_BASE, len(self.starts))
        )
        return (sums[last + 1] - sums[phrases]) * _powers(
            pow(_HASH_BASE, -1, 2**64), len(self.starts)
        )[phrases]

    def suffix_array(self) -> np.ndarray:
        """Return the start offsets of the suffixes in lexicographic order. Equal suffixes keep their input order."""
        symbols = _ranks(self.data, self.starts, self.ends)
        phrases = np.flatnonzero(self.n_suffixes)
        counts = self.n_suffixes[phrases]
        dictionary_ranks = self._dictionary_ranks(symbols, phrases)
        parse_ranks = np.repeat(self._parse_ranks(symbols)[phrases + 1], counts)
        return ranges(self.starts[phrases], counts)[
            np.argsort(dictionary_ranks << 32 | parse_ranks, kind="stable")
        ]

    def _dictionary_ranks(self, symbols: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Return the rank of each suffix's start in the suffix array of the dictionary of distinct phrases."""
        _, first_indices, inverse = np.unique(
            symbols[phrases], return_index=True, return_inverse=True
        )
        distinct = phrases[first_indices]
        sizes = self._closings[distinct] - self.starts[distinct]
        ranks = _ranks(
            self.data,
            ranges(self.starts[distinct], sizes),
            np.repeat(self.ends[distinct], sizes),
        )
        return ranks[ranges(sizes_to_offsets(sizes)[inverse], self.n_suffixes[phrases])]

    def _parse_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Rank the suffixes of the parse by prefix doubling. Suffixes do not cross text boundaries."""
        ranks = symbols
        positions = np.arange(len(symbols))
        step = 1
        while (has_next := positions + step <= self._last_of_text).any():
            next_ranks = np.where(has_next, np.roll(ranks, -step), 0)
            ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1] + 1
            step = 2 * step
        return ranks


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_triggers(data: np.ndarray, gram_size: int, width: int) -> np.ndarray:
    """Return the start offsets of ``width``-byte windows whose minimum ``gram_size``-byte hash is at either end."""
    if len(data) < width:
        return np.empty(0, np.int64)
    uint64_view = np.ndarray(
        len(data) - gram_size + 1,
        "<u8",
        np.append(data, np.zeros(8, np.uint8)),
        strides=(1,),
    )
    hashes = ((uint64_view & (1 << 8 * gram_size) - 1) * _HASH_BASE >> 32).astype(
        np.uint32
    )
    rolling_min = hashes
    n_covered = 1
    n_grams = width - gram_size + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered = n_covered + step
    return np.flatnonzero(
        (hashes[: len(rolling_min)] == rolling_min)
        | (hashes[n_grams - 1 :] == rolling_min)
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)


def _ranks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 1-based dense lexicographic rank of each slice of ``data``. Intended for short slices."""
    width = (ends - starts).max(initial=1)
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)

    def copy_batch(rows: slice) -> pa.Array:
        sizes = ends[rows] - starts[rows]
        buffers = map(
            pa.py_buffer,
            (
                sizes_to_offsets(sizes),
                padded[starts[rows]][np.arange(width) < sizes[:, None]],
            ),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, *buffers])

    chunks = [
        copy_batch(slice(i, i + _SLICE_BATCH_SIZE))
        for i in range(0, len(starts) + 1, _SLICE_BATCH_SIZE)
    ]
    return (
        pc.rank(pa.chunked_array(chunks), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
