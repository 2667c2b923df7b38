"""Find word windows that occur in multiple documents, salting hot keys to avoid skew."""

from __future__ import annotations

import numpy as np

from featureyard.llm.arrays import grouping_order, mix64, ranges, find_runs
from featureyard.llm.words import Windows

# A window is a hot key if it occurs in more than this many documents in a batch.
_MAX_UNSALTED = 3


def select_and_salt_windows(
    windows: Windows, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a batch's windows to shuffle and the salt to XOR into each hash (usually 0).

    Windows are deduplicated within each document. Occurrences of a hot window are grouped under a per-batch salt.
    Its first document also emits an unsalted copy to match against other batches. A bucket therefore receives
    a window at most a few times per batch, no matter how many documents contain it.
    """
    order = grouping_order(windows.hashes)
    order = order[find_runs(windows.hashes[order], windows.owners[order])[0]]
    starts, sizes = find_runs(windows.hashes[order])
    return _assign_salts(order, starts, sizes, mix64(doc_ids[:1]) | 1)


def resalt_entries(entries: np.ndarray, reached: int) -> tuple[np.ndarray, np.ndarray]:
    """Salt hot keys among ``(hash, doc_id, ...)`` entries from multiple batches at an intermediate shuffle stage.

    Works like ``select_and_salt_windows``, so the skew from boilerplate present in every batch shrinks at each stage.
    The salt preserves the hash bits already used for partitioning.
    """
    order = np.lexsort((entries[1], entries[0]))
    starts, sizes = find_runs(entries[0, order])
    return _assign_salts(order, starts, sizes, (mix64(entries[1, :1]) | 1) * reached)


def _assign_salts(
    order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, salt: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_hot = np.repeat(sizes > _MAX_UNSALTED, sizes)
    is_unsalted = ~is_hot
    is_unsalted[starts] = True
    unsalted = np.sort(order[is_unsalted])
    salted = np.sort(order[is_hot])
    return np.concatenate([unsalted, salted]), np.repeat(
        np.append(0, salt), [len(unsalted), len(salted)]
    )


def filter_duplicate_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's entries whose key occurs more than once, grouped by key, and the size of each group."""
    order = grouping_order(entries[0])
    starts, sizes = find_runs(entries[0][order])
    is_duplicate = sizes > 1
    return (
        entries.take(order[ranges(starts[is_duplicate], sizes[is_duplicate])], axis=1),
        sizes[is_duplicate],
    )
