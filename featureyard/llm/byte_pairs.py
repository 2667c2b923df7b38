"""Byte-level byte-pair encoding (BPE): encode pre-tokens to token ids and decode ids back to bytes."""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featureyard.llm.arrays import (
    to_list_array,
    flatten,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    find_runs,
)

_NO_MERGE = np.iinfo(np.int32).max
# Maximum piece length in bytes for vectorised merging (one merge per round). Longer pieces would need too many rounds.
_SHORT_PIECE = 48


class BytePairEncoder:
    """A BPE encoder that uses merge ranks as token ids. Merges the lowest-ranked pair first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.int64([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.int64(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()

    @classmethod
    def load(cls, path: str) -> BytePairEncoder:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each list of pre-tokens to token ids. Each distinct pre-token is encoded only once."""
        flat_pieces, counts = flatten(pieces)
        dict_encoded = flat_pieces.dictionary_encode()
        ids, sizes = flatten(
            self._merge(dict_encoded.dictionary.cast(pa.binary())).take(
                dict_encoded.indices
            )
        )
        return to_list_array(
            ids, np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(counts)])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids, counts = flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        decoded = pc.binary_join(
            to_list_array(
                self._tokens.take(pc.if_else(in_range, flat_ids, None)), counts
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        is_short = sizes <= _SHORT_PIECE
        self._merge_in_rounds(
            ids,
            ranges(offsets[:-1][is_short], sizes[is_short]),
            sizes_to_parent_indices(sizes[is_short]),
        )
        for piece_idx in np.flatnonzero(~is_short):
            self._merge_by_heap(ids[offsets[piece_idx] : offsets[piece_idx + 1]])
        return to_list_array(
            ids[ids >= 0].astype(np.int32), np.diff(sizes_to_offsets(ids >= 0)[offsets])
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _NO_MERGE)

    def _merge_in_rounds(
        self, ids: np.ndarray, positions: np.ndarray, piece_indices: np.ndarray
    ) -> None:
        """Apply BPE merges to a batch of pieces in place. The right token of each merged pair is set to -1."""
        ranks = np.empty(len(positions), np.int64)
        stale = np.arange(len(positions))
        while len(positions):
            ranks[stale] = _NO_MERGE
            stale = stale[
                np.append(piece_indices[1:] == piece_indices[:-1], False)[stale]
            ]
            ranks[stale] = self._ranks(ids[positions[stale]], ids[positions[stale + 1]])

            starts, sizes = find_runs(piece_indices)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            merge_idx = best_merges[can_merge] & 0xFFFFFFFF
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                ranks[merge_idx],
                -1,
            )

            is_active = np.repeat(can_merge, sizes)
            has_changed = np.zeros(len(positions), bool)
            (
                is_active[merge_idx + 1],
                has_changed[merge_idx],
                has_changed[merge_idx - 1],
            ) = (False, True, True)
            positions = positions[is_active]
            piece_indices = piece_indices[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(has_changed[is_active])

    def _merge_by_heap(self, ids: np.ndarray) -> None:
        """Apply BPE merges to one long piece in place, in O(n log n) time."""
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right], ranks[pos] = (
                rank,
                -1,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(ids):
                    ranks[left] = int(self._ranks(ids[left], ids[next_pos[left]]))
                    heapq.heappush(heap, (ranks[left], left))
