"""Edit distance between two lists of words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def word_edit_distance(reference: Sequence[str], hypothesis: Sequence[str]) -> int:
    """Return the word-level Levenshtein distance: the minimum number of substitutions, insertions and deletions.

    Uses the bit-vector algorithm of Myers (1999). Each column of the dynamic programming matrix is encoded as two
    bitmasks of positive and negative vertical deltas, which keeps it fast on long texts.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(reference):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(reference)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for word in hypothesis:
        matches = word_masks.get(word, 0) | vertical_neg
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | matches
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (horizontal_neg | ~(diagonal_zero | horizontal_pos)) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return len(hypothesis) + vertical_pos.bit_count() - vertical_neg.bit_count()
