"""The token vocabulary of the speech model."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

# The published pre-tokenization regex for the 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The model's special token IDs, and the label ignored by its loss function.
END_TOKEN_ID = 50257
START_TOKEN_ID = 50258
SWEDISH_TOKEN_ID = 50273
TRANSCRIBE_TOKEN_ID = 50359
NO_TIMESTAMPS_TOKEN_ID = 50363
IGNORED_LABEL = -100


@dataclass(frozen=True)
class Vocabulary:
    """Configuration for a BPE vocabulary and the special token IDs added before and after each sentence.

    Only this config is serialized to tasks; each task loads the rank file from ``folder`` or ``TOKENIZER_DIR``.
    """

    name: str = "byte_bpe_multi_50k"
    size: int = 50256
    prefix: tuple[int, ...] = (
        START_TOKEN_ID,
        SWEDISH_TOKEN_ID,
        TRANSCRIBE_TOKEN_ID,
        NO_TIMESTAMPS_TOKEN_ID,
    )
    suffix: tuple[int, ...] = (END_TOKEN_ID,)
    folder: str | None = None

    def load(self) -> tiktoken.Encoding:
        try:
            import tiktoken
        except ImportError as error:
            raise ImportError(
                "The speech jobs need tiktoken on every executor"
            ) from error
        lines = (
            Path(self.folder or os.environ["TOKENIZER_DIR"], f"{self.name}.tiktoken")
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        return tiktoken.Encoding(
            self.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
