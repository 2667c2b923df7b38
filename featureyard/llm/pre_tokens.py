r"""Pre-tokenization that exactly matches the tiktoken library.

The split pattern uses the Unicode letter and number classes. Their contents depend on the Unicode version a regex
engine was built with, which differs between tiktoken and ``regex``. Both classes are therefore extracted from
tiktoken once and expanded into explicit ranges, which are used for any text containing a character that the two
engines classify differently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from featureyard.llm.arrays import find_runs
from featureyard.sources.vocabulary import SPLIT_PATTERN


class PreTokenizer(NamedTuple):
    """The ``spelled_out`` pattern is always correct but slower, so it is used only for texts matching ``disputed``."""

    spelled_out: str
    disputed: str

    def patterns(self, texts: pa.Array) -> Iterator[regex.Pattern]:
        """Yield the pre-tokenization pattern to use for each text."""
        default_pattern = regex.compile(SPLIT_PATTERN)
        for has_mismatch in pc.match_substring_regex(texts, self.disputed).to_pylist():
            yield regex.compile(self.spelled_out) if has_mismatch else default_pattern


@cache
def tiktoken_splitter() -> PreTokenizer:
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = f"(?V1){SPLIT_PATTERN}"
    mismatched_chars = set()
    for char_class in (r"\p{L}", r"\p{N}"):
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(bytes(encoding.encode_ordinary(all_chars)).decode())
        pattern = pattern.replace(char_class, _to_character_class(tiktoken_chars))
        mismatched_chars |= tiktoken_chars ^ set(regex.findall(char_class, all_chars))
    return PreTokenizer(
        pattern,
        _to_character_class(mismatched_chars) if mismatched_chars else r"[^\s\S]",
    )


def _to_character_class(characters: Iterable[str]) -> str:
    code_points = np.sort(list(map(ord, characters)))
    starts, sizes = find_runs(code_points - np.arange(len(code_points)))
    return (
        "["
        + "".join(
            f"{chr(first)}-{chr(first + size - 1)}"
            for first, size in zip(code_points[starts], sizes)
        )
        + "]"
    )
