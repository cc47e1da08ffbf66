"""Pre-tokenization that matches tiktoken's split boundaries exactly.

The `regex` package and tiktoken bundle their own Unicode tables. A letter defined only in the newer tables
continues a word in one library but ends it in the other, so such characters are masked before matching.
"""

import re
import sys
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

from pickwise.llm.arrays import find_run_bounds

# A Unicode noncharacter, guaranteed never to be assigned.
_UNASSIGNED = "\uffff"
_SURROGATES = range(0xD800, 0xE000)


class RegexSplitter:
    """Splits text into regex matches. The pattern must match at every position."""

    def __init__(self, pattern: str) -> None:
        self.pattern = regex.compile(pattern)
        self._newer = _compile_char_class(newer_characters())

    def masked(self, text: str) -> str:
        """Mask characters unknown to tiktoken, preserving length, so that `pattern` finds tiktoken's boundaries."""
        return text if text.isascii() else self._newer.sub(_UNASSIGNED, text)

    def pieces(self, text: str) -> list[str]:
        """Split `text` into pre-tokens that concatenate back to the original."""
        masked_text = self.masked(text)
        matches = self.pattern.findall(masked_text)
        if masked_text == text:
            return matches
        return [
            text[start:stop]
            for start, stop in pairwise(accumulate(map(len, matches), initial=0))
        ]


@cache
def newer_characters() -> str:
    """Return the characters that are assigned in `regex` but unassigned in tiktoken, in code point order."""
    all_chars = "".join(
        map(
            chr,
            [*range(_SURROGATES.start), *range(_SURROGATES.stop, sys.maxunicode + 1)],
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # tiktoken drops any text that its pattern does not match.
    probe_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return probe_encoding.decode(
        probe_encoding.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars))
    )


def _compile_char_class(characters: str) -> re.Pattern:
    if not characters:
        return re.compile("(?!)")
    starts, stops = find_run_bounds(
        np.array([*map(ord, characters)]) - np.arange(len(characters))
    )
    ranges = "".join(
        f"{characters[start]}-{characters[stop - 1]}"
        for start, stop in zip(starts, stops)
    )
    # Check one wide range first to reject most characters before trying the many narrow ranges.
    return re.compile(f"[{characters[0]}-{characters[-1]}](?<=[{ranges}])")
