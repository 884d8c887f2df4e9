"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

from orderloom.llm.arrays import compute_offsets, splitmix64

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_LETTER_CODE_POINT_LIMIT = 0x40000


class TokenizedTexts:
    """A batch of ``texts`` tokenized into lowercase runs of letters, marks and digits.

    The texts are concatenated in ``code_points``, each followed by a newline, and start at
    ``text_offsets``. ``starts`` and ``ends`` are word boundaries in that array. ``word_offsets``
    holds the index of each text's first word.
    """

    def __init__(self, texts: list[str]) -> None:
        self.code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32
        )
        self.text_offsets = compute_offsets(texts) + np.arange(len(texts) + 1)
        lowercased = _case_folding_table()[self.code_points]
        boundaries = np.flatnonzero(np.diff(lowercased > 0, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.word_offsets = np.searchsorted(self.starts, self.text_offsets)

        # Polynomial rolling hash: prefix sums give the hash of any substring in constant time.
        self._sums = np.zeros(len(lowercased) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(lowercased)) * lowercased, out=self._sums[1:])
        self._to_origin = _powers(_INVERSE_HASH_BASE, len(lowercased))[self.starts]

    def text_index(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(
            np.arange(len(self.word_offsets) - 1), np.diff(self.word_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return splitmix64(
            (self._sums[self.ends] - self._sums[self.starts]) * self._to_origin
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` and hashes of their first ``length`` characters.

        A prefix hashes differently from a whole word with the same characters.
        """
        word_idx = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[word_idx]
        return word_idx, splitmix64(
            ~(
                (self._sums[starts + length] - self._sums[starts])
                * self._to_origin[word_idx]
            )
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to 0 for non-word characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    table[:_LETTER_CODE_POINT_LIMIT] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    ]
    return table
