"""Vectorised character and word tokenisation for small batches of texts, using NumPy."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from milepost.llm.batches import lengths_to_offsets

# The constants of the SplitMix64 generator: its odd increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to decorrelate unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class CharacterBuffer:
    """NFKC-normalised texts, each newline-terminated, concatenated into one code point array.

    Text ``i`` occupies ``points[bounds[i]:bounds[i + 1]]``. Sharp s is expanded to "ss", matching
    its uppercase form, so that case folding can be done per character.
    """

    def __init__(self, texts: Sequence[str]):
        normalised = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") + "\n"
            for text in texts
        ]
        self.points = np.frombuffer(
            "".join(normalised).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.bounds = lengths_to_offsets([len(text) for text in normalised])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def table(
        self, function: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Build a lookup table for a per-character function, to be indexed with ``points``."""
        values = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        values[self._alphabet] = [
            function(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return values


class WordTokens:
    """Word tokens for a batch of texts: runs of letters, marks and digits, or single ideographs.

    ``starts`` and ``ends`` are character offsets, ``owners`` holds each token's text index, and
    ``hashes`` are case-insensitive.
    """

    def __init__(self, characters: CharacterBuffer):
        char_classes = characters.table(_classify_char)[characters.points]
        is_continuation = (char_classes == _LETTER) & (
            np.roll(char_classes, 1) == _LETTER
        )
        in_word = char_classes != _SEPARATOR
        self.starts = np.flatnonzero(in_word & ~is_continuation)
        self.ends = np.flatnonzero(in_word & ~np.roll(is_continuation, -1)) + 1
        self.counts = np.diff(np.searchsorted(self.starts, characters.bounds))
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

        # Compute polynomial hash terms for the whole buffer, then shift each word to offset 0.
        terms = characters.table(_casefold_code_point, np.uint64)[characters.points]
        terms *= np.cumprod(np.full(len(terms), GOLDEN_RATIO_64))
        shifts = np.cumprod(np.full(len(terms), _GOLDEN_RATIO_64_INVERSE))[self.starts]
        self.hashes = mix64(np.add.reduceat(terms, self.starts) * shifts)


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram whose tokens belong to the same text."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(text_ids[:count] == text_ids[n - 1 : n - 1 + count])
    return starts, mix64(combined[starts])


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER


def _casefold_code_point(character: str) -> int:
    return (
        0 if _classify_char(character) == _SEPARATOR else ord(character.casefold()[0])
    )
