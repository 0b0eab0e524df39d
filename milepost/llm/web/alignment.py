"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def lcs_positions(sequence: Sequence[int], other: Sequence[int]) -> set[int]:
    """Return the positions in ``sequence`` of one longest common subsequence with ``other``."""
    shared = set(sequence).intersection(other)
    if not shared:
        return set()
    positions = [i for i, item in enumerate(sequence) if item in shared]
    left = np.array([sequence[i] for i in positions], np.int64)
    right = np.array([item for item in other if item in shared], np.int64)
    return {positions[i] for i in _align(left, right, 0)}


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = offset + len(left)
    positions = [*range(offset, offset + prefix_len), *range(end - suffix_len, end)]
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset += prefix_len
    if len(left) == 1 and left[0] in right:
        positions.append(offset)
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        totals = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(totals.argmax())
        positions += _align(left[:mid], right[:split], offset)
        positions += _align(left[mid:], right[split:], offset + mid)
    return positions


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
