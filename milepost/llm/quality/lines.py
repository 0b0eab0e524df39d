"""Language-agnostic feature extraction for lines of text."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from milepost.llm.batches import lengths_to_offsets
from milepost.llm.words import CharacterBuffer, WordTokens, mix64, hash_ngrams

_CHAR_CLASSES = range(9)
_SPACE, _VOWEL, _LETTER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _PAUSE, _SYMBOL = (
    _CHAR_CLASSES
)


@dataclass(frozen=True)
class LineFeatures:
    """The document index (``owners``), length and feature vector of each non-blank line."""

    owners: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Compute features for every non-blank line in a batch of texts."""
    characters = CharacterBuffer(texts)
    words = WordTokens(characters)
    ends = np.flatnonzero(characters.points == ord("\n"))
    lengths = np.diff(ends, prepend=-1) - 1
    starts, num_lines = ends - lengths, len(ends)
    doc_indices = np.searchsorted(characters.bounds, ends, "right") - 1

    classes = characters.table(_classify_char)[characters.points]
    bins = np.repeat(np.arange(num_lines) * len(_CHAR_CLASSES), lengths + 1) + classes
    class_counts = np.bincount(bins, minlength=num_lines * len(_CHAR_CLASSES)).reshape(
        num_lines, len(_CHAR_CLASSES)
    )

    word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
    word_line_ids = np.repeat(np.arange(num_lines), word_counts)
    word_lengths = words.ends - words.starts

    def mean_per_word(
        line_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_ids, weights, num_lines) / np.maximum(word_counts, 1)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return each line's number of duplicate word n-grams divided by its word count."""
        ngram_starts, hashes = hash_ngrams(words.hashes, word_line_ids, n)
        keys = np.sort(
            word_line_ids[ngram_starts] << 32 | (hashes >> 32).view(np.int64)
        )
        return mean_per_word(keys[1:][keys[1:] == keys[:-1]] >> 32)

    line_hashes = np.diff(
        lengths_to_offsets(words.hashes.view(np.int64))[lengths_to_offsets(word_counts)]
    )
    _, group_ids, group_sizes = np.unique(
        mix64(line_hashes.view(np.uint64)).view(np.int64) + doc_indices,
        return_inverse=True,
        return_counts=True,
    )
    features = np.column_stack(
        [
            np.log1p(lengths),
            np.log1p(word_counts),
            np.sqrt(class_counts / (lengths[:, None] + 1)),
            np.log1p(mean_per_word(word_line_ids, word_lengths)),
            mean_per_word(word_line_ids[word_lengths <= 3]),
            mean_per_word(word_line_ids[word_lengths >= 16]),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
            np.log(group_sizes[group_ids]),
            classes[starts] == _CAPITAL,
            classes[ends - 1] == _STOP,
        ]
    )
    non_blank = class_counts[:, _SPACE] <= lengths
    return LineFeatures(doc_indices[non_blank], lengths[non_blank], features[non_blank])


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    if unicodedata.category(character)[0] in "LM":
        return (
            _VOWEL if unicodedata.normalize("NFD", character)[0] in "aeiou" else _LETTER
        )
    if character.isnumeric():
        return _DIGIT
    if character in ".?。":
        return _STOP
    if character == "!":
        return _EXCLAMATION
    return _PAUSE if character in ",;:'\"()-–—‘’“”«»、" else _SYMBOL
