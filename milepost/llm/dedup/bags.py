"""Word shingle bags (multisets), BagMinHash signatures and exact weighted Jaccard similarity.

BagMinHash is described in O. Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets",
KDD 2018. A shingle's weight is its count, so the weight levels are integers and discretisation is
lossless.
"""

from dataclasses import dataclass

import numpy as np

from milepost.llm.batches import lengths_to_offsets
from milepost.llm.words import (
    GOLDEN_RATIO_64,
    CharacterBuffer,
    WordTokens,
    mix64,
    hash_ngrams,
)

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles of ``count`` texts, each with its text index and frequency there."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and a distinct hash per repeat, so bags can be compared as sets."""
        shingle_indices, repeat_indices = _expand_counts(self.weights)
        return (
            self.owners[shingle_indices],
            self.shingles[shingle_indices]
            + repeat_indices.astype(np.uint64) * GOLDEN_RATIO_64,
        )


def shingle_bags(texts: list[str], width: int) -> ShingleBags:
    """Count each text's ``width``-word shingles. A shorter text with any words is one shingle."""
    words = WordTokens(CharacterBuffer(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    text_indices = np.repeat(np.arange(len(texts)), words.counts + padding)
    starts, shingles = hash_ngrams(hashes, text_indices, width)
    text_indices = text_indices[starts]

    keys = shingles + text_indices.astype(np.uint64)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    unique_indices = order[run_starts]
    return ShingleBags(
        len(texts),
        text_indices[unique_indices],
        shingles[unique_indices],
        np.diff(run_starts, append=len(order)),
    )


def weighted_minhash(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute a BagMinHash signature for each bag.

    Two signatures match at each position with probability equal to the weighted Jaccard similarity
    of their bags.

    Every weight level of every shingle has a Poisson process of rate 1, whose points are assigned
    to random signature positions. Each position keeps the earliest point from a level within the
    shingle's weight. Instead of iterating over levels, one parent process covers each of the ranges
    (0, 1], (1, 2], (2, 4], (4, 8] and so on, and each of its points is assigned to a level using
    one random bit per halving. A process stops once its time exceeds all of its bag's minima.
    """
    shingle_indices, range_indices = _expand_counts(np.frexp(bags.weights - 1)[1] + 1)
    lower_bounds = (1 << range_indices) >> 1
    rates = np.maximum(lower_bounds, 1)
    remaining_weights = bags.weights[shingle_indices] - lower_bounds
    text_indices = bags.owners[shingle_indices]
    seeds = mix64(bags.shingles[shingle_indices] + range_indices.astype(np.uint64))
    process_times = np.zeros(len(seeds))

    min_times = np.full(bags.count * length, np.inf)
    signatures = np.zeros(bags.count * length, np.uint64)
    active, num_draws = np.arange(len(seeds)), 0
    while len(active):
        steps = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)[
            :, None
        ]
        points = mix64(seeds[active] + steps * GOLDEN_RATIO_64)
        interarrival_times = (
            -np.log(((points >> 11).view(np.int64) + 1) * 2.0**-53) / rates[active]
        )
        times = process_times[active] + np.cumsum(interarrival_times, axis=0)
        process_times[active] = times[-1]

        random_bits = (mix64(points) >> 1).view(np.int64)
        is_accepted = (random_bits & (rates[active] - 1)) < remaining_weights[active]
        positions = (
            text_indices[active] * length + ((random_bits >> 32) * length >> 31)
        )[is_accepted]
        times = times[is_accepted]
        points = points[is_accepted]
        np.minimum.at(min_times, positions, times)
        min_indices = np.flatnonzero(times == min_times[positions])
        signatures[positions[min_indices]] = points[min_indices]

        stop_times = min_times.reshape(-1, length).max(axis=1)
        active = active[process_times[active] < stop_times[text_indices[active]]]
        num_draws = num_draws + len(steps)
    return signatures.reshape(-1, length)


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    num_signatures, length = signatures.shape
    position_hashes = mix64(signatures + np.arange(length, dtype=np.uint64))
    return (
        position_hashes.reshape(num_signatures, num_bands, length // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def weighted_jaccard_matrix(
    num_bags: int, owners: np.ndarray, shingle_hashes: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix for a small set of non-empty bags."""
    _, columns, doc_freqs = np.unique(
        shingle_hashes, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(doc_freqs[columns] > 1)
    rows = owners[shared_indices]
    columns = np.cumsum(doc_freqs > 1)[columns[shared_indices]] - 1
    num_shared = np.count_nonzero(doc_freqs > 1)
    chunk_size = max(_MATRIX_CELLS // num_bags, 1)

    intersections = np.zeros((num_bags, num_bags))
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (num_bags, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    sizes = np.bincount(owners, minlength=num_bags)
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, along with the zero-based number of each repeat."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]
