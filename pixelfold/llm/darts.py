"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

For each element, a Poisson process generates points ("darts") in the weight-rank plane. The plane
is divided into unit areas whose darts are derived from a hash, so they are the same for all
documents. A dart hits a set if it falls below the set's weight for that element. Each dart maps to
one signature coordinate, which stores the minimum rank of its hits. The probability that two
signatures match at a coordinate equals their weighted Jaccard similarity. For n elements and k
coordinates this takes about n + k log k hashes, compared with n * k for classic MinHash.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from pixelfold.llm.arrays import hash64, counts_to_row_indices, concat_ranges
from pixelfold.llm.words import count_per_text, split_words

# Poisson(1) CDF scaled to 64 bits: a hash that exceeds i of these thresholds yields i darts.
_POISSON_LIMITS = np.array(
    [
        int(2**64 * sum(1 / math.factorial(j) for j in range(i + 1)) / math.e)
        for i in range(14)
    ],
    np.uint64,
)
_NO_DART = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Sorted distinct shingle hashes per text, with occurrence counts and per-text offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return counts_to_row_indices(np.diff(self.bounds))

    @property
    def weights(self) -> np.ndarray:
        """The sublinear term frequency of each shingle."""
        return sublinear_tf(self.counts)

    @property
    def totals(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.bounds[:-1])


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Weight a shingle that occurs n times by 1 + ln n, so frequent shingles do not dominate."""
    return np.log(np.maximum(counts, 1)) + (counts > 0)


def shingle(texts: pa.Array, size: int) -> ShingleSets:
    """Hash every n-gram of ``size`` words in each text of a batch.

    A shorter text yields one shingle. A text with no words yields one shingle hashed from its raw
    bytes, so it only matches identical texts.
    """
    words = split_words(texts)
    counts = np.maximum(words.counts - size + 1, 1)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], size), 0)
    ngram_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        ngram_hashes = hash64(padded[shift : shift + len(ngram_hashes)], ngram_hashes)
    row_starts = words.bounds[:-1] + size * np.arange(len(texts))
    for row in np.flatnonzero(words.counts == 0):
        start, end = words.text_bounds[row : row + 2]
        ngram_hashes[row_starts[row]] = xxhash.xxh3_64_intdigest(words.raw[start:end])
    return ShingleSets(
        *count_per_text(
            counts_to_row_indices(counts),
            ngram_hashes[concat_ranges(row_starts, counts)],
            len(texts),
        )
    )


def compute_signatures(shingle_sets: ShingleSets, signature_size: int) -> np.ndarray:
    """Return, for each set and coordinate, the minimum rank of the darts that hit the set."""
    weights = shingle_sets.weights
    # Split each element's weight into cells of height 1; the top cell may be partial.
    cell_counts = np.ceil(weights).astype(np.int64)
    element = counts_to_row_indices(cell_counts)
    level = concat_ranges(0, cell_counts)
    set_indices = shingle_sets.owners[element]
    cell_hashes = hash64(shingle_sets.hashes[element], level)
    heights = np.minimum(4096 * (weights[element] - level), 4096).astype(np.uint64)

    min_ranks = np.full((len(shingle_sets.bounds) - 1, signature_size), _NO_DART)
    stride = np.ceil(
        signature_size * (math.log(signature_size) + 1) / shingle_sets.totals
    ).astype(np.int64)
    for iteration in count():
        strip_counts = stride[set_indices]
        cell = counts_to_row_indices(strip_counts)
        strip = concat_ranges(iteration * strip_counts, strip_counts).astype(np.uint64)
        area_hashes = hash64(cell_hashes[cell], strip)
        darts_per_area = np.searchsorted(_POISSON_LIMITS, area_hashes)
        area = counts_to_row_indices(darts_per_area)
        darts = hash64(area_hashes[area], concat_ranges(1, darts_per_area))
        cell = cell[area]
        # Dart bit layout: rank within the strip (36 bits), coordinate (16), height (12).
        rank = np.where(
            darts & 0xFFF < heights[cell], strip[area] << 36 | darts >> 28, _NO_DART
        )
        coordinate = ((darts >> 12 & 0xFFFF) * signature_size >> 16).astype(np.int64)
        np.minimum.at(
            min_ranks.ravel(), set_indices[cell] * signature_size + coordinate, rank
        )

        is_incomplete = (min_ranks == _NO_DART).any(axis=1)[set_indices]
        if not is_incomplete.any():
            return min_ranks
        set_indices = set_indices[is_incomplete]
        cell_hashes = cell_hashes[is_incomplete]
        heights = heights[is_incomplete]


def bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` coordinates, with its index, into an LSH bucket key."""
    keys = np.arange(signatures.shape[1] // rows_per_band)
    for row in range(rows_per_band):
        keys = hash64(signatures[:, row::rows_per_band], keys)
    return keys
