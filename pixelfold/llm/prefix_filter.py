"""Task-local candidate filters for an exact set-similarity join.

With words sorted in one global order, rarest first, two sets can only meet the threshold if their
short prefixes share a word. A posting records one prefix word of one line. Postings for the same
word are then filtered by length, by position (Xiao et al., 2008) and by a parity bitmap (Sandes et
al., 2020). None of these filters produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import Column

from pixelfold.llm.arrays import counts_to_offsets, concat_ranges, slice_by_budget

# Maximum set sizes for bitmaps of 1, 2, 4, 8 and 16 64-bit words. Larger sets use 32 words.
_CLASS_LIMITS = 48 * 2 ** np.arange(5)

# Sentinel distance for candidates that were not evaluated.
UNSEEN = 1 << 14

_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as a fraction to avoid rounding errors in the filter bounds."""

    top: int
    bottom: int

    @classmethod
    def of(cls, value: float) -> "Threshold":
        """Create a threshold from a float in the range (0, 1]."""
        if not 0 < value <= 1:
            raise ValueError(
                f"A similarity threshold must be above 0 and at most 1, not {value}"
            )
        return cls(*Fraction(value).limit_denominator(10_000).as_integer_ratio())

    def is_reached(
        self, intersection: Column | int, union: Column | int
    ) -> Column | bool:
        """Check whether two sets meet the threshold, given their intersection and union sizes."""
        return intersection * self.bottom >= union * self.top

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match one of ``size`` words (length filter)."""
        return -(-size * self.top // self.bottom)

    def largest_partner(self, size: np.ndarray, suffix_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set (positional filter).

        Assumes that only the last ``suffix_size`` words can be shared.
        """
        return suffix_size * (self.top + self.bottom) // self.top - size

    def overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the minimum overlap of two matching sets whose sizes add up to ``size_sum``."""
        return -(-size_sum * self.top // (self.top + self.bottom))


def length_class(sizes: np.ndarray) -> np.ndarray:
    """Return the length class of each set size. Class ``c`` uses bitmaps of ``2 ** c`` words."""
    return np.searchsorted(_CLASS_LIMITS, sizes)


def parity_bitmaps(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flip one bit per element of each set, and return the packed bitmaps and their offsets.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    widths = 1 << length_class(sizes)
    offsets = counts_to_offsets(widths)
    bits = (hashes & 0xFFFF).astype(np.int64)
    word_idx = np.repeat(offsets[:-1], sizes) + (
        bits >> 6 & np.repeat(widths - 1, sizes)
    )
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (bits & 63))
    return bitmaps, offsets


def posting_dtype(class_idx: int) -> np.dtype:
    """Return the packed posting dtype for a length class.

    Only postings with ``seeks`` set probe for earlier lines.
    """
    scalar_fields = {
        "word": "u4",
        "size": "i4",
        "rest": "i4",
        "seeks": "?",
        "line": "i4",
        "doc_id": "i8",
    }
    return np.dtype([*scalar_fields.items(), ("bitmap", "u8", (1 << class_idx,))])


def to_byte_planes(
    postings: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Serialize postings, taken in ``order`` and split at ``offsets``, into byte-transposed blobs.

    A blob stores the first byte of every posting, then the second, and so on. Most of these byte
    planes are nearly constant, so they compress very well in the shuffle.
    """
    rows = postings.view(np.uint8).reshape(-1, postings.itemsize).take(order, axis=0)
    return [rows[start:end].T.tobytes() for start, end in pairwise(offsets.tolist())]


def from_byte_planes(blobs: list[bytes], class_idx: int) -> np.ndarray:
    """Deserialize blobs from :func:`to_byte_planes` into the postings of one length class."""
    dtype = posting_dtype(class_idx)
    planes = np.hstack(
        [np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1) for blob in blobs]
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def build_postings(
    columns: dict[str, np.ndarray], threshold: Threshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield pairs of a length class and its packed postings.

    ``columns`` has one entry per posting, where ``bitmap`` is the offset of the line's bitmap in
    ``bitmaps``. A pair is compared in the class of its smaller set, so a posting is also replicated
    to the lower classes it could match, with its bitmap XOR-folded to their width.
    """
    classes = length_class(columns["size"])
    min_classes = length_class(threshold.smallest_partner(columns["size"]))
    for source_class in np.flatnonzero(np.bincount(classes)):
        rows = np.flatnonzero(classes == source_class)
        bitmaps = columns["bitmaps"][
            columns["bitmap"][rows, None] + np.arange(1 << source_class)
        ]
        for target_class in range(source_class, min_classes[rows].min() - 1, -1):
            in_range = min_classes[rows] <= target_class
            rows, bitmaps = rows[in_range], bitmaps[in_range]
            if target_class < source_class:
                bitmaps = (
                    bitmaps[:, : 1 << target_class] ^ bitmaps[:, 1 << target_class :]
                )
            postings = np.empty(len(rows), posting_dtype(target_class))
            for name in postings.dtype.names:
                postings[name] = bitmaps if name == "bitmap" else columns[name][rows]
            yield target_class, postings


def filter_candidate_pairs(
    postings: np.ndarray, threshold: Threshold, exhaustive: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, indices of earlier postings that pass all filters, and their distances.

    Unless ``exhaustive`` is set, a probe stops at the first scan window with multiple candidates,
    so a word shared by many similar lines takes linear time. It then yields the nearest candidate,
    plus a self-pair at distance ``UNSEEN`` to signal that more candidates remain.
    """
    keys = postings["word"].astype(np.int64) << 31 | postings["size"]
    order = np.argsort(keys)
    keys = keys[order]
    doc_id = postings["doc_id"][order]
    line = postings["line"][order]
    size, suffix_size = (
        postings[name][order].astype(np.int64) for name in ("size", "rest")
    )
    max_match_size = threshold.largest_partner(size, suffix_size)
    low = np.searchsorted(keys, keys - size + threshold.smallest_partner(size))
    high = np.searchsorted(keys, keys - size + max_match_size, "right")
    max_distance = size + max_match_size - 2 * threshold.overlap(size + max_match_size)
    bitmap_columns = np.ascontiguousarray(postings["bitmap"][order].T)

    active_probes = np.flatnonzero(postings["seeks"][order] & (high > low))
    window_size = 32
    while len(active_probes):
        counts = np.minimum(high[active_probes] - low[active_probes], window_size)
        window_ends = low[active_probes] + counts
        for rows in slice_by_budget(counts, _PAIRS_PER_BATCH):
            probes = np.repeat(active_probes[rows], counts[rows])
            candidates = concat_ranges(low[active_probes[rows]], counts[rows])
            distance = np.zeros(len(probes), np.int16)
            for column in bitmap_columns:
                distance += np.bitwise_count(column[probes] ^ column[candidates])
            within_bound = np.flatnonzero(distance <= max_distance[probes])
            probes = probes[within_bound]
            candidates = candidates[within_bound]
            distance = distance[within_bound]

            size_sum = size[probes] + size[candidates]
            min_overlap = threshold.overlap(size_sum)
            same_doc = doc_id[candidates] == doc_id[probes]
            is_earlier = np.where(
                same_doc,
                line[candidates] < line[probes],
                doc_id[candidates] < doc_id[probes],
            )
            may_match = (suffix_size[candidates] >= min_overlap) & (
                distance <= size_sum - 2 * min_overlap
            )
            selected = np.flatnonzero(is_earlier & may_match)
            if not exhaustive:
                selected = selected[np.argsort(distance[selected], kind="stable")]
                matched_probes, nearest, match_counts = np.unique(
                    probes[selected], return_index=True, return_counts=True
                )
                selected = selected[nearest]
                stopped_probes = matched_probes[match_counts > 1]
                high[stopped_probes] = 0
                yield order[stopped_probes], order[stopped_probes], np.full(
                    len(stopped_probes), UNSEEN, np.int16
                )
            yield order[probes[selected]], order[candidates[selected]], distance[
                selected
            ]
        low[active_probes] = window_ends
        active_probes = active_probes[window_ends < high[active_probes]]
        window_size = 2 * window_size
