"""Split Arrow batches of text into words and hash them.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pixelfold.llm.arrays import (
    counts_to_offsets,
    flatten_bytes,
    hash64,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    slice_by_budget,
)
from pixelfold.runtime.session import limit_arrow_batch_size
from pixelfold.runtime.shipping import ship_package

SPACE, NEWLINE = b" \n"

# Byte translation tables that map every separator to a space: one for words, and one for
# whitespace-delimited tokens, which keep their case and punctuation.
WORD_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()
TOKEN_TRANSLATION = bytes(SPACE if 9 <= b <= 13 else b for b in range(256))

# Texts are processed in slices that fit in the CPU cache. A slice has at most 2 ** ROW_BITS rows.
SLICE_BYTES = 1 << 20
ROW_BITS = 10

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """The words in a batch of texts, stored as byte ranges.

    ``raw`` holds the newline-terminated texts at offsets ``text_bounds``; ``data`` is the translated
    copy. The words of text ``i`` have indices from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    raw: np.ndarray
    text_bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_row_indices(self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = hash64(self.heads(8))
        long_indices = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self._octets(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        hashes[long_indices] += row_sums(
            hash64(hash64(chunks), chunk_offsets), counts_to_offsets(chunk_counts)
        )
        return hashes

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into a uint64."""
        return self._octets(self.starts, np.minimum(self.lengths, size))

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.raw), "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array, translation: bytes = WORD_TRANSLATION) -> Words:
    """Split ``texts`` into words. A null text has no words."""
    flat_bytes, offsets = flatten_bytes(texts)
    raw = np.insert(flat_bytes, offsets[1:], NEWLINE)
    text_offsets = offsets + np.arange(len(offsets))
    # Pad the buffer so an 8-byte read is safe at any position.
    data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        raw, text_offsets, data, starts, ends, np.searchsorted(starts, text_offsets)
    )


def word_sets(texts: pa.Array) -> Iterator[set[bytes]]:
    """Yield each text's distinct words as bytes, for exact checks free of hash collisions."""
    return (
        set(text.translate(WORD_TRANSLATION).split())
        for text in texts.cast(pa.binary()).to_pylist()
    )


def count_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text in a slice, their counts and per-text offsets.

    The hashes are sorted within each text, with their lowest ``ROW_BITS`` bits shifted out.
    """
    value_bits = 64 - ROW_BITS
    keys = text_indices.astype(np.uint64) << value_bits | hashes >> ROW_BITS
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys >> value_bits, np.arange(num_texts + 1, dtype=np.uint64)
    )
    return keys & np.uint64((1 << value_bits) - 1), counts, offsets


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of bounded size. A single text is never split, however long."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_budget(np.maximum(sizes, SLICE_BYTES >> ROW_BITS), SLICE_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps a slice of texts to one value per text.

    The column is evaluated lazily, so the session's Arrow batches stay limited to ``BATCH_BYTES``
    after this call, unless the user has already set a limit.
    """

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    ship_package(spark)
    limit_arrow_batch_size(spark)
    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its result.
    return map_slices.asNondeterministic()
