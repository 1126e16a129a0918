"""Minimal perfect hashing of digests using multi-level bitsets (Limasset et al., 2017).

Each level hashes the remaining digests into twice as many bits and sets the bits hit by exactly one
digest. A digest's slot is its bit's rank: the number of set bits before it. This takes about 3.3
bits per digest.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from pixelfold.llm.arrays import counts_to_offsets, hash64


@dataclass(frozen=True)
class PerfectHash:
    """The bitsets of all levels packed into 64-bit words, and the size of each level in bits."""

    words: np.ndarray
    level_sizes: list[int]

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Hash distinct digests, given as rows of 64-bit words, to slots ``0 .. n - 1``."""
        levels = []
        while len(digests):
            num_bits = 64 * -(-len(digests) // 32)
            positions = _hash_to_slots(digests, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            digests = digests[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little")
        return cls(bits.view("<u8"), [len(level) for level in levels])

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Digests outside the build set get an arbitrary slot."""
        rank_offsets = counts_to_offsets(np.bitwise_count(self.words))
        slots = np.zeros(len(digests), np.int64)
        pending = np.arange(len(digests))
        for level, (num_bits, offset) in enumerate(
            zip(self.level_sizes, counts_to_offsets(self.level_sizes))
        ):
            word_idx, bit_idx = np.divmod(
                offset + _hash_to_slots(digests[pending], level, num_bits), 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self.words[word_idx] & mask != 0
            ranks = rank_offsets[word_idx] + np.bitwise_count(
                self.words[word_idx] & mask - np.uint64(1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_slots(digests: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = reduce(lambda salt, word: hash64(word, salt), digests.T, level)
    return (hashes % np.uint64(num_bits)).astype(np.int64)
