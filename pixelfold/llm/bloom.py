"""Bloom filter cascades (Larisch et al., 2017), built and probed with built-in functions only.

The first filter stores the member keys, the second stores the first's false positives, the third
stores the member keys that pass the second, and so on until a filter has no false positives.
Membership tests are exact for every key in the universe that the cascade was built over.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pixelfold.runtime.scratch import materialize_to_parquet

# Filters are sent to the executors as part of the query plan, so their size is capped.
MAX_FILTER_BYTES = 32 << 20

# False positive rate of each filter after the first.
_LATER_LEVEL_ERROR_RATE = 1 / 16

# Number of 64-bit words per row when collecting a filter to the driver.
_WORDS_PER_ROW = 4096


class FilterTooLarge(ValueError):
    """Raised when the keys require a filter larger than ``MAX_FILTER_BYTES``."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter's bitset, stored as signed 64-bit words, and its hash function seeds."""

    words: list[int]
    seeds: list[int]

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain ``key``. False positives are possible."""
        # Spark constant-folds this into one array literal, avoiding an expression per word.
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(seed: Column) -> Column:
            word_index, bit_index = _place(key, seed, len(self.words))
            return bit_get(words[word_index], bit_index) == 1

        return forall(lit(self.seeds), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, each storing the false positives of the previous one."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade that distinguishes the keys in ``members_df`` from others in ``universe_df``.

    Both have a single ``key`` column and may contain duplicates. ``universe_df`` is scanned once,
    and only keys that pass the first filter are shuffled. That filter is sized from the upper
    bound ``universe_size`` to produce about as many false positives as there are members.
    """
    key, levels = col("key"), []
    included_df, excluded_df = members_df, universe_df
    while key_count := included_df.count():
        error_rate = (
            _LATER_LEVEL_ERROR_RATE
            if levels
            else key_count / max(universe_size, 2 * key_count)
        )
        levels.append(_build_filter(included_df, key_count, error_rate, len(levels)))
        false_positives_df = excluded_df.filter(levels[-1].passes(key))
        if len(levels) == 1:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "key", "anti"
            )
        included_df, excluded_df = (
            materialize_to_parquet(false_positives_df, "false-positives"),
            included_df,
        )
    return BloomCascade(levels)


def _build_filter(
    keys_df: DataFrame, key_count: int, error_rate: float, level: int
) -> BloomFilter:
    hash_count = math.ceil(-math.log2(error_rate))
    word_count = math.ceil(key_count * hash_count / math.log(2) / 64)
    if 8 * word_count > MAX_FILTER_BYTES:
        raise FilterTooLarge(
            f"A filter of {key_count} keys takes over {MAX_FILTER_BYTES} bytes"
        )
    words = [0] * word_count
    seeds = [64 * level + i for i in range(hash_count)]
    word_index, bit_index = _place(col("key"), col("seed"), len(words))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    probes_df = keys_df.select("key", explode(lit(seeds)).alias("seed"))
    words_df = probes_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    blocks = words_df.groupBy(floor(col("word") / _WORDS_PER_ROW))
    blocks = blocks.agg(collect_list(struct("word", "bits")).alias("block"))
    for block in blocks.select("block.word", "block.bits").collect():
        for position, bits in zip(*block):
            words[position] = bits
    return BloomFilter(words, seeds)


def _place(key: Column, seed: Column, word_count: int) -> tuple[Column, Column]:
    position = pmod(xxhash64(seed, key), lit(64 * word_count))
    return shiftright(position, 6).cast("int"), (position % 64).cast("int")
