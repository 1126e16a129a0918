"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access.

The most frequent symbol pairs are repeatedly replaced with new symbols. Each pass replaces many
pairs at once using vectorized NumPy operations. If two overlap, the more frequent takes priority.
"""

from dataclasses import dataclass, fields

import numpy as np

from pixelfold.llm.arrays import counts_to_offsets, concat_ranges

MAX_RULES = 1 << 14

# Number of symbols between the token offsets stored in the seek index.
SEEK_INDEX_INTERVAL = 1024

# A rule takes as much space as four symbols, so replacing a rarer pair saves nothing.
_MIN_COUNT = 5

# Maximum number of rules created by the first pass. Each later pass may triple the total.
_FIRST_RULES = 256

# Stop after the first pass that removes less than this fraction of the symbols.
_MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into ``symbols``, where values >= ``first_rule`` are nonterminals.

    Rule ``i`` expands to ``rules[2 * i]`` and ``rules[2 * i + 1]``. Its full expansion contains
    ``expansion_lengths[i]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    symbols: np.ndarray
    expansion_lengths: np.ndarray
    marks: np.ndarray

    SCHEMA = "first_rule int, rules binary, symbols binary, expansion_lengths binary, marks binary"

    def to_row(self) -> dict:
        """Serialize to a row matching ``SCHEMA``, with arrays as little-endian unsigned integers.

        Symbols are 16-bit if ``first_rule`` <= 61,440 and 32-bit otherwise. The rest are 32-bit.
        """
        arrays = {
            field.name: getattr(self, field.name).tobytes()
            for field in fields(self)[1:]
        }
        return {"first_rule": self.first_rule, **arrays}

    @classmethod
    def from_row(cls, row: dict) -> "Grammar":
        """Deserialize a row produced by :meth:`to_row`."""
        symbol_dtype = _symbol_dtype(row["first_rule"])
        dtypes = {
            "rules": symbol_dtype,
            "symbols": symbol_dtype,
            "expansion_lengths": "<u4",
            "marks": "<u4",
        }
        return cls(
            row["first_rule"],
            *(np.frombuffer(row[name], dtypes[name]) for name in dtypes),
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the blocks that cover them."""
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.symbols[
            start_block * SEEK_INDEX_INTERVAL : stop_block * SEEK_INDEX_INTERVAL
        ].astype(np.int64)
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.expansion_lengths]
        )
        is_used = np.bincount(symbols, minlength=len(lengths)) > 0
        expansions = self._expand(np.flatnonzero(is_used))
        token_ids = expansions[
            concat_ranges(
                counts_to_offsets(lengths * is_used)[symbols], lengths[symbols]
            )
        ]
        base_offset = int(self.marks[start_block])
        return token_ids[start - base_offset : stop - base_offset]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while len(positions := np.flatnonzero(symbols >= self.first_rule)):
            rule_offsets = 2 * (symbols[positions] - self.first_rule)
            symbols[positions] = self.rules[rule_offsets]
            symbols = np.insert(symbols, positions + 1, self.rules[rule_offsets + 1])
        return symbols.astype("<u4")


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress a non-empty array of token ids into a grammar."""
    first_rule = int(token_ids.max()) + 1
    symbols = token_ids.astype(_symbol_dtype(first_rule))
    rule_capacity = min(MAX_RULES, np.iinfo(symbols.dtype).max + 1 - first_rule)
    rules = np.zeros((0, 2), symbols.dtype)
    lengths = np.ones(first_rule, "<u4")
    while len(rules) < rule_capacity:
        prev_size = len(symbols)
        max_pairs = min(max(_FIRST_RULES, 2 * len(rules)), rule_capacity - len(rules))
        symbols, pairs = _replace_pairs(symbols, len(lengths), max_pairs)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype="<u4")])
        if len(symbols) > (1 - _MIN_GAIN) * prev_size:
            break
    seek_index = counts_to_offsets(lengths[symbols])[:-1:SEEK_INDEX_INTERVAL].astype(
        "<u4"
    )
    return Grammar(first_rule, rules.ravel(), symbols, lengths[first_rule:], seek_index)


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace up to ``max_pairs`` frequent pairs with new symbols starting at ``next_symbol``.

    Returns the rewritten sequence and the replaced pairs.
    """
    width = symbols.itemsize
    pairs = np.ndarray(
        len(symbols) - 1, f"<u{2 * width}", symbols, strides=(width,)
    ).copy()
    distinct, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= _MIN_COUNT)
    top_pairs = distinct[
        frequent[
            np.lexsort((_hash_pairs(distinct[frequent]), -counts[frequent]))[:max_pairs]
        ]
    ]
    if len(top_pairs) == 0:
        return symbols, np.zeros((0, 2), symbols.dtype)

    # On a hash collision, the less frequent pairs are deferred to the next pass.
    rank_by_hash = np.zeros(1 << 18, np.uint16)
    rank_by_hash[_hash_pairs(top_pairs[::-1])] = np.arange(len(top_pairs))[::-1]
    rank = rank_by_hash.take(_hash_pairs(pairs))
    # Break ties in favour of even positions, so that a run of one symbol is halved in one pass.
    priority = rank * np.uint16(2)
    priority[1::2] += 1
    priority |= (top_pairs.take(rank) != pairs) * np.uint16(0xFFFF)
    padded = np.pad(priority, 1, constant_values=0xFFFF)
    positions = np.flatnonzero((priority < padded[:-2]) & (priority < padded[2:]))

    rank = rank[positions]
    is_used = np.bincount(rank, minlength=len(top_pairs)) > 0
    symbols[positions] = (
        (next_symbol + is_used.cumsum() - 1).astype(symbols.dtype).take(rank)
    )
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    return symbols.take(np.flatnonzero(keep_mask)), top_pairs[is_used].view(
        symbols.dtype
    ).reshape(-1, 2)


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """Hash pairs to 18 bits using Fibonacci (golden ratio) hashing."""
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits) >> bits - 18


def _symbol_dtype(first_rule: int) -> str:
    return "<u2" if first_rule <= (1 << 16) - MAX_RULES // 4 else "<u4"
