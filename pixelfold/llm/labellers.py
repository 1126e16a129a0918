"""Heuristic labelling functions that accept text as prose, reject it or abstain.

None of them depends on a language-specific vocabulary.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pixelfold.llm.arrays import hash64, row_sums
from pixelfold.llm.words import TOKEN_TRANSLATION, Words, count_per_text, split_words

# All labellers abstain on texts with fewer tokens than this.
MIN_TOKENS = 12

# Categories of quality defects that the labellers detect.
DEFECT_TYPES = ("symbols", "shouting", "repetition")


class Labeller(NamedTuple):
    """Thresholds on a text ratio: accept if <= ``accept_to``, reject if >= ``reject_from``."""

    fault: str
    accept_to: float
    reject_from: float


LABELLERS = {
    "symbol_bytes": Labeller("symbols", 0.03, 0.07),
    "tokens_with_symbols": Labeller("symbols", 0.10, 0.25),
    "tokens_ending_in_no_letter": Labeller("symbols", 0.30, 0.45),
    "doubled_punctuation": Labeller("symbols", 0.05, 0.25),
    "no_function_words": Labeller("symbols", 0.88, 0.98),
    "capital_letters": Labeller("shouting", 0.15, 0.50),
    "stuttered_tokens": Labeller("repetition", 0.08, 0.30),
    "repeated_pairs": Labeller("repetition", 0.30, 0.50),
    "repeated_phrases": Labeller("repetition", 0.15, 0.50),
}

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = _BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LOWER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,;:?'\"()-")] = _PUNCTUATION
_BYTE_CLASSES[ord(" ")] = _SPACE

_ACCEPT, _REJECT = 1, 2
_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELLERS))


def compute_vote_patterns(texts: pa.Array) -> np.ndarray:
    """Return all labeller votes for each text in a slice, packed into one base-3 integer."""
    tokens = split_words(texts, TOKEN_TRANSLATION)
    ratios_by_name = _compute_ratios(tokens)
    ratios = np.stack([ratios_by_name[name] for name in LABELLERS], axis=1)
    _, accept_thresholds, reject_thresholds = zip(*LABELLERS.values())
    votes = _ACCEPT * (ratios <= accept_thresholds) + _REJECT * (
        ratios >= reject_thresholds
    )
    return votes @ _VOTE_PLACE_VALUES * (tokens.counts >= MIN_TOKENS)


def unpack_votes(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode vote patterns into accept and reject masks with one column per labeller."""
    votes = patterns[:, None] // _VOTE_PLACE_VALUES % 3
    return votes == _ACCEPT, votes == _REJECT


def extract_token_features(tokens: Words) -> list[np.ndarray]:
    """Return per-token features: leading and trailing byte classes, capped length, repeat flag."""
    first, second, second_last, last = _edge_byte_classes(tokens)
    length = np.minimum(tokens.lengths, 12)
    return [
        first * 8 + second,
        second_last * 8 + last,
        length,
        _repeats_previous_token(tokens),
    ]


def _compute_ratios(tokens: Words) -> dict[str, np.ndarray]:
    byte_classes = _BYTE_CLASSES.take(tokens.data[: len(tokens.raw)])
    first, _, second_last, last = _edge_byte_classes(tokens)
    token_counts = np.maximum(tokens.counts, 1)
    byte_counts = np.maximum(row_sums(tokens.lengths, tokens.bounds), 1)

    def token_ratio(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, tokens.bounds) / token_counts

    def duplicate_ratio(ngrams: np.ndarray) -> np.ndarray:
        *_, offsets = count_per_text(tokens.owners, ngrams, len(token_counts))
        return 1 - np.diff(offsets) / token_counts

    symbol_positions = np.flatnonzero(byte_classes == _SYMBOL)
    upper_positions = np.flatnonzero(byte_classes == _UPPER)
    has_symbol = np.zeros(len(tokens.starts), bool)
    has_symbol[np.searchsorted(tokens.ends, symbol_positions, "right")] = True
    bigrams = hash64(tokens.hashes, _lag(tokens, tokens.hashes, 1))
    return {
        "symbol_bytes": np.diff(np.searchsorted(symbol_positions, tokens.text_bounds))
        / byte_counts,
        "tokens_with_symbols": token_ratio(has_symbol),
        "tokens_ending_in_no_letter": token_ratio(last >= _PUNCTUATION),
        "doubled_punctuation": token_ratio(
            np.minimum(second_last, last) >= _PUNCTUATION
        ),
        "capital_letters": np.diff(np.searchsorted(upper_positions, tokens.text_bounds))
        / byte_counts,
        "stuttered_tokens": token_ratio(_repeats_previous_token(tokens)),
        "repeated_pairs": duplicate_ratio(bigrams),
        "repeated_phrases": duplicate_ratio(hash64(bigrams, _lag(tokens, bigrams, 2))),
        "no_function_words": token_ratio(
            (tokens.lengths > 3) | (first + last != _LOWER)
        ),
    }


def _edge_byte_classes(tokens: Words) -> list[np.ndarray]:
    """Classify each token's first two and last two bytes. One-byte tokens reuse their only byte."""
    inner_offset = tokens.lengths > 1
    positions = (
        tokens.starts,
        tokens.starts + inner_offset,
        tokens.ends - 1 - inner_offset,
        tokens.ends - 1,
    )
    return [_BYTE_CLASSES[tokens.data[position]] for position in positions]


def _repeats_previous_token(tokens: Words) -> np.ndarray:
    return tokens.hashes == _lag(tokens, tokens.hashes, 1)


def _lag(tokens: Words, values: np.ndarray, offset: int) -> np.ndarray:
    """Return the value ``offset`` tokens earlier in the same text, or 0 if there is none."""
    positions = np.arange(len(values)) - tokens.bounds[tokens.owners]
    return np.roll(values, offset) * (positions >= offset)
