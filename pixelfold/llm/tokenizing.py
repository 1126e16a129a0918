"""Encode batches of text as token ids with the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across the start of a word, and words repeat. Texts are
therefore split at these boundaries, and each distinct piece is encoded once per task and cached.
This yields the same ids as encoding the full text, at a fraction of the cost. Other tokenizers
receive the texts unsplit.
"""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pixelfold.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from pixelfold.llm.words import NEWLINE, SPACE

# Approximate size limit of a task's piece cache, in bytes of text.
MAX_REMEMBERED_BYTES = 16 << 20

# Batch size for tokenizer calls.
_PIECES_PER_CALL = 512

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Vocabulary:
    """A tokenizer's JSON definition, parsed lazily once per process."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token of a byte-level tokenizer, indexed by token id."""
        lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    @cached_property
    def word_starts(self) -> np.ndarray | None:
        """A mask of byte values guaranteed to start a word, or None if splitting is unsafe."""
        spec = json.loads(self._definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            spec["normalizer"]
            or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                map(
                    model.get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            or not set(pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(set(token["content"]) & set(" \n.,") for token in added_tokens)
        ):
            return None
        mask = np.arange(256) > SPACE
        mask[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
        return mask


class Encoder:
    """Encodes the texts of one task, caching the token ids of previously seen pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        if self._vocabulary.word_starts is None:
            full_texts = texts.fill_null("").to_pylist()
            encodings = self._vocabulary.tokenizer.encode_batch_fast(
                full_texts, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            return ids, counts_to_offsets([len(encoding) for encoding in encodings])
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = binary_array(data, split_offsets).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        piece_indices = pieces.indices.to_numpy()
        counts = counts[piece_indices]
        ids = self._ids[concat_ranges(starts[piece_indices], counts)]
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(split_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into pieces.

        Splits fall before a space and on both sides of a newline when a word follows, and before
        a period or comma that follows an ASCII letter.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        separators = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == NEWLINE))
        separators = separators[
            self._vocabulary.word_starts[data[separators + 1]]
            & ~is_split[separators + 1]
        ]
        is_split[separators] = is_split[separators[data[separators] == NEWLINE] + 1] = (
            True
        )
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_lower = data[punctuation - 1] | 0x20
        is_split[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
            True
        )
        return np.flatnonzero(is_split)

    def _learn(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        if self._pieces.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent pieces tend to appear early.
            num_retained = len(self._pieces) // 2
            self._pieces, self._bounds = (
                self._pieces[:num_retained],
                self._bounds[: num_retained + 1],
            )
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_pieces = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        ids, offsets = self._encode_pieces(new_pieces)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = np.concatenate([self._ids[: self._bounds[-1]], ids])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + offsets[1:]])
        return cache_indices

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(pieces)
        # The tokenizer is faster on fewer strings, so concatenate pieces where it will split them
        # again anyway: before a space followed by a word.
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_split = np.append(
            (first_bytes != SPACE) | ~self._vocabulary.word_starts[second_bytes], True
        )
        is_split[::_PIECES_PER_CALL] = True
        strings = binary_array(data, offsets[is_split]).cast(pa.string()).to_pylist()
        batch_starts = range(0, len(strings), _PIECES_PER_CALL)
        batches = (strings[start : start + _PIECES_PER_CALL] for start in batch_starts)
        encode = self._vocabulary.tokenizer.encode_batch_fast
        results = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(result[0].ids for result in results), np.uint32
        )
        return ids, np.searchsorted(
            counts_to_offsets(self._vocabulary.token_bytes[ids]), offsets
        )
