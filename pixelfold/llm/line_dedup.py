"""Remove near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words. It is removed if its Jaccard similarity to any earlier line
in the corpus, ordered by ``doc_id`` and then position, meets the threshold. One match is enough, so
the pairs in a large cluster of similar lines are never enumerated:

1. Deduplicate lines with identical word sets, keeping the first.
2. Verify each remaining line against its best candidate that passes the filters.
3. For the few lines that fail verification and have more candidates, verify against all of them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    least,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
)

from pixelfold.llm import prefix_filter
from pixelfold.llm.arrays import (
    counts_to_offsets,
    list_array,
    hash64,
    counts_to_row_indices,
    concat_ranges,
    set_digests,
)
from pixelfold.llm.frames import (
    fetch_texts,
    deduplicate_by_doc_id,
    join_lookup,
    split_duplicates,
)
from pixelfold.llm.prefix_filter import UNSEEN, Threshold
from pixelfold.llm.words import NEWLINE, split_words, text_slices, word_sets
from pixelfold.runtime.bounded import broadcast_if_small, broadcast_model
from pixelfold.runtime.jvm import estimate_source_bytes
from pixelfold.runtime.partials import aggregate_batches
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.session import task_slots

# Target number of postings filtered per group. Words with more are salted across several groups.
GROUP_POSTINGS = 1 << 18

# Maximum number of slots in the word count hash table.
MAX_COUNT_SLOTS = 1 << 24

_LINE_KEYS = ["doc_id", "line"]
_OTHER_LINE_KEYS = ["other_doc_id", "other_line"]
_GROUP_KEYS = ["group", "length_class"]
_SET_SCHEMA = "doc_id bigint, line int, digest binary, size int, bitmap array<bigint>, prefix array<int>"
_POSTINGS_SCHEMA = "group bigint, length_class int, postings binary"
_CANDIDATE_SCHEMA = (
    "doc_id bigint, line int, distance int, other_doc_id bigint, other_line int"
)


@dataclass(frozen=True)
class _HashedWordCounts:
    """Approximate word counts in a bounded broadcast hash table. Colliding words share a slot."""

    counts: Broadcast

    def slots(self, words: np.ndarray) -> np.ndarray:
        return (words % len(self.counts.value)).astype(np.int64)

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.counts.value[self.slots(words)]


def find_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id, line, other_doc_id, other_line``: each duplicate line and an earlier match.

    Lines are newline-delimited and zero-indexed. Lines without words never match. Rows with a null
    id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    """
    return _find_matches(deduplicate_by_doc_id(docs), Threshold.of(threshold))


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines reported by :func:`find_similar_lines`.

    Returns ``doc_id, text, n_lines, n_removed`` with one row per document. A null text stays null
    and has no lines, and a text with all its lines removed becomes empty. Other columns are
    ignored, and empty input produces no rows.
    """
    texts = deduplicate_by_doc_id(docs)
    removed = _find_matches(texts, Threshold.of(threshold)).groupBy("doc_id")
    removed = materialize_to_parquet(
        removed.agg(collect_list("line").alias("removed")), "removed-lines"
    )
    joined = join_lookup(texts, removed, "doc_id", "left").withColumn(
        "lines", split("text", "\n")
    )
    kept_indices = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(kept_indices, lambda index: get("lines", index)), "\n"
    )
    return joined.select(
        "doc_id",
        coalesce(deduplicated_text, "text").alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )


def _find_matches(texts: DataFrame, threshold: Threshold) -> DataFrame:
    line_sets = _build_line_sets(
        texts, _count_words(texts.select("text"), _words_in_texts), threshold
    )
    lines, duplicates = split_duplicates(line_sets, struct(*_LINE_KEYS))
    duplicates = duplicates.select(*_LINE_KEYS, "first.*").toDF(
        *_LINE_KEYS, *_OTHER_LINE_KEYS
    )
    posting_counts = _count_words(lines.select("prefix"), _words_in_prefixes)

    probes = lines.withColumns({"rest": col("size"), "seeks": lit(True)})
    candidates = _select_nearest_candidates(
        _generate_candidates(probes, posting_counts, threshold, exhaustive=False)
    )
    matches = _verified(candidates.filter(col("distance") < UNSEEN), texts, threshold)

    unresolved = (
        candidates.filter("has_more")
        .select(_LINE_KEYS)
        .join(matches, _LINE_KEYS, "anti")
    )
    unresolved = materialize_to_parquet(unresolved, "doubtful-lines")
    if not unresolved.isEmpty():
        recheck_postings = _find_recheck_postings(lines, unresolved, threshold)
        all_candidates = _generate_candidates(
            recheck_postings, posting_counts, threshold, exhaustive=True
        )
        candidates = materialize_to_parquet(
            all_candidates.drop("distance").distinct(), "all-candidates"
        )
        matches = matches.union(_verified(candidates, texts, threshold))
    return duplicates.union(matches)


def _count_words(
    df: DataFrame, extract_words: Callable[[pa.Array], Iterable[np.ndarray]]
) -> _HashedWordCounts:
    """Count words across all rows of a single-column DataFrame."""
    num_slots = min(MAX_COUNT_SLOTS, max(1 << 16, estimate_source_bytes(df) // 256))

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(num_slots, np.float32)
        for words in extract_words(batch[0]):
            np.add.at(counts, (words % num_slots).astype(np.intp), np.float32(1))
        return counts

    counts = aggregate_batches(df, count_batch, np.add, 4 * num_slots, max_fan_in=8)
    counts = np.zeros(1, np.float32) if counts is None else counts
    return _HashedWordCounts(broadcast_model(df.sparkSession, counts, counts.nbytes))


def _words_in_texts(texts: pa.Array) -> Iterable[np.ndarray]:
    return (
        _truncate_hashes(split_words(texts[rows]).hashes) for rows in text_slices(texts)
    )


def _words_in_prefixes(prefixes: pa.Array) -> Iterable[np.ndarray]:
    return [prefixes.flatten().to_numpy().view(np.uint32)]


def _build_line_sets(
    texts: DataFrame, word_counts: _HashedWordCounts, threshold: Threshold
) -> DataFrame:
    """Materialize the filter signatures of each line that contains words, omitting its text."""

    def compute_signatures(docs: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(docs["text"])
        line_ends = np.flatnonzero(words.raw == NEWLINE)
        word_to_line = counts_to_row_indices(
            np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
        )

        encoded = pa.array(words.hashes).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        frequency_order = np.argsort(vocabulary)
        counts = word_counts.of(_truncate_hashes(vocabulary[frequency_order]))
        frequency_order = frequency_order[np.argsort(counts, kind="stable")]
        rank = np.empty(len(vocabulary), np.int64)
        rank[frequency_order] = np.arange(len(vocabulary))
        entries = np.sort(word_to_line << 32 | rank[encoded.indices.to_numpy()])
        entries = entries[np.diff(entries, prepend=-1) > 0]
        hashes = vocabulary[frequency_order][entries & 0xFFFFFFFF]
        sizes = np.bincount(entries >> 32)

        lines = np.flatnonzero(sizes)
        sizes, offsets = sizes[lines], counts_to_offsets(sizes[lines])
        first_lines = np.searchsorted(line_ends, words.text_bounds[:-1])
        doc_indices = np.searchsorted(first_lines, lines, "right") - 1
        prefix_lengths = sizes - threshold.smallest_partner(sizes) + 1
        prefix_words = _truncate_hashes(
            hashes[concat_ranges(offsets[:-1], prefix_lengths)]
        ).view(np.int32)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "line": (lines - first_lines[doc_indices]).astype(np.int32),
                "digest": set_digests(hashes, offsets),
                "size": sizes.astype(np.int32),
                "bitmap": list_array(*prefix_filter.parity_bitmaps(hashes, sizes)),
                "prefix": list_array(prefix_words, counts_to_offsets(prefix_lengths)),
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_signatures(batch[rows])
            for batch in batches
            for rows in text_slices(batch["text"])
        )

    return materialize_to_parquet(
        texts.mapInArrow(process_batches, _SET_SCHEMA), "line-sets"
    )


def _find_recheck_postings(
    lines: DataFrame, unresolved: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return probe postings for the unresolved lines, plus all postings that could match them."""

    def to_postings(df: DataFrame, is_probe: bool) -> DataFrame:
        exploded = df.select("*", posexplode("prefix").alias("position", "word"))
        suffix_size = col("size") - col("position")
        return exploded.withColumns(
            {"prefix": array("word"), "rest": suffix_size, "seeks": lit(is_probe)}
        )

    probes = materialize_to_parquet(
        to_postings(join_lookup(lines, unresolved, _LINE_KEYS), True),
        "doubtful-postings",
    )
    probe_bounds = probes.groupBy("word", "size").agg(F.max("rest"))
    probe_bounds = broadcast_if_small(
        probe_bounds.toDF("sought_word", "sought_size", "sought_rest")
    )
    max_overlap = least("rest", "sought_rest").cast("long")
    min_union = col("size") + col("sought_size") - max_overlap
    may_match = (col("word") == col("sought_word")) & threshold.is_reached(
        max_overlap, min_union
    )
    other_postings = to_postings(
        join_lookup(lines, unresolved, _LINE_KEYS, "anti"), False
    )
    return probes.unionByName(other_postings.join(probe_bounds, may_match, "semi"))


def _generate_candidates(
    lines: DataFrame,
    posting_counts: _HashedWordCounts,
    threshold: Threshold,
    exhaustive: bool,
) -> DataFrame:
    """Group postings by word, packed to reduce shuffle size, and filter them to candidate pairs.

    Words with too many postings are salted into buckets. If ``exhaustive``, each pair of buckets
    gets its own group. Otherwise each bucket is processed alone, and its postings are flagged
    ``UNSEEN`` because other buckets may hold more candidates.
    """
    group_size = GROUP_POSTINGS
    total_postings = posting_counts.counts.value.sum(dtype=float)
    num_groups = max(
        task_slots(lines.sparkSession), math.ceil(total_postings / group_size)
    )

    def assign_groups(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_salts = np.ceil(posting_counts.of(packed["word"]) / group_size).astype(
            np.int64
        )
        salt = (
            _truncate_hashes(hash64(packed["doc_id"].astype(np.uint64), packed["line"]))
            % num_salts
        )
        copies = num_salts if exhaustive else np.ones_like(num_salts)
        indices = counts_to_row_indices(copies)
        slot = posting_counts.slots(packed["word"])[indices]
        salt = salt[indices]
        num_salts = num_salts[indices]
        other_salt = (salt + concat_ranges(0, copies)) % num_salts
        salted_key = (
            slot << 38
            | np.minimum(salt, other_salt) << 19
            | np.maximum(salt, other_salt)
        )
        return indices, np.where(
            num_salts > 1, num_groups + salted_key, slot % num_groups
        )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length_class, packed in prefix_filter.build_postings(
                _explode_postings(batch), threshold
            ):
                indices, group_ids = assign_groups(packed)
                unique_groups, counts = np.unique(group_ids, return_counts=True)
                order = indices[np.argsort(group_ids, kind="stable")]
                blobs = prefix_filter.to_byte_planes(
                    packed, order, counts_to_offsets(counts)
                )
                length_classes = np.full(len(unique_groups), length_class, np.int32)
                yield pa.record_batch(
                    [unique_groups, length_classes, blobs], [*_GROUP_KEYS, "postings"]
                )

    def filter_group(group: pa.Table) -> pa.Table:
        length_class = group["length_class"][0].as_py()
        packed = prefix_filter.from_byte_planes(
            group["postings"].to_pylist(), length_class
        )
        incomplete = np.flatnonzero(
            (posting_counts.of(packed["word"]) > group_size) & (not exhaustive)
        )
        candidates = [
            (incomplete, incomplete, np.full(len(incomplete), UNSEEN, np.int32))
        ]
        candidates += prefix_filter.filter_candidate_pairs(
            packed, threshold, exhaustive
        )
        left, right, distance = map(np.concatenate, zip(*candidates))
        left_keys, right_keys = (
            [packed[name][side] for name in _LINE_KEYS] for side in (left, right)
        )
        return pa.table(
            [*left_keys, distance, *right_keys],
            [*_LINE_KEYS, "distance", *_OTHER_LINE_KEYS],
        )

    postings = lines.mapInArrow(partition_postings, _POSTINGS_SCHEMA)
    return postings.groupBy(_GROUP_KEYS).applyInArrow(filter_group, _CANDIDATE_SCHEMA)


def _select_nearest_candidates(candidates: DataFrame) -> DataFrame:
    """Select each line's nearest candidate, setting ``has_more`` if it may have others."""
    nearest = F.min(struct("distance", *_OTHER_LINE_KEYS))
    other_key = struct(*_OTHER_LINE_KEYS)
    has_more = (F.min(other_key) != F.max(other_key)) | (F.max("distance") == UNSEEN)
    best = candidates.groupBy(_LINE_KEYS).agg(
        nearest.alias("best"), has_more.alias("has_more")
    )
    return materialize_to_parquet(
        best.select(*_LINE_KEYS, "best.*", "has_more"), "best-candidates"
    )


def _explode_postings(lines: pa.RecordBatch) -> dict[str, np.ndarray]:
    prefix_lengths = lines["prefix"].value_lengths().to_numpy()
    line_indices = counts_to_row_indices(prefix_lengths)
    columns = {
        name: np.asarray(lines[name])[line_indices]
        for name in [*_LINE_KEYS, "size", "rest", "seeks"]
    }
    return columns | {
        "size": columns["size"].astype(np.int64),
        "rest": columns["rest"] - concat_ranges(0, prefix_lengths),
        "word": lines["prefix"].flatten().to_numpy().view(np.uint32),
        "bitmap": counts_to_offsets(lines["bitmap"].value_lengths().to_numpy())[
            line_indices
        ],
        "bitmaps": lines["bitmap"].flatten().to_numpy().view(np.uint64),
    }


def _verified(pairs: DataFrame, texts: DataFrame, threshold: Threshold) -> DataFrame:
    """Verify candidate pairs on their unhashed words and keep the earliest match for each line."""

    @arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        set_pairs = zip(word_sets(left_texts), word_sets(right_texts))
        return pa.array(
            [threshold.is_reached(len(a & b), len(a | b)) for a, b in set_pairs]
        )

    required_lines = (
        pairs.select(_LINE_KEYS).union(pairs.select(_OTHER_LINE_KEYS)).groupBy("doc_id")
    )
    required_lines = materialize_to_parquet(
        required_lines.agg(collect_set("line").alias("wanted")), "wanted-lines"
    )
    lines = fetch_texts(texts, required_lines).select(
        "doc_id", "wanted", posexplode(split("text", "\n")).alias("line", "text")
    )
    lines = materialize_to_parquet(
        lines.filter(array_contains("wanted", col("line"))).drop("wanted"), "lines"
    )

    text_pairs = pairs.join(lines, _LINE_KEYS).join(
        lines.toDF(*_OTHER_LINE_KEYS, "other_text"), _OTHER_LINE_KEYS
    )
    matches = text_pairs.filter(is_similar.asNondeterministic()("text", "other_text"))
    earliest = matches.groupBy(_LINE_KEYS).agg(
        F.min(struct(*_OTHER_LINE_KEYS)).alias("other")
    )
    return materialize_to_parquet(earliest.select(*_LINE_KEYS, "other.*"), "matches")


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)
