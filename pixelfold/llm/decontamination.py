"""Detect benchmark contamination with an Aho-Corasick automaton, in one scan without a shuffle.

A window is ``window`` consecutive words of a test question or answer, or all the words of a shorter
one. Indexing every window would make the automaton ``window`` times as large as the benchmark, so
each text is split into half-window blocks instead. Every window contains a complete block, so
extending each block match to its surrounding words finds every occurrence.

If the automaton would not fit in a worker's memory, the benchmark is split into parts. Each part
requires its own scan, and merging their hits gives the same result.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from pixelfold.llm.arrays import counts_to_offsets
from pixelfold.llm.frames import join_lookup, with_exclusive_prefix_sum
from pixelfold.llm.words import SPACE, Words, split_words, make_text_udf
from pixelfold.runtime.bounded import broadcast_model
from pixelfold.runtime.scratch import materialize_to_parquet

WINDOW = 13
MIN_HIT_PERCENT = 5

# Each Python worker holds one automaton, which uses about 60 bytes per byte of benchmark text.
PART_BYTES = 16 << 20

# A run of consecutive hits covers words ``[first, last)`` and code points ``[start, end)``.
_RUNS_TYPE = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
_RUNS = pa.list_(
    pa.struct(dict.fromkeys(("first", "last", "start", "end"), pa.int64()))
)
_OVERLAP_TYPE = f"struct<n_words:bigint,item_ids:array<string>,runs:{_RUNS_TYPE}>"
_ITEM_IDS = pa.list_(pa.string())


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each row of ``docs_df``.

    ``benchmark_df`` has ``item_id`` and the ``text_columns``, such as a question and an answer.
    A word is a hit if it lies inside a matched window. ``item_ids`` lists the matched benchmark
    items, sorted as strings; ``spans`` lists the ``start, end`` of each run of hits, in code points
    of the original text. A document is contaminated if it has hits and they make up at least
    ``min_hit_percent`` of its words. ``docs_df`` is scanned once per ``part_bytes`` of benchmark.

    Null and empty texts have no words, in either input. Rows sharing an ``item_id`` form one item;
    items with a null id produce hits but are not listed. Each row of ``docs_df`` is evaluated
    independently, regardless of its id. Other columns are ignored, and either input may be empty.
    """
    overlap_df = _compute_overlap(
        docs_df,
        col("doc_id"),
        _split_benchmark(benchmark_df, text_columns, part_bytes),
        window,
    )
    return overlap_df.select(
        col("row").alias("doc_id"),
        "n_words",
        _count_hit_words().alias("n_hit"),
        "item_ids",
        transform("runs", lambda run: run.dropFields("first", "last")).alias("spans"),
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    overlap_df = _compute_overlap(
        docs_df,
        struct("*"),
        _split_benchmark(benchmark_df, text_columns, part_bytes),
        window,
    )
    return overlap_df.filter(~_is_contaminated(min_hit_percent)).select("row.*")


def _count_hit_words() -> Column:
    return aggregate(
        "runs", lit(0).cast("long"), lambda acc, run: acc + run["last"] - run["first"]
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    return (F.size("runs") > 0) & (
        100 * _count_hit_words() >= min_hit_percent * col("n_words")
    )


def _split_benchmark(
    benchmark_df: DataFrame, text_columns: Sequence[str], part_bytes: int
) -> list[DataFrame]:
    """Split distinct ``item_id, text`` rows into parts of at most ``part_bytes`` plus one text."""
    item_id = col("item_id").cast("string")
    items_df = benchmark_df.select(
        item_id, explode(array(*text_columns)).alias("text")
    ).distinct()
    sized_df = items_df.withColumn(
        "size", octet_length(concat_ws(" ", *items_df.columns))
    )
    if (sized_df.agg(F.sum("size")).first()[0] or 0) <= part_bytes:
        return [items_df]
    parts_df = with_exclusive_prefix_sum(sized_df, "size", "before", items_df.columns)
    parts_df = materialize_to_parquet(
        parts_df.withColumn("part", floor(col("before") / part_bytes)), "benchmark"
    )
    part_ids = sorted(row.part for row in parts_df.select("part").distinct().collect())
    return [
        parts_df.filter(col("part") == part_id).select(items_df.columns)
        for part_id in part_ids
    ]


def _compute_overlap(
    docs_df: DataFrame, row_column: Column, parts: list[DataFrame], window: int
) -> DataFrame:
    """Return ``row, n_words, item_ids, runs`` for each document, across all benchmark parts.

    For every part except the last, only the hits are materialized. They are deduplicated and
    joined on the text digest, since ids may be null or duplicated.
    """
    *earlier_parts, last_part = parts
    if not earlier_parts:
        return _scan(docs_df, [row_column.alias("row")], last_part, window)

    def materialize_hits(part_df: DataFrame) -> DataFrame:
        hits = _scan(docs_df, [digest], part_df, window).filter(F.size("runs") > 0)
        return materialize_to_parquet(hits.distinct(), "part-hits")

    digest = unhex(sha2("text", 256)).alias("digest")
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "runs")
    ]
    hits = reduce(DataFrame.union, map(materialize_hits, earlier_parts)).groupBy(
        "digest"
    )
    hits = materialize_to_parquet(
        hits.agg(struct(*agg_exprs).alias("earlier")), "benchmark-hits"
    )
    joined_df = join_lookup(
        _scan(docs_df, [row_column.alias("row"), digest], last_part, window),
        hits,
        "digest",
        "left",
    )
    item_ids, runs = (
        coalesce(concat(name, f"earlier.{name}"), name) for name in ("item_ids", "runs")
    )
    return joined_df.select(
        "row",
        "n_words",
        sort_array(array_distinct(item_ids)).alias("item_ids"),
        arrow_udf(_merge_runs, _RUNS_TYPE)
        .asNondeterministic()(sort_array(runs))
        .alias("runs"),
    )


def _scan(
    docs_df: DataFrame,
    passthrough_columns: list[Column],
    items_df: DataFrame,
    window: int,
) -> DataFrame:
    spark = docs_df.sparkSession
    table = items_df.toArrow()
    broadcast_scanner = broadcast_model(
        spark, _BenchmarkScanner(table, window), table.nbytes
    )
    scan_udf = make_text_udf(
        spark, lambda texts: broadcast_scanner.value.scan(texts), _OVERLAP_TYPE
    )
    overlap_df = docs_df.select(*passthrough_columns, scan_udf("text").alias("overlap"))
    return overlap_df.select("*", "overlap.*").drop("overlap")


def _merge_runs(sorted_runs: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent runs within each text."""

    def merge(runs: list[dict[str, int]]) -> list[dict[str, int]]:
        merged = runs[:1]
        for run in runs[1:]:
            if run["first"] > merged[-1]["last"]:
                merged.append(run)
            elif run["last"] > merged[-1]["last"]:
                merged[-1].update(last=run["last"], end=run["end"])
        return merged

    return pa.array([merge(runs) for runs in sorted_runs.to_pylist()], _RUNS)


class _NormalisedText:
    """Words delimited by a single space on each side, decoded as one character per byte."""

    def __init__(self, words: Words) -> None:
        keep_mask = words.data != SPACE
        keep_mask[words.ends] = True
        self.text = " " + words.data[keep_mask].tobytes().decode("latin-1")
        self.spaces = counts_to_offsets(words.lengths + 1)

    def phrase(self, first: int, last: int) -> str:
        return self.text[self.spaces[first] : self.spaces[last] + 1]


@dataclass
class _BenchmarkScanner:
    """Match documents against benchmark texts. The automaton is built lazily, once per worker."""

    items: pa.Table
    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Map each block to its word count and the contexts in which it occurs in the benchmark."""
        words = split_words(self.items["text"])
        normalised = _NormalisedText(words)
        contexts_by_block = defaultdict(lambda: defaultdict(set))
        for item_id, (start, end) in zip(
            self.items["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            min_words = min(self.window, end - start)
            size = self.block if min_words == self.window else max(min_words, 1)
            for first in range(start, end - size + 1, size):
                context = self._around(normalised, first, first + size, start, end)
                contexts_by_block[normalised.phrase(first, first + size), size][
                    *context, min_words
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (phrase, size), contexts in contexts_by_block.items():
            automaton.add_word(phrase, (size, contexts))
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hits_by_row = defaultdict(set)
        item_ids_by_row = defaultdict(set)
        for row, hit_range, item_ids in self._occurrences(words):
            hits_by_row[row].update(hit_range)
            item_ids_by_row[row].update(item_ids)
        rows = range(len(texts))
        columns = {
            "n_words": words.counts,
            "item_ids": pa.array(
                [sorted(item_ids_by_row[row] - {None}) for row in rows], _ITEM_IDS
            ),
            "runs": pa.array(
                [_find_hit_runs(words, row, hits_by_row[row]) for row in rows], _RUNS
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _occurrences(self, words: Words) -> Iterator[tuple[int, range, set[str]]]:
        """Yield the row, word range and item ids of each match that extends to a full window."""
        if len(self.automaton) == 0:
            return
        normalised = _NormalisedText(words)
        for position, (size, contexts) in self.automaton.iter(normalised.text):
            last = int(np.searchsorted(normalised.spaces, position))
            first = last - size
            row = int(words.owners[last - 1])
            if first < words.bounds[row]:
                continue
            before, after = self._around(
                normalised, first, last, *words.bounds[row : row + 2]
            )
            for (item_before, item_after, min_words), item_ids in contexts.items():
                hit_range = range(
                    first - _common_prefix_length(before, item_before),
                    last + _common_prefix_length(after, item_after),
                )
                if len(hit_range) >= min_words:
                    yield row, hit_range, item_ids

    def _around(
        self, normalised: _NormalisedText, first: int, last: int, start: int, end: int
    ) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """Return the context words before and after a block that fit in a window, nearest first."""
        context_size = self.window - self.block
        before = normalised.phrase(max(start, first - context_size), first)
        after = normalised.phrase(last, min(end, last + context_size))
        return tuple(before.split(" ")[-2:0:-1]), tuple(after.split(" ")[1:-1])


def _common_prefix_length(left: Sequence[str], right: Sequence[str]) -> int:
    mismatches = (
        i
        for i, (left_word, right_word) in enumerate(zip(left, right))
        if left_word != right_word
    )
    return next(mismatches, min(len(left), len(right)))


def _find_hit_runs(
    words: Words, row: int, hit_indices: set[int]
) -> list[tuple[int, int, int, int]]:
    """Group consecutive hits into runs and map them to code point offsets in the original text."""
    if not hit_indices:
        return []
    text_start, text_end = words.text_bounds[row : row + 2]
    code_points = counts_to_offsets(words.raw[text_start:text_end] & 0xC0 != 0x80)
    first_indices = np.sort([i for i in hit_indices if i - 1 not in hit_indices])
    last_indices = np.sort([i for i in hit_indices if i + 1 not in hit_indices])
    starts = code_points[words.starts[first_indices] - text_start]
    ends = code_points[words.ends[last_indices] - text_start]
    return list(
        zip(
            first_indices - words.bounds[row],
            last_indices + 1 - words.bounds[row],
            starts,
            ends,
        )
    )
