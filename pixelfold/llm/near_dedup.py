"""Cluster near-duplicate documents with LSH banding over DartMinHash signatures.

Documents that share a band hash to the same bucket, and every edge is verified on the full texts.
A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingles are linked, and only one representative is processed further.
2. Each document is compared with one pivot: the most central document in any of its buckets. This
   resolves a group of copies in linear time.
3. In buckets that are still disconnected, a document is pruned if its unique shingles carry too
   much of its weight, given the minimum weight of a possible match. This removes buckets caused by
   shared boilerplate, and the outliers of a group, in linear time.
4. The remaining documents are compared pairwise, in bounded-size tiles that emit a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pixelfold.llm import darts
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
from pixelfold.llm.words import make_text_udf, text_slices
from pixelfold.runtime.graphs import connected_components, union_find
from pixelfold.runtime.scratch import materialize_to_parquet
from pixelfold.runtime.session import task_slots

# A tile compares two blocks. These are the approximate text size and document limit of each block.
BLOCK_BYTES = 2 << 20
BLOCK_DOCS = 1024
_MIN_BLOCK_DOCS = 64

# Number of shingle columns per matrix multiplication within a tile.
_MATRIX_COLUMNS = 1024

# Lets a similarity exactly at the threshold pass despite floating-point rounding.
_TOLERANCE = 1e-9

_LINK_SCHEMA = "doc_id bigint, class_id bigint"

Weights = TypeVar("Weights", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults, this false negative rate is 3 in a million at the threshold and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def is_reached(self, intersection: Weights, weight_sum: Weights) -> Weights:
        """Check whether pairs meet the threshold, given their intersection and summed weights."""
        return intersection >= (self.threshold - _TOLERANCE) * (
            weight_sum - intersection
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept`` for every document.

    A cluster is a connected component of near duplicates. Its lowest id is the ``class_id``, and
    that document is kept. Similarity is the weighted Jaccard similarity of word shingles; see
    :mod:`darts` for weighting and short texts. Null text is treated as empty.

    Rows with a null id are dropped, and rows that share an id are deduplicated to the maximum text.
    Other columns are ignored, and an empty input returns no rows.
    """
    texts = deduplicate_by_doc_id(docs)
    duplicates = materialize_to_parquet(
        connected_components(_find_links(texts, similarity)), "classes"
    )
    cluster_sizes = duplicates.groupBy("class_id").agg(
        (F.count("*") + 1).alias("class_size")
    )
    clusters = join_lookup(texts.select("doc_id"), duplicates, "doc_id", "left")
    clusters = clusters.withColumn("class_id", coalesce("class_id", "doc_id"))
    return join_lookup(
        clusters,
        materialize_to_parquet(cluster_sizes, "class-sizes"),
        "class_id",
        "left",
    ).select(
        "doc_id",
        "class_id",
        coalesce("class_size", lit(1)).alias("class_size"),
        (col("doc_id") == col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the lowest document id in each cluster, preserving all columns.

    Rows with a null id cannot be distinguished, so they are all kept.
    """
    duplicates = connected_components(
        _find_links(deduplicate_by_doc_id(docs), similarity)
    )
    deduplicated = join_lookup(
        docs,
        materialize_to_parquet(duplicates.select("doc_id"), "dropped"),
        "doc_id",
        "anti",
    )
    return deduplicated.select(docs["*"])


def _find_links(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges to connect every cluster, each from a higher to a lower document id."""
    representatives, duplicates = split_duplicates(
        _compute_sketches(texts, similarity), col("doc_id")
    )
    members = _bucket_members(representatives)
    pivot_pairs = _choose_pivots(members)
    texts = materialize_to_parquet(fetch_texts(texts, pivot_pairs), "candidate-texts")
    pivot_pairs = materialize_to_parquet(
        _compare_with_pivots(texts, similarity), "trials"
    )
    edges = pivot_pairs.filter("is_linked").select("doc_id", "pivot")
    edges = edges.union(duplicates.select("doc_id", "first"))

    unresolved = _filter_unresolved_buckets(
        join_lookup(members.drop("centrality"), pivot_pairs, "doc_id")
    )
    if not unresolved.isEmpty():
        texts = join_lookup(
            texts.drop("pivot"), unresolved.select("doc_id").distinct(), "doc_id"
        )
        unresolved = _filter_unresolved_buckets(
            _prune_by_upper_bound(unresolved, texts, similarity)
        )
        edges = edges.union(_compare_in_tiles(unresolved, texts, similarity))
    higher_id = greatest(*edges.columns)
    lower_id = least(*edges.columns)
    return edges.filter(higher_id > lower_id).select(
        higher_id.alias("doc_id"), lower_id.alias("class_id")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles = darts.shingle(batch, similarity.shingle_words)
        signatures = darts.compute_signatures(
            shingles, similarity.bands * similarity.band_rows
        )
        band_keys = darts.bands(signatures, similarity.band_rows).ravel().view(np.int64)
        digests = set_digests(hash64(shingles.hashes, shingles.counts), shingles.bounds)
        buckets = list_array(band_keys, np.arange(len(batch) + 1) * similarity.bands)
        columns = {"digest": digests, "weight": shingles.totals, "buckets": buckets}
        return pa.record_batch(columns).to_struct_array()

    return_type = "struct<digest:binary,weight:double,buckets:array<bigint>>"
    sketch_col = make_text_udf(texts.sparkSession, sketch_batch, return_type)(
        "text"
    ).alias("sketch")
    sketches = texts.select("doc_id", octet_length("text").alias("size"), sketch_col)
    return materialize_to_parquet(
        sketches.select("doc_id", "size", "sketch.*"), "sketches"
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two documents.

    A document's centrality is the sum of the sizes of those buckets that contain it.
    """
    members = sketches.select(
        "doc_id", "size", "weight", explode("buckets").alias("bucket")
    )
    bucket_sizes = materialize_to_parquet(
        members.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    return materialize_to_parquet(
        join_lookup(members, bucket_sizes, "bucket").select(
            *members.columns, centrality
        ),
        "members",
    )


def _choose_pivots(members: DataFrame) -> DataFrame:
    bucket_leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("leader")
    )
    leaders_by_doc = join_lookup(
        members, materialize_to_parquet(bucket_leaders, "leaders"), "bucket"
    ).groupBy("doc_id")
    return materialize_to_parquet(
        leaders_by_doc.agg(F.max("leader")["doc_id"].alias("pivot")), "pivots"
    )


def _compare_with_pivots(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, pivot, is_linked``. A document that is its own pivot is always linked."""

    def iter_weighted_shingles(
        batch: pa.Array,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in text_slices(batch):
            shingles = darts.shingle(batch[rows], similarity.shingle_words)
            weights = shingles.weights
            yield from (
                (shingles.hashes[start:end], weights[start:end])
                for start, end in pairwise(shingles.bounds)
            )

    @arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        intersections, weight_sums = [], []
        for (left, left_weights), (right, right_weights) in zip(
            iter_weighted_shingles(left_texts), iter_weighted_shingles(right_texts)
        ):
            positions = np.searchsorted(right, left) % len(right)
            intersections.append(
                np.minimum(left_weights, right_weights[positions])
                @ (right[positions] == left)
            )
            weight_sums.append(left_weights.sum() + right_weights.sum())
        return pa.array(
            similarity.is_reached(np.array(intersections), np.array(weight_sums))
        )

    is_own_pivot = col("doc_id") == col("pivot")
    pivots = texts.select(col("doc_id").alias("pivot"), col("text").alias("pivot_text"))
    is_linked = is_similar("text", "pivot_text").alias("is_linked")
    comparisons = (
        texts.filter(~is_own_pivot)
        .join(pivots, "pivot")
        .select("doc_id", "pivot", is_linked)
    )
    return comparisons.union(
        texts.filter(is_own_pivot).select("doc_id", "pivot", lit(True))
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the buckets that may contain a pair that has not been connected or compared yet."""
    component_id = when(col("is_linked"), col("pivot")).otherwise(col("doc_id"))
    is_compared_pair = (
        (F.count("*") == 2)
        & (F.min("pivot") == F.max("pivot"))
        & bool_or(col("pivot") == col("doc_id"))
    )
    is_unresolved = (F.min(component_id) != F.max(component_id)) & ~is_compared_pair
    buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    buckets = materialize_to_parquet(buckets.select("bucket"), "open-buckets")
    return materialize_to_parquet(
        join_lookup(members, buckets, "bucket"), "open-members"
    )


def _prune_by_upper_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose similarity upper bound within their bucket meets the threshold.

    The best possible match contains all of a text's non-unique shingles and has the lowest feasible
    weight: the greater of those shingles' weight and the minimum member weight in the bucket.
    """
    shared_weight = col("weight") - coalesce("own", lit(0.0))
    candidates = join_lookup(
        members, _unique_shingle_weights(texts, similarity), "doc_id", "left"
    )
    candidates = candidates.filter(
        similarity.is_reached(shared_weight, col("weight") + shared_weight)
    )
    min_weights = materialize_to_parquet(
        candidates.groupBy("bucket").agg(F.min("weight").alias("lightest")), "lightest"
    )
    may_match = similarity.is_reached(
        shared_weight, col("weight") + greatest("lightest", shared_weight)
    )
    return (
        join_lookup(candidates, min_weights, "bucket")
        .filter(may_match)
        .select(members.columns)
    )


def _unique_shingle_weights(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, own``, where ``own`` is the total weight of shingles unique to that text."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                shingles = darts.shingle(batch["text"][rows], similarity.shingle_words)
                hashes, first_idx, doc_counts = np.unique(
                    shingles.hashes, return_index=True, return_counts=True
                )
                doc_ids = batch["doc_id"][rows].take(
                    pa.array(shingles.owners[first_idx], mask=doc_counts > 1)
                )
                columns = [hashes.view(np.int64), doc_ids, shingles.weights[first_idx]]
                yield pa.record_batch(columns, ["shingle", "doc_id", "weight"])

    shingle_stats = texts.mapInArrow(
        extract_shingles, "shingle bigint, doc_id bigint, weight double"
    )
    agg_exprs = [F.max(name).alias(name) for name in ("doc_id", "weight")]
    shingle_stats = shingle_stats.groupBy("shingle").agg(
        *agg_exprs, F.count("*").alias("holders")
    )
    unique_by_doc = shingle_stats.filter(
        (col("holders") == 1) & isnotnull("doc_id")
    ).groupBy("doc_id")
    return materialize_to_parquet(
        unique_by_doc.agg(F.sum("weight").alias("own")), "own-weights"
    )


def _compare_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each document with every block it shares a bucket with, unless already linked to it.

    A block is a hash partition of the documents with the same ``pivot`` and ``is_linked`` values.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = _shingle_all(tile["text"].combine_chunks(), similarity.shingle_words)
        side_masks = (tile[side].to_numpy() for side in ("is_left", "is_right"))
        nodes, roots = union_find(
            tile.num_rows, [_find_similar_pairs(shingles, *side_masks, similarity)]
        )
        doc_ids = tile["doc_id"]
        return pa.table(
            {"doc_id": doc_ids.take(nodes), "class_id": doc_ids.take(roots)}
        )

    group_keys = ["pivot", "is_linked"]
    effective_bytes = F.sum(greatest("size", lit(BLOCK_BYTES // BLOCK_DOCS)))
    pivot_groups = members.drop("bucket").distinct().groupBy(group_keys)
    # Split a group even if it fits in one block, so that its tiles keep all cores busy.
    blocks_for_parallelism = lit(math.isqrt(2 * task_slots(texts.sparkSession)))
    block_counts = greatest(
        effective_bytes / BLOCK_BYTES,
        least(F.count("*") / _MIN_BLOCK_DOCS, blocks_for_parallelism),
    )
    block_counts = materialize_to_parquet(
        pivot_groups.agg(ceil(block_counts).alias("pieces")), "families"
    )
    block = struct(*group_keys, pmod(xxhash64("doc_id"), "pieces").alias("piece"))
    assignments = join_lookup(members, block_counts, group_keys).select(
        "doc_id", "bucket", block.alias("block")
    )
    bucket_blocks = materialize_to_parquet(
        assignments.groupBy("bucket").agg(collect_set("block").alias("others")),
        "blocks",
    )

    block = col("block")
    other_block = col("other")
    candidate_blocks = array_distinct(flatten(collect_list("others")))
    blocks_by_doc = join_lookup(assignments, bucket_blocks, "bucket").groupBy(
        "doc_id", "block"
    )
    is_connected = (
        block["is_linked"]
        & other_block["is_linked"]
        & (block["pivot"] == other_block["pivot"])
    )
    doc_block_pairs = blocks_by_doc.agg(
        explode(candidate_blocks).alias("other")
    ).filter(~is_connected)
    tiled_docs = doc_block_pairs.join(texts, "doc_id").select(
        sort_array(array(block, other_block)).alias("tile"),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
        "doc_id",
        "text",
    )
    return tiled_docs.groupBy("tile").applyInArrow(find_tile_edges, _LINK_SCHEMA)


def _shingle_all(texts: pa.Array, size: int) -> darts.ShingleSets:
    chunks = [darts.shingle(texts[rows], size) for rows in text_slices(texts)]
    return darts.ShingleSets(
        np.concatenate([chunk.hashes for chunk in chunks]),
        np.concatenate([chunk.counts for chunk in chunks]),
        counts_to_offsets(np.concatenate([np.diff(chunk.bounds) for chunk in chunks])),
    )


def _find_similar_pairs(
    shingles: darts.ShingleSets,
    is_left: np.ndarray,
    is_right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare every left shingle set with every right one and return the matching index pairs.

    The minimum of two weights is the sum of the weight increments up to the smaller count. With one
    feature per (shingle, count), the weighted intersections are therefore a matrix product.
    """
    shingle_idx = counts_to_row_indices(shingles.counts)
    count = concat_ranges(1, shingles.counts)
    doc_idx = shingles.owners[shingle_idx]
    increments = darts.sublinear_tf(count) - darts.sublinear_tf(count - 1)
    feature_idx = np.unique(
        hash64(shingles.hashes[shingle_idx], count), return_inverse=True
    )[1]
    is_shared = np.bincount(feature_idx) > 1
    is_shared &= (np.bincount(feature_idx, is_left[doc_idx]) > 0) & (
        np.bincount(feature_idx, is_right[doc_idx]) > 0
    )
    shared_idx = np.flatnonzero(is_shared[feature_idx])
    chunk_ids, column_idx = np.divmod(
        is_shared.cumsum()[feature_idx[shared_idx]] - 1, _MATRIX_COLUMNS
    )

    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    intersections = np.zeros((len(left), len(right)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        matrix = np.zeros((len(is_left), _MATRIX_COLUMNS))
        matrix[doc_idx[shared_idx[in_chunk]], column_idx[in_chunk]] = np.sqrt(
            increments[shared_idx[in_chunk]]
        )
        intersections += matrix[left] @ matrix[right].T
    totals = shingles.totals
    rows, columns = np.nonzero(
        similarity.is_reached(intersections, totals[left, None] + totals[right])
    )
    return left[rows], right[columns]
