"""Distributed connected components for graphs whose edges do not fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from pixelfold.runtime.scratch import checkpoint
from pixelfold.runtime.session import default_settings
from pixelfold.runtime.shipping import ship_package
from pixelfold.runtime.skew import salted_left_join

# Number of edges a task buffers before merging them in memory.
EDGES_PER_MERGE = 500_000

# Keep partitions large, because more edges per task means fewer iterations.
_MERGE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m"}


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    ``edges`` has two columns of the same type: a node and a smaller neighbour. The result has the
    same columns, with one row for every node in ``edges`` except the minimum of each component.

    Each iteration merges edges within partitions, then applies a large-star and a small-star step
    (Kiveris et al., 2014), so the iteration count is logarithmic in the length of the longest path.
    """
    spark, columns = edges.sparkSession, edges.columns
    ship_package(spark)
    edges = checkpoint(edges.toDF("node", "root"))
    while True:
        with default_settings(spark, _MERGE_SETTINGS):
            rebalanced = edges.hint("rebalance", "node")
            edges = checkpoint(
                rebalanced.mapInArrow(_merge_partition_edges, edges.schema.toNullable())
            )
        if _has_converged(edges):
            return edges.toDF(*columns)
        edges = _small_star(checkpoint(_large_star(edges)))


def union_find(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized union-find over ``num_nodes`` nodes, one batch of edges at a time.

    Returns the non-root nodes and their roots. A root is the minimum node of its component.
    """
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]


def index_nodes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of two columns, and both columns as indices into them."""
    nodes = pa.chunked_array(left.chunks + right.chunks).unique().sort()
    return (
        nodes,
        pc.index_in(left, nodes).to_numpy(),
        pc.index_in(right, nodes).to_numpy(),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    joined = salted_left_join(edges, min_roots, "root", "node")
    return joined.select("node", coalesce("onward", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and any other roots it has, to its minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = salted_left_join(edges, min_roots, "node", "root")
    return joined.select(src_node.alias("node"), col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and roots have none."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_batches(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(edge_batches)
        nodes, src_indices, dst_indices = index_nodes(edges["node"], edges["root"])
        non_roots, roots = union_find(len(nodes), [(src_indices, dst_indices)])
        return pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(roots)}
        )

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= EDGES_PER_MERGE:
            yield merge_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield merge_batches(buffer)
