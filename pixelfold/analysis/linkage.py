"""Single-linkage clustering of images connected by chains of close neighbours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, arrow_udf, coalesce, col, count, when

from pixelfold.analysis import cells
from pixelfold.functions.distances import nearby_blocks, pairs_within, squared_lengths
from pixelfold.functions.matrices import to_matrix
from pixelfold.functions.vectors import vector_digest
from pixelfold.runtime.bounded import broadcast_if_small, broadcast_model
from pixelfold.runtime.frames import cached, create_empty_df
from pixelfold.runtime.graphs import connected_components, index_nodes, union_find
from pixelfold.runtime.partitioning import repartition_if_small
from pixelfold.runtime.scratch import checkpoint
from pixelfold.runtime.skew import salted_left_join, top_per_group

_CLUSTER_SCHEMA = "path string, cluster_path string, cluster_size bigint"

# A link is an edge from a path to a lexicographically smaller path in the same cluster.
LINK_SCHEMA = "path string, root string"


def similarity_clusters(points: DataFrame, radius: float) -> DataFrame:
    """Compute exact single-linkage clusters with ``radius`` as the inclusive distance threshold.

    Returns ``path, cluster_path, cluster_size``; a cluster is identified by its minimum path.
    Identical vectors are deduplicated to their first path for comparison, then joined back.
    """
    with_digest = points.select(
        "path", "vector", vector_digest("vector").alias("digest")
    )
    with cached(repartition_if_small(with_digest)) as df:
        # Cells narrower than the radius would only increase the number of probes.
        centroids, anchors = cells.fit_cells(df, cells.COARSE_GRANULARITY, gap=radius)
        if len(centroids) == 0:
            return create_empty_df(points.sparkSession, _CLUSTER_SCHEMA)
        deduplicated = top_per_group(df, ["digest"], ["path"], 1)
        routed = checkpoint(_route_to_cells(deduplicated, centroids, anchors, radius))
        roots = connected_components(
            _link_core_points(routed).union(_link_close_points(routed, radius))
        )

        clusters = routed.select("digest", "path").join(roots, "path", "left")
        clusters = clusters.select(
            "digest", coalesce("root", "path").alias("cluster_path")
        )
        members = salted_left_join(df.drop("vector"), clusters, "digest", "path")
        members = checkpoint(members.drop("digest"))
    cluster_sizes = members.groupBy("cluster_path").agg(
        count("*").alias("cluster_size")
    )
    with_sizes = salted_left_join(members, cluster_sizes, "cluster_path", "path")
    return with_sizes.select("path", "cluster_path", "cluster_size")


def _route_to_cells(
    points: DataFrame, centroids: np.ndarray, anchors: np.ndarray, radius: float
) -> DataFrame:
    """Add ``cell``, ``visits`` and ``is_core`` (true within ``radius`` of the cell's anchor).

    The distances from a close pair to the boundary between them sum to at most ``radius``, so with
    a search radius of ``radius / 2`` at least one of the two still probes the other's cell.

    An anchor is an input point, so a cell's core points are already known to be connected. They
    skip probing their own cell, which avoids all-pairs comparison of large near-duplicate groups.
    """
    anchors_bc = broadcast_model(points.sparkSession, anchors, anchors.nbytes)

    @arrow_udf("boolean")
    def is_near_anchor(vectors: pa.Array, cell_ids: pa.Array) -> pa.Array:
        offsets = to_matrix(vectors) - anchors_bc.value[cell_ids.to_numpy()]
        return pa.array(np.sqrt(squared_lengths(offsets)) <= radius)

    routed = cells.route(points, centroids, radius / 2)
    other_cells = array_remove("visits", col("cell"))
    probed_cells = when(col("is_core"), other_cells).otherwise(col("visits"))
    return routed.withColumn("is_core", is_near_anchor("vector", "cell")).withColumn(
        "visits", probed_cells
    )


def _link_core_points(routed: DataFrame) -> DataFrame:
    """Link each cell's core points to the one with the minimum path."""
    core_points = routed.filter("is_core").select("cell", "path")
    roots = broadcast_if_small(
        core_points.groupBy("cell").agg(F.min("path").alias("root"))
    )
    return (
        core_points.join(roots, "cell")
        .filter(col("path") != col("root"))
        .select("path", "root")
    )


def _link_close_points(routed: DataFrame, radius: float) -> DataFrame:
    """Link points within ``radius``. Even a dense tile emits at most one link per point."""

    def link_tile(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        paths, left_ids, right_ids = index_nodes(visitors["path"], residents["path"])
        left = to_matrix(visitors["vector"])
        right = to_matrix(residents["vector"])
        pairs = (
            (left_ids[left_rows[a]], right_ids[right_rows[b]])
            for left_rows, right_rows in nearby_blocks(left, right, radius)
            for a, b in pairs_within(left[left_rows], right[right_rows], radius)
        )
        linked_ids, root_ids = union_find(len(paths), pairs)
        return pa.table({"path": paths.take(linked_ids), "root": paths.take(root_ids)})

    probes = cells.replicate_to_probed_cells(routed.select("path", "vector", "visits"))
    sides = cells.split_skewed_cells(
        probes, routed.select("path", "vector", "cell"), radius
    )
    return cells.compare_within_cells(*sides, link_tile, LINK_SCHEMA)
