"""Partition the vector space into Voronoi cells so that each task compares only nearby points.

Each point is assigned to the cell of its nearest centroid. To find neighbours, it also probes the
cells whose boundary is within its search radius: the distance to the hyperplane bisecting the two
centroids is a lower bound on the distance to any point in the other cell. Skewed cells are split
into tiles of bounded size.

Centroids are fitted on the executors, one region at a time, so their number is not limited.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    pmod,
    rand,
    sequence,
    stddev,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pixelfold.functions.centres import refine_centroids, prune_close_centroids
from pixelfold.functions.distances import (
    find_nearest_centroids,
    squared_distance_matrix,
    squared_distances,
    squared_lengths,
)
from pixelfold.functions.matrices import to_matrix, to_vectors
from pixelfold.runtime.bounded import broadcast_if_small, broadcast_model
from pixelfold.runtime.scratch import checkpoint
from pixelfold.runtime.session import task_slots
from pixelfold.runtime.shipping import ship_package
from pixelfold.runtime.skew import top_per_group

# Approximate maximum number of centroids fitted by one task.
CENTRES_PER_TASK = 512

# Cells with more assigned points are split in two, if the search radius allows it.
MAX_RESIDENTS = 4096

# Guaranteed minimum cell size, unless there is only one cell.
MIN_POINTS_PER_CELL = 8

# Approximate maximum number of rows per side that a task compares at a time.
TILE_ROWS = 32768

# Cell count as a multiple of sqrt(row count). When all points are queries, every probe shuffles a
# copy of a vector, which costs as much as thousands of comparisons, so larger cells are cheaper.
FINE_GRANULARITY = 1.0
COARSE_GRANULARITY = 0.25

_TILE_KEYS = ["cell", "_visitor_block", "_resident_block"]
_MIN_TILE_ROWS = 4096
_TILES_PER_SLOT = 16
_POINTS_PER_CELL = 64
_SAMPLE_PER_CELL = 24
_MIN_RELATIVE_GAP = 1e-4
_LEADING_COMPONENTS = 8
_ROUNDING_ALLOWANCE = 1e-6


@dataclass(frozen=True)
class CellAssignment:
    """Cell assignments and distances for a block of points. Each array has one row per point.

    Attributes:
        home: Index of the assigned cell, as a single column.
        home_distance: Distance to the assigned cell's centroid, as a single column.
        border_distances: Lower bound on the distance to any point in each cell.
    """

    home: np.ndarray
    home_distance: np.ndarray
    border_distances: np.ndarray


# Compares a block of probes with a block of cell members and returns the result rows.
TileComparator = Callable[[pa.Table, pa.Table], pa.Table]


def fit_cells(
    points: DataFrame, granularity: float, gap: float = 0.0
) -> tuple[np.ndarray, ...]:
    """Fit about ``granularity * sqrt(row count)`` cells, with centroids at least ``gap`` apart.

    Returns the centroids and their anchors. An anchor is an input point close to its centroid.
    """
    num_points = points.count()
    num_cells = max(
        1,
        min(round(granularity * math.sqrt(num_points)), num_points // _POINTS_PER_CELL),
    )
    return _fit_cells(points, num_points, num_cells, gap)


def assign_regions(sample: DataFrame, num_centroids: int) -> DataFrame:
    """Add a region id as ``cell``, so one task can fit each region's share of ``num_centroids``."""
    if num_centroids <= CENTRES_PER_TASK:
        return sample.withColumn("cell", lit(0))
    region_centroids, _ = _fit_cells(
        sample, sample.count(), math.ceil(2 * num_centroids / CENTRES_PER_TASK)
    )
    return assign_cells(sample, region_centroids)


def _fit_cells(
    points: DataFrame, num_points: int, num_cells: int, gap: float = 0.0
) -> tuple[np.ndarray, ...]:
    sample_size = min(num_points, num_cells * _SAMPLE_PER_CELL + _POINTS_PER_CELL)

    def fit_region(region: pa.Table) -> pa.Table:
        vectors = to_matrix(region.sort_by("lot")["vector"])
        centroids = prune_close_centroids(
            fit_centroids(vectors, math.ceil(num_cells * len(vectors) / sample_size)),
            gap,
        )
        anchors = vectors[find_nearest_centroids(centroids, vectors)]
        return pa.table(
            {"centre": to_vectors(centroids), "anchor": to_vectors(anchors)}
        )

    if num_points == 0:
        return np.empty((0, 0)), np.empty((0, 0))
    ship_package(points.sparkSession)
    raw_sample = points.select("vector").sample(
        sample_size / num_points, seed=num_cells
    )
    sample = raw_sample if num_cells <= CENTRES_PER_TASK else checkpoint(raw_sample)
    # Cap each region: identical vectors cannot be split across regions, and a subsample is enough.
    regions = assign_regions(sample, num_cells).withColumn("lot", rand(0))
    regions = top_per_group(
        regions, ["cell"], ["lot"], 4 * CENTRES_PER_TASK * _SAMPLE_PER_CELL
    )
    schema = "centre array<double>, anchor array<double>"
    fitted = regions.groupBy("cell").applyInArrow(fit_region, schema).toArrow()
    centroids, first_indices = np.unique(
        to_matrix(fitted["centre"]), axis=0, return_index=True
    )
    anchors = to_matrix(fitted["anchor"])[first_indices]
    if num_cells <= CENTRES_PER_TASK:
        return centroids, anchors
    # Recheck cell sizes, since points may be closer to a centroid from a neighbouring region.
    cell_sizes = assign_cells(sample, centroids).groupBy("cell").count().toArrow()
    valid_cells = np.sort(
        cell_sizes["cell"].to_numpy()[
            cell_sizes["count"].to_numpy() >= MIN_POINTS_PER_CELL
        ]
    )
    return centroids[valid_cells], anchors[valid_cells]


def fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` centroids, dropping those with too few assigned sample rows."""
    if len(sample) == 0:
        return sample
    # The boundary between nearly identical centroids would be dominated by rounding error.
    scale = np.sqrt(np.median(squared_lengths(sample - np.median(sample, axis=0))))
    seeds = prune_close_centroids(
        np.unique(sample[:num_cells], axis=0), _MIN_RELATIVE_GAP * scale
    )
    centroids = refine_centroids(sample, np.ones(len(sample)), seeds, steps=8)
    cell_sizes = np.bincount(
        find_nearest_centroids(sample, centroids), minlength=len(centroids)
    )
    return centroids[cell_sizes >= min(MIN_POINTS_PER_CELL, cell_sizes.max())]


def locate_points(sq_dists: np.ndarray, centroids: np.ndarray) -> CellAssignment:
    """Compute cell assignments from the points' squared distances to the centroids."""
    cell_ids = sq_dists.argmin(axis=1)[:, None]
    min_sq_dists = np.take_along_axis(sq_dists, cell_ids, axis=1).clip(0.0)
    unique_cells, inverse = np.unique(cell_ids.ravel(), return_inverse=True)
    centroid_dists = np.sqrt(
        squared_distance_matrix(centroids[unique_cells], centroids)
    )[inverse]
    # Underestimate boundary distances so that rounding error never excludes a cell.
    sq_dist_diffs = np.maximum(sq_dists * (1 - _ROUNDING_ALLOWANCE) - min_sq_dists, 0.0)
    boundary_dists = np.divide(
        sq_dist_diffs,
        2 * centroid_dists,
        out=np.zeros_like(centroid_dists),
        where=centroid_dists > 0,
    )
    return CellAssignment(cell_ids, np.sqrt(min_sq_dists), boundary_dists)


def route(
    points: DataFrame,
    centroids: np.ndarray,
    radius: Column | float = 0.0,
    distance_factor: float = 0.0,
    min_points: int = 1,
) -> DataFrame:
    """Add ``cell`` (the assigned cell) and ``visits`` (all cells to probe, including that one).

    A point's search radius is ``radius`` plus ``distance_factor`` times the distance to its
    centroid. Regardless of radius, it probes enough of the nearest cells to cover ``min_points``.
    """
    ship_package(points.sparkSession)
    centroids_bc = broadcast_model(points.sparkSession, centroids, centroids.nbytes)
    min_cells = min(math.ceil(min_points / MIN_POINTS_PER_CELL), len(centroids))

    def route_block(sq_dists: np.ndarray, radii: np.ndarray) -> pa.Array:
        assignment = locate_points(sq_dists, centroids_bc.value)
        probe_mask = (
            assignment.border_distances
            <= radii[:, None] + distance_factor * assignment.home_distance
        )
        np.put_along_axis(probe_mask, assignment.home, True, axis=1)
        if min_cells > 1:
            nearest = sq_dists.argpartition(min_cells - 1)[:, :min_cells]
            np.put_along_axis(probe_mask, nearest, True, axis=1)
        offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()])
        probed_cells = pa.ListArray.from_arrays(
            offsets, probe_mask.nonzero()[1].astype(np.int32)
        )
        cell_ids = assignment.home.ravel().astype(np.int32)
        return pa.StructArray.from_arrays([cell_ids, probed_cells], ["cell", "visits"])

    @arrow_udf("struct<cell:int,visits:array<int>>")
    def route_batch(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        blocks = squared_distances(to_matrix(vectors), centroids_bc.value)
        routed_blocks = [
            route_block(sq_dists, radii.to_numpy()[rows]) for rows, sq_dists in blocks
        ]
        return pa.concat_arrays(routed_blocks)

    routed = points.withColumn(
        "_placement", route_batch("vector", lit(radius).cast("double"))
    )
    return routed.select("*", "_placement.*").drop("_placement")


def assign_cells(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``cell`` column with the index of each point's nearest centroid."""
    ship_package(points.sparkSession)
    centroids_bc = broadcast_model(points.sparkSession, centroids, centroids.nbytes)

    @arrow_udf("int")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            find_nearest_centroids(to_matrix(vectors), centroids_bc.value), pa.int32()
        )

    return points.withColumn("cell", find_nearest_cell("vector"))


def replicate_to_probed_cells(routed: DataFrame) -> DataFrame:
    """Explode each routed point into one row per probed cell."""
    # explode_outer avoids an inferred filter that would make Spark run the routing UDF twice.
    return routed.withColumn("cell", explode_outer("visits")).drop("visits")


def split_skewed_cells(
    visitors: DataFrame, residents: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Bisect cells on their highest-variance leading component until size or spread is small.

    ``visitors`` holds each cell's probes and ``residents`` its members. A probe is sent to each
    half within ``radius``, so no close pair is lost.
    """
    vector = col("vector")
    dims = range(_LEADING_COMPONENTS)
    dim_stats = [
        struct(
            stddev(value).alias("std"), lit(i).alias("along"), avg(value).alias("mean")
        )
        for i, value in enumerate(get(vector, dim) for dim in dims)
    ]
    best_split = greatest(*dim_stats).alias("_cut")
    offset = get(vector, "_cut.along") - col("_cut.mean")

    def apply_splits(df: DataFrame, splits: DataFrame, margin: float) -> DataFrame:
        halves = array_distinct(array(offset > margin, offset > -margin))
        exploded = df.join(splits, "cell", "left").withColumn(
            "_half", explode_outer(halves)
        )
        return exploded.withColumn("cell", xxhash64("cell", "_half")).select(df.columns)

    while True:
        cell_stats = residents.groupBy("cell").agg(count("*").alias("size"), best_split)
        skewed_cells = cell_stats.filter(
            (col("size") > MAX_RESIDENTS) & (col("_cut.std") > radius)
        )
        splits = checkpoint(skewed_cells.drop("size"))
        if splits.isEmpty():
            return visitors, residents
        splits = broadcast_if_small(splits)
        visitors = apply_splits(visitors, splits, radius * (1 + _ROUNDING_ALLOWANCE))
        residents = apply_splits(residents, splits, 0.0)


def compare_within_cells(
    visitors: DataFrame,
    residents: DataFrame,
    compare: TileComparator,
    schema: StructType | str,
) -> DataFrame:
    """Run ``compare`` on each cell's probes (``visitors``) against its members (``residents``).

    Both sides need ``cell``, ``vector`` and columns that uniquely identify their rows. Rows are
    counted per cell and hashed into enough blocks to stay within ``TILE_ROWS``. A tile pairs one
    block from each side, so even a heavily skewed cell is distributed across the cluster and no
    task runs out of memory.
    """

    def compare_tile(probes: pa.Table, members: pa.Table) -> pa.Table:
        if probes.num_rows == 0 or members.num_rows == 0:
            return pa.table({})
        return compare(probes.drop(_TILE_KEYS), members.drop(_TILE_KEYS))

    ship_package(visitors.sparkSession)
    block_counts = _count_blocks(visitors, residents)
    left = _replicate_to_tiles(
        visitors, block_counts, own="_visitor_block", other="_resident_block"
    )
    right = _replicate_to_tiles(
        residents, block_counts, own="_resident_block", other="_visitor_block"
    )
    return (
        left.groupBy(_TILE_KEYS)
        .cogroup(right.groupBy(_TILE_KEYS))
        .applyInArrow(compare_tile, schema)
    )


def _count_blocks(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    """Compute the number of blocks per side for each cell present on both sides.

    Larger blocks mean less replication, so blocks shrink only enough to keep all cores busy.
    """
    spark = visitors.sparkSession
    cell_sizes = (
        visitors.groupBy("cell").count().join(residents.groupBy("cell").count(), "cell")
    )
    cell_sizes = checkpoint(cell_sizes.toDF("cell", "visiting", "resident"))
    num_pairs = (
        cell_sizes.agg(F.sum(col("visiting").cast("double") * col("resident"))).first()[
            0
        ]
        or 0
    )
    target_rows = math.sqrt(num_pairs / (_TILES_PER_SLOT * task_slots(spark)))
    block_rows = min(TILE_ROWS, max(_MIN_TILE_ROWS, target_rows))
    block_counts = cell_sizes.select(
        "cell",
        *(ceil(cell_sizes[side] / block_rows) for side in cell_sizes.columns[1:]),
    )
    return broadcast_if_small(
        block_counts.toDF("cell", "_visitor_blocks", "_resident_blocks")
    )


def _replicate_to_tiles(
    df: DataFrame, block_counts: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row into a block on its own side and replicate it for every block on the other."""
    row_hash = xxhash64(*df.drop("cell", "vector").columns)
    # Alias the columns to avoid ambiguous references when both sides come from the same table.
    return df.join(block_counts, "cell").select(
        *[col(name).alias(name) for name in df.columns],
        pmod(row_hash, col(f"{own}s")).alias(own),
        explode(sequence(lit(0), col(f"{other}s") - 1)).alias(other),
    )
