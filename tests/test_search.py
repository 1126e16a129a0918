"""Tests for nearest-neighbour search and single-linkage clustering against brute-force distances."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pixelfold.analysis import cells, linkage
from pixelfold.functions import distances
from pixelfold.runtime.frames import create_local_df
from pixelfold.runtime.session import default_settings
from pixelfold.sources.tables import read_table
from tests.support import brute_force, clouds
from tests.support.clouds import names, make_points_df
from tests.support.compare import assert_rows_equal, to_tuples

POINT_GENERATORS = [clouds.blobs, clouds.noise, clouds.lattice]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(cells, "TILE_ROWS", 100)


def exact_nearest_neighbours(queries, corpus, k):
    dist_matrix = brute_force.pairwise_distances(queries, corpus)
    paths = names(max(len(queries), len(corpus)))
    return [
        (paths[query], paths[row], rank, query_distances[row])
        for query, query_distances in enumerate(dist_matrix)
        for rank, row in enumerate(
            np.argsort(query_distances.round(6), kind="stable")[:k], 1
        )
    ]


def compute_recall(matches, dist_matrix, k):
    """Validate ``(query, rank, row, distance)`` matches and return recall@k."""
    neighbours = defaultdict(list)
    for query, rank, row, distance in sorted(matches):
        assert distance == pytest.approx(dist_matrix[query, row], rel=1e-9, abs=1e-9)
        assert rank == len(neighbours[query]) + 1
        neighbours[query].append((distance, row))
    assert len(neighbours) == len(dist_matrix)
    assert all(
        top_k == sorted(set(top_k)) and len(top_k) == k for top_k in neighbours.values()
    )
    thresholds = np.sort(dist_matrix, axis=1)[:, k - 1] + 1e-9
    return np.mean([distance <= thresholds[query] for query, _, _, distance in matches])


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.integers(0, 999), st.integers(1, 150), st.integers(-25, 25), st.integers(0, 7)
)
def test_approximate_prefilter_has_no_false_negatives_at_any_magnitude(
    seed, dim, magnitude, separation
):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(3, dim)) * 10.0**separation
    vectors = (
        rng.choice(centroids, 300) + rng.normal(size=(300, dim))
    ) * 10.0**magnitude
    dist_matrix = brute_force.pairwise_distances(vectors[:40], vectors)
    neighbours = distances.nearest_rows(vectors[:40], vectors, 4)
    np.testing.assert_allclose(
        neighbours.distance, np.sort(dist_matrix)[:, :4].ravel(), rtol=1e-12
    )
    radius = np.unique(dist_matrix)[500:502].mean()
    pairs = np.hstack(list(distances.pairs_within(vectors[:40], vectors, radius)))
    np.testing.assert_array_equal(pairs, np.nonzero(dist_matrix <= radius))


def test_oversized_cell_is_split_into_tiles_covering_each_pair_once(spark, small_tiles):
    probes_df = make_points_df(spark, clouds.noise(700), "probe").withColumn(
        "cell", lit(0)
    )
    corpus_df = make_points_df(spark, clouds.noise(450)).withColumn("cell", lit(0))
    sizes = cells.compare_within_cells(
        probes_df,
        corpus_df,
        lambda a, b: pa.table({"a": [len(a)], "b": [len(b)]}),
        "a long, b long",
    )
    tiles = np.array(to_tuples(sizes))
    assert tiles.prod(axis=1).sum() == 700 * 450 and tiles.max() < 140


def count_pairs(spark, monkeypatch, module, kernel_name, pair_count_fn):
    """Patch a distance kernel in ``module`` to count compared pairs and return the accumulator."""
    pair_count = spark.sparkContext.accumulator(0)
    kernel = getattr(distances, kernel_name)

    def kernel_spy(*args):
        pair_count.add(pair_count_fn(*args))
        return kernel(*args)

    monkeypatch.setattr(module, kernel_name, kernel_spy)
    return pair_count


def test_linkage_compares_smaller_fraction_of_pairs_as_dense_cluster_grows(
    spark, monkeypatch
):
    def block_size(left, right, _):
        return len(left) * len(right)

    pair_count = count_pairs(spark, monkeypatch, linkage, "pairs_within", block_size)
    fractions = []
    for num_rows in (4000, 16000):
        pair_count.value = 0
        points = make_points_df(spark, clouds.single_cluster(num_rows))
        assert linkage.similarity_clusters(points, 2.0).count() == num_rows
        fractions.append(pair_count.value / num_rows**2)
    assert fractions[1] < 0.7 * fractions[0]


def test_vectors_differing_by_rounding_error_share_one_cell():
    vectors = clouds.blobs(3000) + np.random.default_rng(0).normal(0, 1e-9, (3000, 24))
    assert (
        len(
            set(
                distances.find_nearest_centroids(
                    vectors[::3], cells.fit_centroids(vectors, 40)
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("shape", "radius"),
    [
        (clouds.blobs, 5.0),
        (clouds.noise, 6.2),
        (clouds.lattice, 1.0),
        (clouds.swarm, 6.0),
    ],
)
def test_single_linkage_is_exact(spark, small_tiles, monkeypatch, shape, radius):
    monkeypatch.setattr(cells, "MAX_RESIDENTS", 20)
    monkeypatch.setattr(cells, "CENTRES_PER_TASK", 5)
    vectors = shape()
    adjacency = brute_force.pairwise_distances(vectors, vectors) <= radius
    roots, previous_roots = np.arange(len(vectors)), None
    while not np.array_equal(roots, previous_roots):
        previous_roots, roots = roots, np.where(adjacency, roots, len(vectors)).min(
            axis=1
        )
    paths = names(len(vectors))
    sizes = np.bincount(roots).tolist()
    expected = [(path, paths[root], sizes[root]) for path, root in zip(paths, roots)]
    assert 10 < len(set(roots)) < 800
    assert_rows_equal(
        linkage.similarity_clusters(make_points_df(spark, vectors), radius), expected
    )


def test_near_duplicates_are_clustered_without_pairwise_comparison(spark, monkeypatch):
    original_compare = cells.compare_within_cells
    probe_counts = []

    def compare_spy(probes_df, *args):
        probe_counts.append(probes_df.filter("cell IS NOT NULL").count())
        return original_compare(probes_df, *args)

    monkeypatch.setattr(cells, "compare_within_cells", compare_spy)
    clusters = linkage.similarity_clusters(
        make_points_df(spark, clouds.swarm(3000)[::3]), 1.0
    )
    assert to_tuples(clusters.drop("path").distinct()) == [
        ("00000", 1000)
    ] and probe_counts == [0]


def test_nearby_blocks_cover_each_close_pair_once():
    vectors = clouds.lattice(1500)
    coverage = np.zeros((1500, 1500), int)
    for candidates, block in distances.nearby_blocks(vectors, vectors, 2.0):
        coverage[np.ix_(candidates, block)] += 1
    assert (
        coverage[brute_force.pairwise_distances(vectors, vectors) <= 2.0] == 1
    ).all() and coverage.mean() < 0.25


def test_pairs_within_accounts_for_trailing_dimensions():
    vectors = clouds.swarm()[1::3]
    shifted = vectors + np.where(np.arange(300) % 2, 0.9, 1.1)[:, None] * np.eye(48)[-1]
    pairs = np.hstack(
        list(distances.pairs_within(vectors, np.vstack([shifted, vectors + 50]), 1.0))
    )
    np.testing.assert_array_equal(pairs, [range(1, 300, 2)] * 2)


def test_connected_components_merges_long_chains_across_partitions(spark):
    chains = np.random.default_rng(0).permutation(names(1200)).reshape(2, -1).tolist()
    edges = [
        sorted(edge, reverse=True) for chain in chains for edge in zip(chain, chain[1:])
    ]
    edges_df = create_local_df(spark, linkage.LINK_SCHEMA, *zip(*edges))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = linkage.connected_components(edges_df)
    assert_rows_equal(
        roots, [(path, min(chain)) for chain in chains for path in sorted(chain)[1:]]
    )
