"""Tests for near-duplicate clustering against brute-force connected components over all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pixelfold.llm import darts, near_dedup, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    read_rows,
    shingle_weights,
    weighted_jaccard,
)
from tests.support.compare import assert_rows_equal


def brute_force_near_dedup(rows):
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in weights}
    for a, b in combinations(weights, 2):
        if (
            b not in clusters[a]
            and weighted_jaccard(weights[a], weights[b]) >= 0.8 - 1e-12
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, min(cluster), len(cluster), i == min(cluster))
        for i, cluster in clusters.items()
    ]


def signatures(texts, num_hashes):
    return darts.compute_signatures(darts.shingle(pa.array(texts), 5), num_hashes)


def tile_members(monkeypatch):
    """Return a set that records the IDs of documents sent to the tiled all-pairs comparison."""
    compared_ids = set()
    original_compare = near_dedup._compare_in_tiles

    def compare_spy(members, *args):
        compared_ids.update(row.doc_id for row in members.collect())
        return original_compare(members, *args)

    monkeypatch.setattr(near_dedup, "_compare_in_tiles", compare_spy)
    return compared_ids


@pytest.mark.parametrize(
    "left, right",
    [
        (generate_text(1, 8), generate_text(1, 8) + " more"),
        (generate_text(2, 300), replace_random_words(generate_text(2, 300), 1, 12)),
        (generate_text(3, 30_000), generate_text(3, 30_000)[:60_000]),
        ((generate_text(4, 20) + " ") * 40, (generate_text(4, 20) + " ") * 2),
    ],
    ids=["short", "edited", "cut", "repeated"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = signatures([left, right], 4096)
    expected = weighted_jaccard(shingle_weights(left), shingle_weights(right))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert np.array_equal(signatures([right], 4096)[0], right_signature)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)


def test_transitive_chains_and_sparse_clusters_match_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 16)
    compared_ids, texts = tile_members(monkeypatch), [generate_text(1, 200)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], step, 3))
    distant_variants = [
        replace_random_words(generate_text(2, 200), seed, 5) for seed in range(60)
    ]
    texts += (
        distant_variants
        + [replace_random_words(text, 99, 3) for text in distant_variants[::3]]
        + [generate_text(2, 200)]
    )
    texts += [(generate_text(3, 25) + " ") * repeats for repeats in (1, 2, 3, 4, 9, 30)]
    rows = [((7 * i) % 131 - 50, text) for i, text in enumerate(texts)]
    assert_rows_equal(
        near_dedup.cluster_near_duplicates(make_documents(spark, rows)),
        brute_force_near_dedup(rows),
    )
    assert compared_ids


def test_many_duplicates_and_shared_boilerplate_skip_all_pairs_comparison(
    spark, monkeypatch
):
    compared_ids = tile_members(monkeypatch)
    duplicates = [
        replace_random_words(generate_text(1, 200), seed, 3) for seed in range(1000)
    ] + [generate_text(1, 200)] * 500
    templated = [
        f"{generate_text(2, 140)} {generate_text(seed, 60)}" for seed in range(10, 1010)
    ]
    words = generate_text(1, 200).split()
    below_threshold = [
        " ".join(f"x{n}y{i}" if i % 35 == 10 else word for i, word in enumerate(words))
        for n in range(300)
    ]
    clusters = near_dedup.cluster_near_duplicates(
        make_documents(spark, duplicates + templated + below_threshold)
    )
    assert dict(clusters.groupBy("class_size").count().collect()) == {
        1500: 1500,
        1: 1300,
    }
    assert not compared_ids


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    boundary_words = [f"w{i}" for i in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        "Word!",
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[:300_000],
    ]
    rows = list(
        enumerate([*texts, " ".join(boundary_words), " ".join(boundary_words[:12])])
    )
    docs = make_documents(
        spark, [*rows, rows[4], (9, "A lesser text"), (None, long_text)]
    )
    expected = brute_force_near_dedup(rows)
    assert [row[1] for row in expected] == [0, 0, 2, 3, 4, 5, 6, 3, 4, 9, 9, 11, 12, 12]
    assert_rows_equal(near_dedup.cluster_near_duplicates(docs), expected)
    deduplicated_df = near_dedup.drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([0, 2, 3, 4, 4, 5, 6, 9, 9, 11, 12, None])
    )


def test_empty_corpus_produces_no_clusters(spark):
    assert near_dedup.cluster_near_duplicates(make_documents(spark, [])).count() == 0
