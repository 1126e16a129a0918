"""Tests for export audits, previews and approximate profiles."""

import numpy as np
import pytest

from pixelfold.operators import profiles, quality
from pixelfold.plans.reduction import audit_export
from pixelfold.queries import collection, exports
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.odd_tables import INF, NAN


@pytest.fixture
def scores(spark):
    values = [
        (1.0, -2.0),
        (0.0, 0.0),
        (5e-13, -5e-13),
        (1e-12, 1e-12),
        (NAN, NAN),
        (None, NAN),
    ]
    rows = [
        (str(i), None, *pair)
        for i, pair in enumerate([*values, (None, 0.0), (INF, 0.0)])
    ]
    return spark.createDataFrame(
        rows, "path string, label string, pca_0 double, pca_1 double"
    )


def assert_quantile(values, estimate, probability, rank_error):
    values = np.asarray(values)
    assert estimate in values
    assert np.mean(values < estimate) <= probability + rank_error
    assert np.mean(values <= estimate) >= probability - rank_error


def test_audit_reports_score_and_file_statistics(spark, scores, tmp_path):
    scores.repartition(3).write.mode("overwrite").parquet(str(tmp_path))
    sizes = [file.stat().st_size / 2**20 for file in tmp_path.glob("part-*")]
    audit = audit_export(spark, str(tmp_path)).first()
    assert audit[:5] == (8, 3, {"pca_0": 1, "pca_1": 2}, 2, len(sizes))
    assert audit[5:] == pytest.approx(
        (sum(sizes), np.mean(sizes), min(sizes), max(sizes))
    )


def test_audit_query_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir):
    assert exports.audit_export(spark, odd_dir).first()[:4] == (240, 3, 2, 2)
    assert exports.audit_export(spark, empty_dir).first()[:5] == (0, 0, 0, 0, 1)


def test_audit_handles_wide_export(spark):
    wide_df = spark.range(2).selectExpr(
        *[f"double(id) AS pca_{i}" for i in range(1280)]
    )
    assert quality.audit_scores(wide_df.repartition(1)).first() == (2, 0, {}, 1)


def test_format_components_rounds_half_to_even_and_truncates(spark):
    values = [-12345.678912, 0.03125, 0.09375, -0.00001, NAN, -INF, None]
    expected = ["-12,345.67", "0.0312    ", "0.0938    ", "-0.0000   "]
    expected += ["NaN       ", "-∞        ", None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, pca_0 double")
    assert_rows_equal(quality.format_components(df, keep=["id"]), enumerate(expected))


def test_random_preview_returns_three_rows_from_export(spark, data_dir):
    preview = set(to_tuples(exports.random_preview(spark, data_dir)))
    assert len(preview) == 3 and preview <= set(
        to_tuples(exports.format_components(spark, data_dir))
    )


def test_worst_labels_is_empty_for_clean_table(spark):
    clean_df = spark.createDataFrame(
        [("a", [1.0]), ("b", [])], "label string, features array<float>"
    )
    assert quality.worst_labels(clean_df).isEmpty()


def test_nan_report_rejects_table_without_pca_columns(spark):
    with pytest.raises(ValueError, match="No pca_"):
        quality.nan_report(spark.range(1))


def test_score_quantiles(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "image_scores")
    actual = sorted(exports.approx_score_quantiles(spark, data_dir).collect())
    assert [row.component for row in actual] == list(range(128))
    for component, count, *estimates in actual:
        values = brute_force.to_matrix(rows, f"pca_{component}")
        assert count == np.isfinite(values).sum()
        for estimate, probability in zip(
            estimates, (0.01, 0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert_quantile(values[np.isfinite(values)], estimate, probability, 0.002)


def test_score_quantiles_handle_large_input_and_all_nan_column(spark):
    df = spark.range(400_000).selectExpr(
        "double(id) AS pca_0", "double('nan') AS pca_1"
    )
    finite_stats, nan_stats = sorted(profiles.score_quantiles(df, [1, 50]).collect())
    assert finite_stats[1] == 400_000 and finite_stats[2:] == pytest.approx(
        (4000, 200_000), abs=800
    )
    assert nan_stats == (1, 0, None, None)


def test_collection_profile(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "packed_images")
    actual = collection.approx_collection_profile(spark, data_dir).collect()
    assert (
        len(actual)
        == len({row[:2] for row in actual})
        == len({r["label"] for r in rows}) + 1
    )
    for is_total, label, row_count, distinct_paths, median, p99 in actual:
        group = [row for row in rows if is_total or row["label"] == label]
        sizes = [len(row["content"]) for row in group if row["content"] is not None]
        assert row_count == len(group)
        assert distinct_paths == pytest.approx(
            len({row["path"] for row in group}), rel=0.03
        )
        if sizes:
            assert_quantile(sizes, median, 0.5, 0.002)
            assert_quantile(sizes, p99, 0.99, 0.002)
        else:
            assert median is None and p99 is None


def test_quantiles_of_empty_export_have_one_row_per_component(spark, empty_dir):
    expected = [(component, 0, *[None] * 5) for component in range(128)]
    assert_rows_equal(exports.approx_score_quantiles(spark, empty_dir), expected)


def test_profile_of_empty_collection_has_total_row(spark, empty_dir):
    profile = collection.approx_collection_profile(spark, empty_dir)
    assert to_tuples(profile) == [(True, None, 0, 0, None, None)]
