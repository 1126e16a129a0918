"""Tests for feature scaling and PCA, using an SVD of the full table as the reference."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA, StandardScaler

from pixelfold.functions.matrices import to_vectors
from pixelfold.operators import pca
from pixelfold.operators.features import split_valid, to_vector, widen_vector
from pixelfold.operators.moments import compute_moments
from pixelfold.operators.scaling import (
    InsufficientDataError,
    fit_scaler,
    scale_features,
)
from pixelfold.queries import components
from pixelfold.runtime import partials
from pixelfold.runtime.frames import create_local_df
from pixelfold.sources.tables import read_table
from tests.support import brute_force
from tests.support.brute_force import to_matrix
from tests.support.compare import assert_rows_equal, to_tuples


def make_features_df(spark, vectors):
    columns = range(len(vectors)), to_vectors(np.array(vectors, dtype=float))
    return create_local_df(spark, "id int, features array<double>", *columns)


@pytest.fixture(scope="module")
def rows(data_dir):
    return brute_force.read_rows(data_dir, "image_features")


@pytest.fixture(scope="module")
def valid(rows):
    return brute_force.filter_valid_rows(rows)


@pytest.fixture(scope="module")
def exact(valid):
    return brute_force.pca(to_matrix(valid))


def expected_score_rows(rows, reference_fit, *extra_values):
    scale_factors, _, axes = reference_fit
    scores = (to_matrix(rows) * scale_factors @ axes.T).tolist()
    return [
        (row["path"], row["label"], *extra_values, score)
        for row, score in zip(rows, scores)
    ]


def test_scaling_and_pca_match_hand_computed_values(spark, caplog):
    df = make_features_df(spark, [[1, 2, 5], [2, 4, 5], [3, 6, 5]])
    scaled_df = scale_features(df, fit_scaler(df, dim=3)).select(
        "id", "scaled_features"
    )
    assert_rows_equal(scaled_df, [(i, [i + 1.0, i + 1.0, 0.0]) for i in range(3)])
    model = pca.fit_pca(df, dim=3)
    assert model.ratios == pytest.approx([1, 0]) and "Fitted 2 of 128" in caplog.text
    first_component_df = pca.project_pca(df, model).selectExpr("id", "scores[0]")
    assert_rows_equal(first_component_df, [(i, (i + 1) * 2**0.5) for i in range(3)])


def test_scores_match_spark_ml_up_to_sign(spark):
    df = to_vector(
        make_features_df(spark, np.random.default_rng(0).gamma(2, size=(60, 7)))
    )
    scaled_df = (
        StandardScaler(inputCol="features_vec", outputCol="z").fit(df).transform(df)
    )
    mllib_model = PCA(k=4, inputCol="z", outputCol="scores").fit(scaled_df)
    model = pca.fit_pca(df, k=4, dim=7)
    expected = sorted(
        to_tuples(
            widen_vector(mllib_model.transform(scaled_df), "scores", 4, keep=["id"])
        )
    )
    actual = sorted(
        to_tuples(widen_vector(pca.project_pca(df, model), "scores", 4, keep=["id"]))
    )
    np.testing.assert_allclose(np.abs(actual), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(model.ratios, mllib_model.explainedVariance)


def test_tree_aggregated_moments_are_numerically_stable_with_large_mean(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(partials, "MAX_FAN_IN", 2)
    vectors = 1e8 + np.random.default_rng(1).normal(size=(500, 5))
    moments = compute_moments(make_features_df(spark, vectors).repartition(13), 5)
    assert moments.count == 500
    np.testing.assert_allclose(moments.scatter / 499, np.cov(vectors.T), atol=1e-7)


@pytest.mark.parametrize("fit", [pca.fit_pca, pca.fit_approx_pca])
@pytest.mark.parametrize(
    "vectors", [np.empty((0, 2)), [[1, 2]], [[0.1, 2]] * 30, [[1, 2], [np.nan, 3]]]
)
def test_insufficient_data_raises(spark, fit, vectors):
    with pytest.raises(InsufficientDataError):
        fit(make_features_df(spark, vectors), dim=2)


def test_fallback_k_values():
    assert list(pca.fallback_k_values(80)) == [
        80,
        64,
        48,
        36,
        27,
        21,
        16,
        12,
        9,
        7,
        6,
        5,
        4,
        3,
        2,
        1,
    ]


def test_failed_fit_retries_with_smaller_k_and_raises_when_exhausted(
    spark, monkeypatch
):
    df = make_features_df(spark, np.random.default_rng(2).normal(size=(90, 60)))
    original_multiply = pca._covariance_times

    def multiply_with_memory_limit(rows, scaler, basis):
        if basis.shape[1] > max_columns:
            raise MemoryError(f"{basis.shape[1]} columns")
        return original_multiply(rows, scaler, basis)

    monkeypatch.setattr(pca, "_covariance_times", multiply_with_memory_limit)
    max_columns = 40
    assert pca.fit_approx_pca(df, k=21, dim=60).k == 12
    max_columns = 0
    with pytest.raises(MemoryError, match="18 columns"):
        pca.fit_approx_pca(df, k=21, dim=60)


def test_exact_fit_retries_failed_moments_pass(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(90, 60)).astype(np.float32)
    df, original_compute_moments, failures = (
        make_features_df(spark, vectors),
        pca.compute_moments,
        [1, 2],
    )

    def flaky_compute_moments(rows, *args):
        failing_df = rows.filter("raise_error('made-up failure') IS NULL")
        return original_compute_moments(
            failing_df if failures and failures.pop() else rows, *args
        )

    monkeypatch.setattr(pca, "compute_moments", flaky_compute_moments)
    expected = brute_force.pca(vectors.astype(float), k=12)[2]
    np.testing.assert_allclose(
        pca.fit_pca(df, k=21, dim=60).components, expected, atol=1e-9
    )
    failures += [1, 2]
    with pytest.raises(Exception, match="made-up failure"):
        pca.fit_pca(df, k=2, dim=60)


def test_approx_fit_requires_opt_in_and_convergence(spark, monkeypatch):
    df = make_features_df(spark, np.random.default_rng(2).normal(size=(90, 60)))
    monkeypatch.setattr(pca, "MAX_EXACT_DIM", 59)
    with pytest.raises(ValueError, match="choose the randomized method"):
        pca.fit_pca(df, k=3, dim=60)
    with pytest.raises(pca.ConvergenceError):
        pca.fit_approx_pca(df, k=3, dim=60, tolerance=1e-9, max_passes=3)


def test_saved_model_drift_matches_reference(spark, data_dir, valid):
    is_new = np.array(["/Test/" in row["path"] for row in valid])
    vectors = brute_force.to_matrix(valid)

    def fit_and_project(train_vectors):
        scale_factors, variances, axes = brute_force.pca(train_vectors)
        return vectors * scale_factors @ axes[variances[: len(axes)] >= 1e-9].T

    saved_scores = fit_and_project(vectors[~is_new])
    refit_scores = fit_and_project(vectors)
    old_scores = saved_scores[~is_new]
    new_scores = saved_scores[is_new]
    k = saved_scores.shape[1]
    mean_shifts = (new_scores.mean(axis=0) - old_scores.mean(axis=0)) / old_scores.std(
        axis=0, ddof=1
    )
    variance_ratios = new_scores.var(axis=0, ddof=1) / old_scores.var(axis=0, ddof=1)
    abs_corr = np.abs(np.corrcoef(saved_scores.T, refit_scores.T)[:k, k:])
    best_matches = abs_corr.argmax(axis=1).tolist()
    expected = zip(
        range(k), mean_shifts, variance_ratios, best_matches, abs_corr.max(axis=1)
    )
    assert_rows_equal(components.model_drift(spark, data_dir), expected, tolerance=1e-8)


def test_model_save_load_round_trip_is_exact(spark, tmp_path):
    model = pca.fit_pca(
        make_features_df(spark, np.random.default_rng(3).normal(size=(30, 12))),
        11,
        dim=12,
    )
    model.save(spark, str(tmp_path))
    loaded = pca.PCAModel.load(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded.scaler), vars(model.scaler))
    np.testing.assert_equal(loaded.components, model.components)
    np.testing.assert_equal(loaded.variances, model.variances)
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        pca.PCAModel.load(spark, str(tmp_path))


def test_split_valid_returns_invalid_rows_with_status(spark, odd_dir):
    _, invalid_df = split_valid(read_table(spark, odd_dir, "image_features"))
    expected = [("no_features", 3), ("wrong_length", 2), ("bad_value", 4)]
    assert_rows_equal(invalid_df.groupBy("status").count(), expected)


def test_split_valid_accepts_custom_column_name(spark):
    df = make_features_df(spark, [[1, 2], [np.nan, 3]]).withColumnRenamed(
        "features", "vector"
    )
    valid, invalid = split_valid(df, dim=2, column="vector")
    assert (valid.first().vector, invalid.first().status) == ([1, 2], "bad_value")


def test_loadings(spark, data_dir, exact):
    loadings = (
        components.fit_pca(spark, data_dir)
        .orderBy("component", "dim")
        .toArrow()["loading"]
    )
    np.testing.assert_allclose(loadings, exact[2].ravel(), atol=1e-9)


def test_scores(spark, data_dir, valid, exact):
    expected = expected_score_rows(valid, exact)
    assert_rows_equal(components.project_pca(spark, data_dir), expected)
    assert_rows_equal(
        components.widen_vector(spark, data_dir),
        [(*row[:2], *row[2]) for row in expected],
    )


def test_explained_variance(spark, data_dir, exact):
    ratios = (exact[1] / exact[1].sum())[:128]
    expected = zip(range(128), ratios, ratios.cumsum())
    assert_rows_equal(components.explained_variance(spark, data_dir), expected)


def test_chooses_smallest_k_for_target_variance(spark, data_dir, exact):
    cumulative_ratios = [0, *exact[1].cumsum() / exact[1].sum()]
    actual = components.choose_k_for_variance(spark, data_dir).collect()
    assert [row.target_percent for row in actual] == [50, 80, 90, 95, 99]
    for percent, k, explained in actual:
        assert (
            cumulative_ratios[k - 1]
            < percent / 100
            <= cumulative_ratios[k]
            == pytest.approx(explained)
        )


def test_reconstruction_error(spark, data_dir, valid, exact):
    scale_factors, _, axes = exact
    centred = (to_matrix(valid) - to_matrix(valid).mean(axis=0)) * scale_factors
    total = (centred**2).sum(axis=1)
    explained = ((centred @ axes.T) ** 2).sum(axis=1)
    expected = [
        (row["path"], row["label"], t, t - e)
        for row, t, e in zip(valid, total, explained)
    ]
    assert_rows_equal(components.reconstruction_error(spark, data_dir), expected)


def test_only_valid_sampled_rows_are_fitted_and_exported(spark, data_dir, rows):
    sample = brute_force.filter_valid_rows(brute_force.sample(rows))
    expected = expected_score_rows(sample, brute_force.pca(to_matrix(sample)), 128)
    assert_rows_equal(components.reduce_features(spark, data_dir), expected)


def test_saved_model_projects_out_of_sample_rows(
    spark, data_dir, rows, valid, at_scale
):
    sample = brute_force.filter_valid_rows(brute_force.sample(rows))
    sampled_paths = {row["path"] for row in sample}
    scores = expected_score_rows(valid, brute_force.pca(to_matrix(sample)))
    expected = [
        (path, label, path in sampled_paths, score) for path, label, score in scores
    ]
    assert_rows_equal(components.project_with_saved_model(spark, data_dir), expected)


def test_sample_size_sweep(spark, data_dir, rows, valid):
    actual = components.sample_size_sweep(spark, data_dir).collect()
    for size, row in zip((15, 45, 135), actual, strict=True):
        sample = brute_force.sample(rows, size)
        train_vectors = to_matrix(brute_force.filter_valid_rows(sample))
        scale_factors, variances, axes = brute_force.pca(train_vectors)
        assert row[:4] == (size, len(sample), len(train_vectors), len(axes))
        explained_ratio = variances[: row.k].sum() / variances.sum()
        assert row.explained_sample == pytest.approx(explained_ratio, 1e-9)
        # Duplicate rows can produce a zero-variance component, whose direction is arbitrary.
        stable_axes = axes[variances[: row.k] > 1e-9]
        scaled = to_matrix(valid) * scale_factors
        residual_variances = np.linalg.eigvalsh(
            np.cov((scaled - scaled @ stable_axes.T @ stable_axes).T)
        )[::-1]
        extra_variance = (
            row.explained_all * scaled.var(0, ddof=1).sum()
            - np.cov(stable_axes @ scaled.T).trace()
        )
        assert (
            -1e-7
            <= extra_variance
            <= residual_variances[: row.k - len(stable_axes)].sum() + 1e-7
        )


def test_approx_pca_captures_near_optimal_variance(spark, data_dir, valid, exact):
    scale_factors, exact_variances, _ = exact
    actual = sorted(components.approx_pca(spark, data_dir).collect())
    axes = to_matrix(actual, "loadings")
    variances = to_matrix(actual, "variance")
    np.testing.assert_allclose(axes @ axes.T, np.eye(128), atol=1e-9)
    np.testing.assert_allclose(
        variances, (to_matrix(valid) * scale_factors @ axes.T).var(axis=0, ddof=1)
    )
    assert np.all(axes.max(axis=1) >= -axes.min(axis=1)) and np.all(
        np.diff(variances) <= 0
    )
    assert np.all(variances.cumsum() >= 0.98 * exact_variances[:128].cumsum())


def test_approx_pca_captures_near_optimal_variance_on_gaussian_noise(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 500))
    model = pca.fit_approx_pca(make_features_df(spark, vectors), k=20, dim=500)
    assert np.all(
        model.variances.cumsum() >= 0.98 * brute_force.pca(vectors)[1][:20].cumsum()
    )
