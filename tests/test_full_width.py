"""End-to-end tests at production dimensions: JPEGs, 1280 features and a realistic ONNX graph."""

import numpy as np
import pytest

from pixelfold.operators.inference import embed_images
from pixelfold.plans.image_pca import run_image_pca
from pixelfold.plans.settings import Settings
from pixelfold.queries import pictures, streams
from pixelfold.sources import onnx_graph as onnx
from pixelfold.sources.network import load_network, read_network
from pixelfold.sources.tables import read_table, scan_parquet, get_table_location
from tests.support import brute_force, networks
from tests.support.pictures import (
    encode_bmp,
    to_pixel_array,
    make_random_image,
    write_tree,
)


def forward_vectorized(tensor, layers):
    """Run the same forward pass as ``networks.forward``, vectorized per layer."""
    for layer in layers:
        (_, in_channels, kernel_size, _), padding, stride = (
            layer["shape"],
            layer["padding"],
            layer["stride"],
        )
        padded = np.pad(tensor, [(0, 0), (padding, padding), (padding, padding)])
        patches = np.lib.stride_tricks.sliding_window_view(
            padded, (kernel_size, kernel_size), axis=(1, 2)
        )
        patches = patches[:, ::stride, ::stride].transpose(0, 3, 4, 1, 2)
        kernels = layer["weights"].reshape(
            layer["group_count"], -1, in_channels * kernel_size**2
        )
        conv_output = kernels @ patches.reshape(
            layer["group_count"], in_channels * kernel_size**2, -1
        )
        tensor = (conv_output.reshape(-1, *patches.shape[3:]).T + layer["bias"]).T.clip(
            0, 6
        )
    return tensor.mean(axis=(1, 2))


def test_pipeline_on_real_files_matches_float64_reference(spark, sample_dir, tmp_path):
    files = brute_force.image_files(sample_dir)
    write_tree(tmp_path, {file["path"]: file["content"] for file in files})
    layers = brute_force.read_rows(sample_dir, "network_layers")
    layers = [layer | {"weights": np.array(layer["weights"])} for layer in layers]
    sample = brute_force.sample(pictures.decode_images(spark, sample_dir).collect())
    valid_rows = [row for row in sample if row.pixels is not None]
    tensors = (
        networks.normalize(networks.resize(to_pixel_array(row), 224, 224))
        for row in valid_rows
    )
    features = np.array([forward_vectorized(tensor, layers) for tensor in tensors])
    assert features.shape[1] == 1280 and len(features) > 256

    locations = [str(tmp_path / name) for name in ("Test", "compacted", "scores")]
    network_path = get_table_location(sample_dir, "network_layers")
    for k in (128, 256):
        run_image_pca(
            spark, Settings(*locations, network_path, k=k, relative_to=str(tmp_path))
        )
        rows = sorted(scan_parquet(spark, locations[2]).collect())
        assert [row.path for row in rows] == [row.path for row in valid_rows] and len(
            rows[0]
        ) == 2 + k
        scale_factors, variances, axes = brute_force.pca(features, k)
        actual, expected = (
            np.array([row[2:] for row in rows]),
            features * scale_factors @ axes.T,
        )
        np.testing.assert_allclose(
            *np.linalg.norm([actual, expected], axis=2), rtol=0.02
        )
        np.testing.assert_allclose(
            actual.var(axis=0, ddof=1)[:5], variances[:5], rtol=0.03
        )
        actual_dist, expected_dist = (
            brute_force.pairwise_distances(scores, scores)
            for scores in (actual, expected)
        )
        assert np.abs(actual_dist - expected_dist).sum() <= 0.02 * expected_dist.sum()


def test_upload_classification_meets_nearest_centroid_baseline(spark, sample_dir):
    train_rows = brute_force.filter_valid_rows(
        pictures.embed_images(spark, sample_dir).collect()
    )
    labels = sorted({row.label for row in train_rows})
    groups = ([row for row in train_rows if row.label == label] for label in labels)
    centroids = np.array(
        [brute_force.to_matrix(group).mean(axis=0) for group in groups]
    )
    predictions_df = streams.stream_recognise_uploads(spark, sample_dir).filter(
        "is_valid"
    )
    contents_df = read_table(spark, sample_dir, "image_uploads").select(
        "upload_id", "content"
    )
    uploads_df = predictions_df.join(contents_df.distinct(), "upload_id")
    rows = embed_images(uploads_df, read_network(spark, sample_dir)).collect()
    nearest = brute_force.pairwise_distances(
        brute_force.to_matrix(rows), centroids
    ).argmin(axis=1)
    baseline_correct = sum(row.label == labels[i] for row, i in zip(rows, nearest))
    assert sum(row.label == row.predicted for row in rows) >= baseline_correct > 0


def test_supports_residual_connection_and_unflattened_output(spark, tmp_path):
    rng = np.random.default_rng(0)
    branch_weights = rng.normal(size=(3, 3))
    expansion_weights = rng.normal(size=(1280, 3))
    graph = onnx._encode_message(
        "Graph",
        node=[
            onnx._encode_node("Conv", ["images", "inner"], "mixed"),
            onnx._encode_node("Relu", ["mixed"], "branch"),
            onnx._encode_node("Add", ["images", "branch"], "joined"),
            onnx._encode_node("Conv", ["joined", "widening"], "wide", strides=[32, 32]),
            onnx._encode_node("GlobalAveragePool", ["wide"], "pooled"),
        ],
        name="residual",
        initializer=[
            onnx._encode_tensor("inner", [3, 3, 1, 1], branch_weights),
            onnx._encode_tensor("widening", [1280, 3, 1, 1], expansion_weights),
        ],
        input=onnx._encode_value_info("images", ["n", 3, 224, 224]),
        output=onnx._encode_value_info("pooled", ["n", 1280, 1, 1]),
    )
    opset = onnx._encode_message("OperatorSet", version=17)
    model_path = tmp_path / "network.onnx"
    model_path.write_bytes(
        onnx._encode_message("Model", ir_version=8, graph=graph, opset_import=opset)
    )

    rows = [(i, encode_bmp(make_random_image(i))) for i in range(3)]
    files_df = spark.createDataFrame(rows, "id int, content binary")
    for row in embed_images(
        files_df, load_network(spark, str(model_path)), partitions=1
    ).collect():
        tensor = networks.normalize(
            np.rint(networks.resize(make_random_image(row.id), 224, 224))
        )
        strided = tensor[:, ::32, ::32].reshape(3, -1)
        expected = expansion_weights @ (
            strided + (branch_weights @ strided).clip(0)
        ).mean(axis=1)
        assert row.features == pytest.approx(expected, abs=0.01)
