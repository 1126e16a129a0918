"""Tests for batch inference on images."""

import os

import numpy as np
import pytest
from pyspark.errors import PythonException

from pixelfold.functions.pixels import pack_images
from pixelfold.operators.features import drop_invalid
from pixelfold.operators.inference import (
    MAX_IMAGES_PER_TASK,
    MIN_IMAGES_PER_TASK,
    _BatchPredictor,
    batch_infer,
    embed_images,
    choose_inference_partitions,
)
from pixelfold.operators.sampling import stratified_sample
from pixelfold.queries import pictures
from pixelfold.runtime.session import task_slots
from pixelfold.sources.network import (
    Network,
    choose_providers,
    load_network,
    network_from_layers,
)
from pixelfold.sources.onnx_graph import build_convolution_model
from pixelfold.sources.tables import read_table, get_table_location
from tests.support import brute_force, networks
from tests.support.compare import assert_rows_equal, physical_plan
from tests.support.memory import measure_peak_memory
from tests.support.pictures import make_images_df, make_random_image


def features_of(rgb, layers=networks.LAYERS):
    return (
        None
        if rgb is None
        else networks.forward(networks.normalize(rgb), layers).tolist()
    )


@pytest.mark.parametrize("batch_size", [1, 3, 128])
def test_features_align_with_input_rows(spark, network, batch_size):
    mixed_sizes = [make_random_image(i, 6 + i % 2, 9) for i in range(8)]
    images = [
        None,
        *mixed_sizes[:2],
        None,
        None,
        None,
        mixed_sizes[2],
        None,
        *mixed_sizes[3:],
        None,
    ]
    scored_df = batch_infer(
        make_images_df(spark, images).coalesce(1), network, batch_size
    )
    assert_rows_equal(
        scored_df, list(enumerate(map(features_of, images))), tolerance=1e-5
    )


def test_network_with_fixed_batch_size_of_one_scores_full_batches(spark):
    network = Network(build_convolution_model(networks.LAYERS, batch_size=1))
    images = [make_random_image(i) for i in range(5)]
    scored_df = batch_infer(make_images_df(spark, images).coalesce(1), network)
    assert_rows_equal(
        scored_df, list(enumerate(map(features_of, images))), tolerance=1e-5
    )


def test_batches_never_exceed_batch_size(spark):
    stub_network = Network(
        b"", lambda _: lambda batch: np.full((len(batch), 1), len(batch))
    )
    images_df = make_images_df(
        spark, [make_random_image(i) for i in range(10)]
    ).coalesce(1)
    sizes = [
        row.features[0]
        for row in batch_infer(images_df, stub_network, batch_size=4).collect()
    ]
    assert sizes == [4] * 8 + [2] * 2


def test_resized_batches_span_arrow_batches(spark, at_scale):
    def describe_batch(batch):
        return [[len(batch), *tensor.shape, tensor.mean()] for tensor in batch]

    network = Network(
        b"",
        lambda _: describe_batch,
        input_size=(4, 6),
        mean=[0] * 3,
        std=[1 / 255] * 3,
    )
    images = [
        None if i % 10 == 0 else np.full((1 + i % 9, 5, 3), i, np.uint8)
        for i in range(130)
    ]
    scored_df = batch_infer(
        make_images_df(spark, images).coalesce(1), network, 100, resize=True
    )
    expected = [
        (i, None if image is None else [90 if i < 100 else 27, 3, 4, 6, float(i)])
        for i, image in enumerate(images)
    ]
    assert_rows_equal(scored_df, expected, tolerance=1e-6)


def test_cpu_inference_buffers_resized_images_for_one_call_only(network):
    images = [None if i % 7 == 0 else make_random_image(i % 5) for i in range(150)]
    column = pack_images(
        None if rgb is None else rgb.transpose(2, 0, 1) for rgb in images
    )

    def score(batch_size):
        return list(_BatchPredictor(network, batch_size).score_resized([column]))

    unbatched = [batch[0].as_py() for batch in score(1)]
    batches, peak_bytes = measure_peak_memory(lambda: score(128))
    assert [len(batch) for batch in batches] == [128, 22] and peak_bytes < 8 << 20
    actual = [vector for batch in batches for vector in batch.to_pylist()]
    assert actual == [
        vector and pytest.approx(vector, abs=1e-6) for vector in unbatched
    ]


def test_inference_limits_arrow_batch_bytes(spark, network):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    batch_infer(make_images_df(spark, [make_random_image(0)]), network)
    assert int(spark.conf.get(conf_key).removesuffix("b")) < 8 << 20


def test_large_table_is_embedded_without_shuffle(spark, network, odd_dir, at_scale):
    images_df = read_table(spark, odd_dir, "packed_images")
    assert "Exchange" not in physical_plan(embed_images(images_df, network))
    assert "RoundRobinPartitioning(5)" in physical_plan(
        embed_images(images_df, network, partitions=5)
    )


def test_sample_of_large_table_is_repartitioned(spark, network, odd_dir, at_scale):
    sample_df = stratified_sample(read_table(spark, odd_dir, "packed_images"))
    assert "RoundRobinPartitioning" in physical_plan(embed_images(sample_df, network))


def test_partition_count_scales_with_image_count(spark):
    slots = task_slots(spark)
    counts = [0, MIN_IMAGES_PER_TASK, 100 * slots, MAX_IMAGES_PER_TASK * slots + 1]
    assert [choose_inference_partitions(spark, count) for count in counts] == [
        1,
        1,
        slots,
        2 * slots,
    ]


def test_network_is_not_loaded_when_all_images_are_invalid(spark):
    scored_df = batch_infer(make_images_df(spark, [None] * 3), Network(b"not a model"))
    assert [row.features for row in scored_df.collect()] == [None] * 3


def test_invalid_model_fails_job(spark):
    with pytest.raises(PythonException):
        batch_infer(
            make_images_df(spark, [make_random_image(0)]), Network(b"not a model")
        ).collect()


def test_filtering_on_features_does_not_repeat_inference(spark, network, odd_dir):
    features_df = embed_images(read_table(spark, odd_dir, "packed_images"), network)
    plan = physical_plan(drop_invalid(features_df))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("pixelfold_decode") < plan.index("RoundRobinPartitioning")


def test_file_embeddings_match_reference(spark, odd_dir):
    expected = []
    for file in brute_force.image_files(odd_dir):
        vector = networks.embedded(file["content"])
        vector_and_norm = (
            (None, None)
            if vector is None
            else (vector.tolist(), np.linalg.norm(vector))
        )
        expected.append((file["path"], file["label"], *vector_and_norm))
    assert_rows_equal(pictures.embed_images(spark, odd_dir), expected, tolerance=1e-3)


def test_full_size_network_matches_reference_on_rasters(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    layers = brute_force.read_rows(data_dir, "network_layers")
    rasters = brute_force.iter_rasters(data_dir)
    expected = [(row["path"], features_of(rgb, layers)) for row, rgb in rasters]
    scored_df = pictures.batch_infer(spark, data_dir).select("path", "features")
    assert_rows_equal(scored_df, expected, tolerance=1e-5)


def test_network_loads_from_layers_table_or_onnx_file(
    spark, network, odd_dir, tmp_path
):
    (tmp_path / "network.onnx").write_bytes(network.model)
    assert load_network(spark, str(tmp_path / "network.onnx")) == network
    assert load_network(spark, get_table_location(odd_dir, "network_layers")) == network


def test_empty_layers_table_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="layers"):
        network_from_layers(read_table(spark, odd_dir, "network_layers").limit(0))


def test_prefers_task_gpu_when_cuda_provider_is_available():
    cuda = "CUDAExecutionProvider"
    cpu = "CPUExecutionProvider"
    assert choose_providers([cuda, cpu], "2") == [(cuda, {"device_id": 2}), cpu]
    assert choose_providers([cuda, cpu], None) == [(cuda, {"device_id": 0}), cpu]
    assert choose_providers([cpu], "2") == [cpu]
