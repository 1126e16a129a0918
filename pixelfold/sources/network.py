"""Load and run the neural network that extracts feature vectors from images."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pixelfold.functions.pixels import IMAGENET_MEAN, IMAGENET_STD, INPUT_SIZE
from pixelfold.runtime import storage
from pixelfold.runtime.bounded import MAX_MODEL_BYTES, collect_bounded
from pixelfold.sources.onnx_graph import build_convolution_model
from pixelfold.sources.tables import SCHEMAS, read_table, scan_with_schema_check

log = logging.getLogger(__name__)

MAX_LAYERS = 1024

_CUDA = "CUDAExecutionProvider"
_CPU = "CPUExecutionProvider"

# Larger batches do not speed up CPU inference, and their activations can take gigabytes of memory.
_CPU_IMAGES_PER_CALL = 4

# Maps a float32 batch of shape (images, 3, height, width) to one feature vector per image.
# Implementations may set an ``images_per_call`` attribute if they do not benefit from full batches.
ForwardFn = Callable[[np.ndarray], np.ndarray]


@lru_cache(maxsize=1)
def onnx_forward(model: bytes) -> ForwardFn:
    """Create an ONNX Runtime forward function that uses the current task's cores and GPU, if any.

    Python workers are reused across tasks, so caching creates the session once per worker.
    """
    import onnxruntime

    task_context = TaskContext.get()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = task_context.cpus() if task_context else 1
    gpu = task_context.resources().get("gpu") if task_context else None
    providers = choose_providers(
        onnxruntime.get_available_providers(), gpu and gpu.addresses[0]
    )
    session = onnxruntime.InferenceSession(model, options, providers=providers)
    on_gpu = _CUDA in session.get_providers()
    if gpu and not on_gpu:
        log.warning(
            "This task has a GPU, but ONNX Runtime cannot use it and runs on the CPU"
        )
    model_input = session.get_inputs()[0]
    images_per_call = None if on_gpu else _CPU_IMAGES_PER_CALL
    # By default, exporters fix the batch dimension to that of their single-image example input.
    if model_input.shape[0] == 1:
        images_per_call = 1

    def forward(batch: np.ndarray) -> np.ndarray:
        chunk_size = images_per_call or len(batch)
        chunks = (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        )
        return np.concatenate(
            [session.run(None, {model_input.name: chunk})[0] for chunk in chunks]
        )

    forward.images_per_call = images_per_call
    return forward


def choose_providers(available: list[str], gpu_address: str | None) -> list:
    """Return the execution providers to use: CUDA if available, with CPU as the fallback."""
    if _CUDA not in available:
        return [_CPU]
    return [(_CUDA, {"device_id": int(gpu_address or 0)}), _CPU]


@dataclass(frozen=True)
class Network:
    """A serialized network and its input preprocessing parameters.

    Attributes:
        model: The serialized network, in ONNX format by default.
        loader: Builds a forward function from ``model`` on a worker, at most once per task. Pass a
            custom loader to use another framework.
        input_size: Height and width that images are resized to, ignoring aspect ratio.
        mean: Per-channel RGB mean of the training data, on a scale from 0 to 1.
        std: Per-channel standard deviation, on the same scale.
    """

    model: bytes = field(repr=False)
    loader: Callable[[bytes], ForwardFn] = onnx_forward
    input_size: tuple[int, int] = INPUT_SIZE
    mean: Sequence[float] = IMAGENET_MEAN
    std: Sequence[float] = IMAGENET_STD


def network_from_layers(layers_df: DataFrame) -> Network:
    """Build a network from a DataFrame with one convolution layer per row."""
    table = collect_bounded(layers_df, MAX_LAYERS)
    if table is None or table.num_rows == 0:
        raise ValueError(f"A network needs between 1 and {MAX_LAYERS} layers")
    return Network(build_convolution_model(table.sort_by("layer_no").to_pylist()))


def read_network(spark: SparkSession, data_dir: str) -> Network:
    """Build a network from the ``network_layers`` table in ``data_dir``."""
    return network_from_layers(read_table(spark, data_dir, "network_layers"))


def load_network(spark: SparkSession, location: str) -> Network:
    """Load a network from an ``.onnx`` file or a Parquet table of convolution layers."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"No network at {location}")
    if storage.get_size_bytes(spark, location) > MAX_MODEL_BYTES:
        raise ValueError(
            f"The network {location} is over the limit of {MAX_MODEL_BYTES} bytes"
        )
    if location.endswith(".onnx"):
        return Network(storage.read_bytes(spark, location))
    return network_from_layers(
        scan_with_schema_check(spark, location, SCHEMAS["network_layers"])
    )
