"""Run neural network batch inference on DataFrames of images."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pixelfold.functions import pixels
from pixelfold.operators.images import decode_images
from pixelfold.operators.sampling import rebalance
from pixelfold.runtime.bounded import broadcast_model
from pixelfold.runtime.jvm import is_plain_scan
from pixelfold.runtime.partitioning import count_full_splits
from pixelfold.runtime.session import limit_arrow_batch_size, task_slots
from pixelfold.runtime.shipping import ship_package
from pixelfold.sources.network import ForwardFn, Network

log = logging.getLogger(__name__)

BATCH_SIZE = 128

# The minimum amortizes the cost of loading the network. The maximum bounds the work lost when a
# task fails, and the size of a cached block of features.
MIN_IMAGES_PER_TASK = 16
MAX_IMAGES_PER_TASK = 16384

# With this many input splits per task slot, the load is balanced enough to skip the shuffle.
_EVEN_SPLITS_PER_SLOT = 4


def batch_infer(
    images: DataFrame,
    network: Network,
    batch_size: int = BATCH_SIZE,
    resize: bool = False,
    column: str = "image",
) -> DataFrame:
    """Replace RGB images with a ``features`` column containing the network's output.

    Images are resized to the network's input size only if ``resize`` is set. Normalization and
    inference run in one UDF, ``batch_size`` images at a time, to avoid transferring tensors between
    Python and the JVM. Null images produce null features and a warning; model errors fail the job.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    ship_package(images.sparkSession)
    limit_arrow_batch_size(images.sparkSession)
    weights_bc = broadcast_model(images.sparkSession, network.model, len(network.model))
    network_config = replace(network, model=b"")

    @arrow_udf("array<float>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = _BatchPredictor(
            replace(network_config, model=weights_bc.value), batch_size
        )
        skipped_count = 0
        for features in (
            predictor.score_resized(batches) if resize else predictor.score(batches)
        ):
            skipped_count += features.null_count
            yield features
        if skipped_count:
            log.warning("%d invalid images were left without features", skipped_count)

    # Mark the UDF nondeterministic so a downstream filter on features does not run inference twice.
    return images.withColumn("features", infer.asNondeterministic()(column)).drop(
        column
    )


def embed_images(
    images: DataFrame,
    network: Network,
    batch_size: int = BATCH_SIZE,
    partitions: int | None = None,
    explain: bool = False,
) -> DataFrame:
    """Replace encoded ``content`` with ``features``, which is null for a corrupt file.

    Images are repartitioned evenly before decoding, while they are still compressed. A plain file
    scan of a large table skips this shuffle, since its splits are equally sized regardless of
    label skew; passing ``partitions`` forces the shuffle. ``explain`` adds a ``reason`` column
    with the decode error for each corrupt file.
    """
    min_splits = _EVEN_SPLITS_PER_SLOT * task_slots(images.sparkSession)
    is_balanced = is_plain_scan(images) and count_full_splits(images) >= min_splits
    if partitions is not None or not is_balanced:
        images = rebalance(images, partitions)
    return embed_without_repartition(images, network, batch_size, explain)


def embed_without_repartition(
    images: DataFrame,
    network: Network,
    batch_size: int = BATCH_SIZE,
    explain: bool = False,
) -> DataFrame:
    """Like :func:`embed_images`, for input whose partitions are already balanced."""
    return batch_infer(
        decode_images(images, explain=explain), network, batch_size, resize=True
    )


def choose_inference_partitions(spark: SparkSession, image_count: int) -> int:
    """Choose a partition count for ``image_count`` images, balanced across task slots."""
    slots = task_slots(spark)
    tasks_per_slot = math.ceil(image_count / (slots * MAX_IMAGES_PER_TASK))
    return max(1, min(slots * tasks_per_slot, image_count // MIN_IMAGES_PER_TASK))


class _BatchPredictor:
    """Converts one task's image batches to feature arrays, preserving row count and order."""

    def __init__(self, network: Network, batch_size: int) -> None:
        self.network = network
        self.batch_size = batch_size

    def score(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Run inference on images at their original size, batching them by shape."""
        for images in pixels.unpack_images(batches, self.batch_size):
            indices_by_shape = defaultdict(list)
            for index, planes in enumerate(images):
                if planes is not None:
                    indices_by_shape[planes.shape].append(index)
            features = {}
            for shape, indices in indices_by_shape.items():
                tensors = np.empty((len(indices), *shape), np.float32)
                for index, tensor in zip(indices, tensors):
                    self._fill(tensor, images[index])
                features |= self._features_by_row(indices, tensors)
            yield _build_feature_array(features, len(images))

    def score_resized(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Run inference on images resized to the network's input size.

        An Arrow batch may contain just one large image. Each image is resized as it is read, so the
        network gets full batches without the task buffering a whole batch of full-size images.
        """
        images = chain.from_iterable(pixels.unpack_images(batches, self.batch_size))
        while True:
            row_count, indices, features = 0, [], {}
            for planes in islice(images, self.batch_size):
                if planes is not None:
                    self._fill(self._tensors[len(indices)], planes)
                    indices.append(row_count)
                    if len(indices) == len(self._tensors):
                        features |= self._features_by_row(indices, self._tensors)
                        indices = []
                row_count += 1
            if row_count == 0:
                return
            if indices:
                features |= self._features_by_row(
                    indices, self._tensors[: len(indices)]
                )
            yield _build_feature_array(features, row_count)

    @cached_property
    def _tensors(self) -> np.ndarray:
        """Reusable input buffer for the resized images of one forward pass."""
        max_images = getattr(self._forward, "images_per_call", None) or self.batch_size
        return np.empty(
            (min(max_images, self.batch_size), 3, *self.network.input_size), np.float32
        )

    @cached_property
    def _forward(self) -> ForwardFn:
        return self.network.loader(self.network.model)

    def _fill(self, tensor: np.ndarray, planes: np.ndarray) -> None:
        pixels.resize(planes, tensor.shape[1:], out=tensor)
        pixels.normalize(tensor, self.network.mean, self.network.std)

    def _features_by_row(
        self, indices: list[int], tensors: np.ndarray
    ) -> dict[int, np.ndarray]:
        outputs = np.array(self._forward(tensors), np.float32)
        return {
            index: output.ravel()
            for index, output in zip(indices, outputs, strict=True)
        }


def _build_feature_array(features: dict[int, np.ndarray], row_count: int) -> pa.Array:
    return pa.array(
        [features.get(index) for index in range(row_count)], pa.list_(pa.float32())
    )
