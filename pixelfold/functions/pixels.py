"""Per-image pixel operations, shared by the image and inference operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Interleaved RGB bytes in row-major order, starting from the top row.
RGB_IMAGE_TYPE = "struct<height:int,width:int,pixels:binary>"

# Input size (height, width) and RGB channel statistics of networks trained on ImageNet.
INPUT_SIZE = (224, 224)
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)

_BAND_PIXELS = 56
_ARROW_IMAGE = pa.struct(
    [("height", pa.int32()), ("width", pa.int32()), ("pixels", pa.binary())]
)


def unpack_images(
    batches: Iterable[pa.Array], chunk_size: int
) -> Iterator[list[np.ndarray | None]]:
    """Yield an image column as lists of up to ``chunk_size`` (3, height, width) arrays.

    Arrow batches are sized by their input, but an image can grow 1000x when converted to a
    tensor, so the chunk size is what bounds a task's memory usage.
    """
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield [
                _to_channels_first(image)
                for image in batch.slice(start, chunk_size).to_pylist()
            ]


def pack_images(images: Iterable[np.ndarray | None]) -> pa.Array:
    """Build an image column from (3, height, width) arrays of integer-valued pixels."""
    records = [
        (
            None
            if image is None
            else (*image.shape[1:], np.stack(image.astype(np.uint8), axis=-1).tobytes())
        )
        for image in images
    ]
    return pa.array(records, _ARROW_IMAGE)


def resize(
    image: np.ndarray, size: tuple[int, int], out: np.ndarray | None = None
) -> np.ndarray:
    """Resize an image to ``size`` with an antialiased bilinear filter, returning rounded floats."""
    _, height, width = image.shape
    if out is None:
        out = np.empty((3, *size), np.float32)
    if (height, width) == size:
        out[:] = image
        return out
    pixels = image.astype(np.float32, order="C").reshape(3 * height, width)
    resized_rows = np.empty((3 * height, size[1]), np.float32)
    for target_slice, source_slice, weights in _filter_bands(width, size[1]):
        np.matmul(pixels[:, source_slice], weights.T, out=resized_rows[:, target_slice])
    resized_rows = resized_rows.reshape(3, height, size[1])
    for target_slice, source_slice, weights in _filter_bands(height, size[0]):
        np.matmul(weights, resized_rows[:, source_slice], out=out[:, target_slice])
    return np.rint(out, out=out)


def normalize(
    image: np.ndarray, mean: Sequence[float], std: Sequence[float]
) -> np.ndarray:
    """Normalize each channel of a float image in place as ``(v / 255 - mean) / std``."""
    for channel, plane in enumerate(image):
        plane -= 255 * mean[channel]
        plane *= 1 / (255 * std[channel])
    return image


def _to_channels_first(image: dict | None) -> np.ndarray | None:
    if image is None:
        return None
    pixels = np.frombuffer(image["pixels"], np.uint8)
    return pixels.reshape(image["height"], image["width"], 3).transpose(2, 0, 1)


@lru_cache(maxsize=64)
def _filter_bands(source: int, target: int) -> list[tuple[slice, slice, np.ndarray]]:
    """Compute triangle filter weights, widening the kernel when downsampling to avoid aliasing.

    The weight matrix is zero away from its diagonal, so it is split into bands of target pixels,
    each restricted to the source pixels with nonzero weights.
    """
    scale = source / target
    offsets = (np.arange(source) + 0.5) - (np.arange(target)[:, None] + 0.5) * scale
    weights = np.maximum(0.0, 1 - np.abs(offsets) / max(1.0, scale))
    weights /= weights.sum(axis=1, keepdims=True)
    bands = []
    for start in range(0, target, _BAND_PIXELS):
        target_slice = slice(start, start + _BAND_PIXELS)
        nonzero_indices = np.flatnonzero(weights[target_slice].any(axis=0))
        source_slice = slice(nonzero_indices[0], nonzero_indices[-1] + 1)
        bands.append(
            (
                target_slice,
                source_slice,
                weights[target_slice, source_slice].astype(np.float32),
            )
        )
    return bands
