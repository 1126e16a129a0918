"""A small CNN with random weights and a naive double-precision reference for image embedding."""

from functools import cache

import numpy as np

from tests.support.pictures import decode_bmp

FEATURE_DIM = 24


def _make_layer(layer_no, shape, stride, padding, groups):
    rng = np.random.default_rng(layer_no)
    weights = rng.normal(0, 2 / np.sqrt(np.prod(shape[1:])), np.prod(shape))
    return {
        "layer_no": layer_no,
        "layer_name": f"layer {layer_no}",
        "stride": stride,
        "padding": padding,
        "group_count": groups,
        "shape": shape,
        "weights": weights.astype(np.float32).tolist(),
        "bias": rng.uniform(0, 1, shape[0]).astype(np.float32).tolist(),
    }


LAYERS = [
    _make_layer(0, [6, 3, 5, 5], stride=4, padding=2, groups=1),
    _make_layer(1, [6, 2, 3, 3], stride=2, padding=1, groups=3),
    _make_layer(2, [FEATURE_DIM, 6, 1, 1], stride=1, padding=0, groups=1),
]


@cache
def _resize_weights(source, target):
    scale = source / target
    weights = [
        [
            max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(1, scale))
            for j in range(source)
        ]
        for i in range(target)
    ]
    return np.array(weights) / np.sum(weights, axis=1, keepdims=True)


def resize(rgb, height, width):
    row_weights = _resize_weights(rgb.shape[0], height)
    col_weights = _resize_weights(rgb.shape[1], width)
    return np.stack(
        [row_weights @ rgb[:, :, channel] @ col_weights.T for channel in range(3)],
        axis=-1,
    )


def normalize(rgb):
    return ((rgb / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(
        2, 0, 1
    )


def forward(tensor, layers=LAYERS):
    for layer in layers:
        out_channels, group_in_channels, kernel_size, _ = layer["shape"]
        padding = layer["padding"]
        stride = layer["stride"]
        padded = np.pad(tensor, [(0, 0), (padding, padding), (padding, padding)])
        patches = np.lib.stride_tricks.sliding_window_view(
            padded, (kernel_size, kernel_size), axis=(1, 2)
        )
        feature_maps = []
        for out_channel, kernel in enumerate(
            np.reshape(layer["weights"], layer["shape"])
        ):
            group_start = (
                out_channel
                // (out_channels // layer["group_count"])
                * group_in_channels
            )
            group_patches = patches[
                group_start : group_start + group_in_channels, ::stride, ::stride
            ]
            feature_maps.append(
                layer["bias"][out_channel]
                + np.einsum("iyxab,iab->yx", group_patches, kernel)
            )
        tensor = np.clip(feature_maps, 0, 6)
    return tensor.mean(axis=(1, 2))


@cache
def embedded(content):
    """Return the embedding of a BMP image using ``LAYERS``, or None for any other content."""
    rgb = decode_bmp(content)
    return None if rgb is None else forward(normalize(np.rint(resize(rgb, 224, 224))))
