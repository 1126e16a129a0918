"""Serialize a table of convolution layers as an ONNX model for ONNX Runtime.

The few required protobuf messages are encoded directly to avoid a dependency on ``onnx``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

_IR_VERSION = 8
_OPSET = 13

# Field numbers and enum values of the public ONNX schema.
_FIELDS = {
    "Model": {"ir_version": 1, "graph": 7, "opset_import": 8},
    "OperatorSet": {"version": 2},
    "Graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "Node": {"input": 1, "output": 2, "op_type": 4, "attribute": 5},
    "Attribute": {"name": 1, "i": 3, "ints": 8, "type": 20},
    "Tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "ValueInfo": {"name": 1, "type": 2},
    "Type": {"tensor_type": 1},
    "TensorType": {"elem_type": 1, "shape": 2},
    "Shape": {"dim": 1},
    "Dimension": {"dim_value": 1, "dim_param": 2},
}
_FLOAT_TENSOR = 1
_INT_ATTRIBUTE = 2
_INTS_ATTRIBUTE = 7


def build_convolution_model(
    layers: Sequence[Mapping], batch_size: int | None = None
) -> bytes:
    """Build a model of convolutions with ReLU6 activations, followed by global average pooling.

    Image height and width are dynamic, as is the batch dimension unless ``batch_size`` is given.
    """
    initializers = [
        _encode_tensor("floor", [], [0.0]),
        _encode_tensor("ceiling", [], [6.0]),
    ]
    nodes = []
    layer_input = "images"
    for index, layer in enumerate(layers):
        weights, bias, conv_output, clip_output = (
            f"{prefix}{index}" for prefix in ("w", "b", "conv", "clip")
        )
        initializers.append(_encode_tensor(weights, layer["shape"], layer["weights"]))
        initializers.append(_encode_tensor(bias, layer["shape"][:1], layer["bias"]))
        conv_attrs = {
            "strides": [layer["stride"]] * 2,
            "pads": [layer["padding"]] * 4,
            "group": layer["group_count"],
        }
        nodes.append(
            _encode_node(
                "Conv", [layer_input, weights, bias], conv_output, **conv_attrs
            )
        )
        nodes.append(
            _encode_node("Clip", [conv_output, "floor", "ceiling"], clip_output)
        )
        layer_input = clip_output
    nodes.append(_encode_node("GlobalAveragePool", [layer_input], "pooled"))
    nodes.append(_encode_node("Flatten", ["pooled"], "features"))
    batch_dim = batch_size or "batch"
    graph = _encode_message(
        "Graph",
        node=nodes,
        name="convolutions",
        initializer=initializers,
        input=_encode_value_info("images", [batch_dim, 3, "height", "width"]),
        output=_encode_value_info("features", [batch_dim, layers[-1]["shape"][0]]),
    )
    opset = _encode_message("OperatorSet", version=_OPSET)
    return _encode_message(
        "Model", ir_version=_IR_VERSION, graph=graph, opset_import=opset
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attrs: int | list[int]
) -> bytes:
    encoded_attrs = [_encode_attribute(name, value) for name, value in attrs.items()]
    return _encode_message(
        "Node", input=inputs, output=output, op_type=op_type, attribute=encoded_attrs
    )


def _encode_attribute(name: str, value: int | list[int]) -> bytes:
    if isinstance(value, list):
        return _encode_message("Attribute", name=name, ints=value, type=_INTS_ATTRIBUTE)
    return _encode_message("Attribute", name=name, i=value, type=_INT_ATTRIBUTE)


def _encode_tensor(name: str, shape: list[int], values: Sequence[float]) -> bytes:
    data = np.asarray(values, "<f4").reshape(shape).tobytes()
    return _encode_message(
        "Tensor", dims=shape, data_type=_FLOAT_TENSOR, name=name, raw_data=data
    )


def _encode_value_info(name: str, dims: Sequence[int | str]) -> bytes:
    """Encode a float tensor's ValueInfo. Strings in ``dims`` denote dynamic dimensions."""
    shape = _encode_message("Shape", dim=[_encode_dimension(dim) for dim in dims])
    tensor_type = _encode_message("TensorType", elem_type=_FLOAT_TENSOR, shape=shape)
    return _encode_message(
        "ValueInfo", name=name, type=_encode_message("Type", tensor_type=tensor_type)
    )


def _encode_dimension(dim: int | str) -> bytes:
    if isinstance(dim, str):
        return _encode_message("Dimension", dim_param=dim)
    return _encode_message("Dimension", dim_value=dim)


def _encode_message(message_type: str, **fields: int | str | bytes | list) -> bytes:
    """Serialize a protobuf message. Pass repeated fields as lists and nested messages as bytes."""
    parts = []
    for name, values in fields.items():
        field_number = _FIELDS[message_type][name]
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [_encode_varint(field_number << 3), _encode_varint(value)]
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += [
                    _encode_varint(field_number << 3 | 2),
                    _encode_varint(len(payload)),
                    payload,
                ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    encoded.append(value)
    return bytes(encoded)
