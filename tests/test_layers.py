"""Check that no package imports from higher layers, so each can be understood without them."""

import re
from pathlib import Path

import pytest

import pixelfold

LAYERS = "runtime functions sources operators analysis plans streaming queries".split()


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    allowed = set(LAYERS[: LAYERS.index(layer) + 1])
    for module in Path(pixelfold.__file__).with_name(layer).glob("*.py"):
        imported = re.findall(
            r"^(?:from|import) pixelfold\.(\w+)", module.read_text(), re.M
        )
        assert set(imported) <= allowed, module
