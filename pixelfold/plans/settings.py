"""Configuration for the image PCA pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from typing import Any

from pixelfold.operators.inference import BATCH_SIZE
from pixelfold.operators.pca import DEFAULT_NUM_COMPONENTS, FIT_METHODS
from pixelfold.operators.sampling import DEFAULT_PER_LABEL
from pixelfold.sources.tree import IMAGE_GLOB

_INTEGER_SETTINGS = ("per_label", "k", "batch_size", "partitions")
_BOOLEAN_STRINGS = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}


def _setting_field(description: str, default: Any = MISSING) -> Any:
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class Settings:
    """Inputs, outputs and parameters for one run. Locations are URIs on any Hadoop file system."""

    source: str = _setting_field("root of the folder tree of images")
    compacted: str = _setting_field(
        "the compacted copy, built by the first run and reused afterwards"
    )
    output: str = _setting_field("the table of scores, replaced by every run")
    network: str = _setting_field(
        "an .onnx file, or a Parquet table of convolution layers"
    )
    per_label: int = _setting_field("images to keep of each label", DEFAULT_PER_LABEL)
    k: int = _setting_field(
        "components to keep, if the data supports as many", DEFAULT_NUM_COMPONENTS
    )
    target_files: str | int | None = _setting_field(
        "most data files of the output, or 'auto'", None
    )
    batch_size: int = _setting_field(
        "images that the network scores at a time", BATCH_SIZE
    )
    partitions: int | None = _setting_field(
        "tasks for inference; fitted to the sample if unset", None
    )
    glob: str = _setting_field("pattern for the names of image files", IMAGE_GLOB)
    relative_to: str | None = _setting_field(
        "store paths relative to this folder, not as URIs", None
    )
    inventory: str | None = _setting_field(
        "a table of the files' paths to use for the listing", None
    )
    refresh: bool = _setting_field(
        "whether to rebuild the compacted copy even if committed", False
    )
    model: str | None = _setting_field(
        "where to save the fitted scaler and components", None
    )
    quarantine: str | None = _setting_field(
        "where to list the skipped images with the reasons", None
    )
    method: str = _setting_field(
        "how to fit: 'exact', or 'randomized' for very wide features", "exact"
    )
    features: str | None = _setting_field(
        "a new feature table to start with the sample's vectors", None
    )

    def __post_init__(self) -> None:
        if self.method not in FIT_METHODS:
            raise ValueError(
                f"The setting method must be one of {', '.join(FIT_METHODS)}"
            )
        for name in ("per_label", "batch_size", "partitions"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"The setting {name} must be at least 1, not {value}")

    @classmethod
    def from_text(cls, raw_settings: Mapping[str, str | None]) -> Settings:
        """Parse settings from command-line or scheduler strings, treating blanks as unset."""
        provided = {
            name: text for name, text in raw_settings.items() if text and text.strip()
        }
        if unknown := raw_settings.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown))}")
        required = {
            setting.name for setting in fields(cls) if setting.default is MISSING
        }
        if missing := required - provided.keys():
            raise ValueError(f"Missing settings: {', '.join(sorted(missing))}")
        return cls(
            **{name: _parse_setting(name, text) for name, text in provided.items()}
        )


def _parse_setting(name: str, text: str) -> str | int | bool:
    if name == "refresh":
        if text.strip().lower() not in _BOOLEAN_STRINGS:
            raise ValueError(f"The setting {name} must be true or false, not {text!r}")
        return _BOOLEAN_STRINGS[text.strip().lower()]
    try:
        return int(text) if name in _INTEGER_SETTINGS else text
    except ValueError:
        raise ValueError(
            f"The setting {name} must be an integer, not {text!r}"
        ) from None
