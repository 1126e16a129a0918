"""Column expressions for inspecting file paths and sizes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, octet_length, split, try_element_at

IMAGE_SUFFIX = ".jpg"
IMAGE_GLOB = f"*{IMAGE_SUFFIX}"

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def parent_folder(path_col: str = "path") -> Column:
    """Return the parent directory name without normalization, or null if there is none."""
    return try_element_at(split(path_col, "/"), lit(-2))


def is_hidden(path: Column) -> Column:
    """Check whether any path segment starts with ``.`` or ``_`` (markers, checksums, trash)."""
    return (
        path.startswith(".")
        | path.startswith("_")
        | path.contains("/.")
        | path.contains("/_")
    )


def name_matches(glob: str, path_col: str = "path") -> Column:
    """Match the file name against a glob. Supports ``*``, ``?``, ``[abc]`` and ``{a,b}``."""
    return col(path_col).rlike(f"(^|/){_glob_to_regex(glob)}\\z")


def has_image_name(path_col: str = "path") -> Column:
    """Check whether a directory scan would include the path: image suffix and not hidden."""
    return col(path_col).endswith(IMAGE_SUFFIX) & ~is_hidden(col(path_col))


def has_bytes(content_col: str = "content") -> Column:
    """Check whether the content is neither null nor empty."""
    return col(content_col).isNotNull() & (octet_length(content_col) > 0)


def _glob_to_regex(glob: str) -> str:
    parts = []
    for token in re.findall(r"\{[^}]*\}|\[[^\]]+\]|\\.|.", glob):
        if token in _WILDCARDS:
            parts.append(_WILDCARDS[token])
        elif token[0] == "{" and token[-1] == "}":
            parts.append(f"({'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})")
        elif token[0] == "[" and token[-1] == "]":
            parts.append(token.replace("[!", "[^/", 1))
        else:
            parts.append(re.escape(token[-1]))
    return "".join(parts)
