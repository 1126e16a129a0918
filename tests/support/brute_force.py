"""Brute-force reference implementations that operate on whole tables in memory."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from pixelfold.sources.tables import get_table_location


def read_rows(data_dir, table_name):
    """Read a table as a list of dicts, sorted by its first column."""
    table = pq.read_table(get_table_location(data_dir, table_name))
    return table.sort_by(table.column_names[0]).to_pylist()


def get_parent_folder(path):
    return path.split("/")[-2] if "/" in path else None


def is_image(row):
    is_hidden = any(
        segment.startswith((".", "_")) for segment in row["path"].split("/")
    )
    return row["path"].endswith(".jpg") and not is_hidden and bool(row["content"])


def image_files(data_dir):
    rows = filter(is_image, read_rows(data_dir, "image_files"))
    return [row | {"label": get_parent_folder(row["path"])} for row in rows]


def replay_upload_events(data_dir):
    """Replay the file listing and upload events in time order and return image content by path."""
    listed_files = read_rows(data_dir, "image_files")
    events = [
        file | {"event_time": file["modification_time"], "kind": "put"}
        for file in listed_files
    ]
    events += read_rows(data_dir, "image_uploads")
    latest_by_path = {
        event["path"]: event for event in sorted(events, key=lambda e: e["event_time"])
    }
    return {
        e["path"]: e["content"]
        for e in latest_by_path.values()
        if e["kind"] == "put" and is_image(e)
    }


def sample(rows, per_label=45):
    by_label = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["path"]):
        by_label[row["label"]].append(row)
    sampled_rows = [row for group in by_label.values() for row in group[:per_label]]
    return sorted(sampled_rows, key=lambda row: row["path"])


def is_finite(vector, dim):
    return len(vector or []) == dim and np.isfinite(np.array(vector, float)).all()


def filter_valid_rows(rows):
    return [row for row in rows if is_finite(row["features"], 1280)]


def read_points(data_dir):
    """Read the ``image_scores`` rows with finite PCA scores, adding the scores as ``vector``."""
    rows = read_rows(data_dir, "image_scores")
    rows = [row | {"vector": [row[f"pca_{i}"] for i in range(128)]} for row in rows]
    return [row for row in rows if is_finite(row["vector"], 128)]


def to_matrix(rows, column="features"):
    return np.array([row[column] for row in rows], dtype=float)


def pca(vectors, k=128):
    """Compute PCA by SVD and return scale factors, all variances and the leading components."""
    has_variance = np.ptp(vectors, axis=0) > 0
    scale_factors = np.where(
        has_variance, 1 / np.where(has_variance, vectors.std(axis=0, ddof=1), 1), 0
    )
    _, singular_values, components = np.linalg.svd(
        (vectors - vectors.mean(axis=0)) * scale_factors, False
    )
    components = components[: min(k, len(vectors) - 1)]
    signs = [np.sign(component[np.abs(component).argmax()]) for component in components]
    return (
        scale_factors,
        singular_values**2 / (len(vectors) - 1),
        components * np.array(signs)[:, None],
    )


def pairwise_distances(left, right):
    return np.array([np.linalg.norm(right - vector, axis=1) for vector in left])


def iter_rasters(data_dir):
    """Yield each raster row with its RGB pixel array, or with None if the raster is invalid."""
    for row in read_rows(data_dir, "image_rasters"):
        height, width, channels, pixel_bytes = (
            row["image"] or dict.fromkeys(range(4))
        ).values()
        has_valid_fields = (
            pixel_bytes and height and width and height > 0 and channels in (1, 3, 4)
        )
        if has_valid_fields and len(pixel_bytes) == height * width * channels:
            pixels = np.frombuffer(pixel_bytes, np.uint8).reshape(
                height, width, channels
            )
            yield row, (
                pixels.repeat(3, axis=2) if channels == 1 else pixels[:, :, 2::-1]
            )
        else:
            yield row, None
