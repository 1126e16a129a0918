"""Small synthetic versions of every input table, covering edge cases and malformed rows."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.networks import LAYERS
from tests.support.pictures import NOT_AN_IMAGE, encode_bmp, make_random_image

NAN, INF = float("nan"), float("inf")

# Distinct labels that differ by case, trailing space, escaping or Unicode normalization form.
# The last two sort in opposite orders by code point and by UTF-16 code unit.
LABELS = [
    "fig",
    "Fig",
    "fig ",
    "a%20b",
    "a b+[c=1]",
    "pêche",
    "pêche",
    "Ｚ",
    "\U0001f350",
]

START = datetime(2025, 3, 1, 22, tzinfo=UTC)
TIMESTAMP = pa.timestamp("us", "UTC")


def at(hours):
    return START + timedelta(hours=hours)


def label_of(number):
    """Assign a third of all rows to one hot key and the rest round-robin across ``LABELS``."""
    return "hot" if number % 3 == 0 else LABELS[number // 3 % len(LABELS)]


def make_image_content(number):
    """Return a valid BMP for most inputs, and a truncated BMP or non-image bytes for a few."""
    valid_bmp = encode_bmp(make_random_image(number, 4 + number % 3, 5))
    return {7: NOT_AN_IMAGE, 15: valid_bmp[:-9]}.get(number % 23, valid_bmp)


def image_files():
    files = {f"Test/{label_of(i)}/{i}.jpg": make_image_content(i) for i in range(150)}
    for name in (
        "A.JPG",
        "b.jpeg",
        "c.jpg.bak",
        "_d.jpg",
        ".e.jpg",
        "_f=1.jpg",
        "again/g.jpg",
    ):
        files[f"Test/fig/{name}"] = make_image_content(1)
    for name in ("loose.jpg", "_trash/h.jpg", ".thumbs/fig/i.jpg", "notes/j.txt"):
        files[f"Test/{name}"] = make_image_content(2)
    files["Test/fig/empty.jpg"] = b""
    return pa.table(
        {
            "path": list(files),
            "modification_time": pa.array([at(0)] * len(files), TIMESTAMP),
            "length": [len(content) for content in files.values()],
            "content": list(files.values()),
        }
    )


def image_inventory():
    """Build a stale inventory: a deleted folder first, wrong or null lengths, and duplicates."""
    paths = image_files()["path"].to_pylist()
    paths = (
        [f"Test/(gone)/{i}.jpg" for i in range(1200)]
        + paths
        + paths[::9]
        + ["Test/hot/x.jpg"]
    )
    lengths = [(None, 0, 7)[i % 3] for i in range(len(paths))]
    timestamps = pa.array([at(-50)] * len(paths), TIMESTAMP)
    return pa.table({"path": paths, "length": lengths, "modification_time": timestamps})


def packed_images():
    rows = [
        (f"Archive/{label_of(i)}/{i}.jpg", label_of(i), make_image_content(i))
        for i in range(150)
    ]
    rows += [rows[99]] * 60 + [rows[7]] * 2
    rows += [
        ("bare.png", None, make_image_content(3)),
        ("none.jpg", None, None),
        ("0.jpg", "pair", b""),
    ]
    rows += [("1.jpg", "pair", None)]
    return pa.table(dict(zip(("path", "label", "content"), zip(*rows))))


def image_uploads():
    events = [
        ("Test/new/1.jpg", "put", 1, make_image_content(200)),
        ("Test/fig/1.jpg", "put", 3, make_image_content(201)),
        ("Test/fig/2.jpg", "put", 3, make_image_content(2)),
        ("Test/Fig/4.jpg", "put", -1, make_image_content(202)),
        ("Test/fig /7.jpg", "put", 0, make_image_content(203)),
        ("Test/a%20b/10.jpg", "delete", 5, None),
        ("Test/a%20b/10.jpg", "put", 4, make_image_content(204)),
        ("Test/a%20b/11.jpg", "delete", 4, None),
        ("Test/a%20b/11.jpg", "put", 4, make_image_content(205)),
        ("Test/hot/99.jpg", "put", 2, b""),
        ("Test/hot/96.jpg", "put", 2, None),
        ("Test/fig/empty.jpg", "put", -2, make_image_content(206)),
        ("Test/new/unknown.jpg", "delete", 1, None),
        ("Test/new/_hidden.jpg", "put", 1, make_image_content(207)),
        ("Test/new/broken.jpg", "put", 30, NOT_AN_IMAGE),
        ("bare.jpg", "put", 1, make_image_content(208)),
        ("Test/hot/3.jpg", "delete", -1, None),
    ]
    events += [
        ("Test/new/busy.jpg", "put", i % 5, make_image_content(210 + i))
        for i in range(12)
    ]
    rows = [(10 * i, *event) for i, event in enumerate(events)]
    rows += rows[:3] + rows[-2:]
    upload_id, path, kind, hours, content = zip(*rows)
    return pa.table(
        {
            "upload_id": upload_id,
            "path": path,
            "kind": kind,
            "event_time": pa.array(map(at, hours), TIMESTAMP),
            "received_time": pa.array([at(900 - hour) for hour in hours], TIMESTAMP),
            "content": content,
        }
    )


def image_rasters():
    shapes = [(16, 16, 3), (1, 1, 1), (3, 40, 4), (230, 9, 3), (16, 16, 1)]
    images = [
        (*shape, make_random_image(i, *shape).tobytes())
        for i, shape in enumerate(shapes)
    ]
    images += [
        None,
        (-1, -1, -1, b""),
        (2, 2, 3, None),
        (2, 2, 3, bytes(11)),
        (2, 2, 2, bytes(8)),
    ]
    images += [(None, 2, 1, bytes(4)), (-2, -2, 1, bytes(4)), (65536, 65536, 1, b"")]
    shape_fields = [(name, pa.int32()) for name in ("height", "width", "channels")]
    return pa.table(
        {
            "path": [f"Studio/{i}.jpg" for i in range(len(images))],
            "label": [None, *map(label_of, range(1, len(images)))],
            "image": pa.array(
                images, pa.struct([*shape_fields, ("pixels", pa.binary())])
            ),
        }
    )


def _make_labelled_clusters(num_rows, dim, spread):
    """Generate paths, labels and vectors clustered around one centroid per label."""
    rng = np.random.default_rng(dim)
    centroids = {label: rng.normal(0, spread, dim) for label in ["hot", *LABELS]}
    labels = [label_of(i) for i in range(num_rows)]
    vectors = np.array([centroids[label] + rng.normal(0, 1, dim) for label in labels])
    labels[5], labels[8], labels[16] = None, None, "only held out"
    paths = [
        f"Field/{'Training' if i % 4 else 'Test'}/{i}.jpg" for i in range(num_rows)
    ]
    return paths, labels, np.round(vectors * 16) / 16


def image_features():
    paths, labels, vectors = _make_labelled_clusters(180, 1280, spread=0.5)
    vectors = vectors.clip(0, 6)
    vectors[:, 3], vectors[:, 4], vectors[20] = 0.0, 0.1, vectors[19]
    features = vectors.tolist()
    features[0] = features[10] = features[37] = None
    features[1], features[2] = features[1][:1000], []
    features[6][9], features[9][0], features[12][1279], features[14][5] = (
        NAN,
        INF,
        None,
        -INF,
    )
    return pa.table(
        {
            "path": paths,
            "label": labels,
            "features": pa.array(features, pa.list_(pa.float32())),
        }
    )


def image_scores():
    paths, labels, vectors = _make_labelled_clusters(240, 128, spread=1.0)
    vectors[3::3] = vectors[0]
    vectors[100:160:3] = vectors[100] + 9.5 * np.arange(20)[:, None] * np.eye(128)[0]
    vectors[[1, 2, 4, 7]] = 0.0
    vectors[2, :2], vectors[4, :2], vectors[7, 0] = (
        (5e-13, -5e-13),
        (1e-12, 1e-12),
        10.0,
    )
    vectors[10, :5] = (-12345.678912, 0.03125, 0.09375, -0.00001, 999.99996)
    rows = vectors.tolist()
    rows[11][0], rows[11][127], rows[13][1], rows[14][2], rows[17][3] = (
        NAN,
        NAN,
        None,
        INF,
        -INF,
    )
    rows[19][0], rows[19][4] = NAN, None
    columns = {
        f"pca_{i}": pa.array(column, pa.float64())
        for i, column in enumerate(zip(*rows))
    }
    return pa.table({"path": paths, "label": labels} | columns)


def search_probes():
    _, _, vectors = _make_labelled_clusters(20, 128, spread=1.0)
    probes = [*vectors.tolist(), vectors[0].tolist(), [0.0] * 128]
    probes += [None, [1.0] * 127, [NAN] + [0.0] * 127, [0.0] * 127 + [None]]
    return pa.table({"probe_id": range(0, 3 * len(probes), 3), "scores": probes})


def dataset_files():
    listing = {
        "whole": [
            ("_SUCCESS", 0),
            ("part-0", 5 << 30),
            ("part-1", None),
            (".part-0.crc", 8),
        ],
        "Whole": [("_success", 0), ("day=1/part-0", 0), ("day=1/_SUCCESS", 0)],
        "stopped": [
            ("_temporary/_SUCCESS", 0),
            ("_temporary/0/a", 70),
            ("_temporary/0/b", None),
        ],
        "marker only": [("_SUCCESS", None)],
        "unknown": [("part-0", None)],
    }
    rows = [(dataset, *file) for dataset, files in listing.items() for file in files]
    dataset, file_name, length = zip(*rows, rows[1], rows[8])
    timestamps = pa.array([at(0)] * len(dataset), TIMESTAMP)
    return pa.table(
        {
            "dataset": dataset,
            "file_name": file_name,
            "length": length,
            "modification_time": timestamps,
        }
    )


def network_layers():
    int_fields = [(name, pa.int32()) for name in ("stride", "padding", "group_count")]
    tensor_fields = [(name, pa.list_(pa.float32())) for name in ("weights", "bias")]
    id_fields = [("layer_no", pa.int64()), ("layer_name", pa.string())]
    schema = pa.schema(
        [*id_fields, *int_fields, ("shape", pa.list_(pa.int32())), *tensor_fields]
    )
    return pa.Table.from_pylist(LAYERS[::-1], schema)


COLLECTIONS = [
    image_files,
    image_inventory,
    packed_images,
    image_uploads,
    image_rasters,
    image_features,
    image_scores,
    dataset_files,
]


def write_all_tables(output_dir):
    """Write each table as a directory of three Parquet files, with its rows shuffled."""
    for builder in [*COLLECTIONS, search_probes, network_layers]:
        table = builder()
        table_dir = output_dir / f"{builder.__name__}.parquet"
        table_dir.mkdir()
        for number, part in enumerate(shuffle_and_split(table, 3)):
            pq.write_table(part, table_dir / f"part-{number}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir):
    """Write every table, leaving those in ``COLLECTIONS`` empty."""
    for builder in [*COLLECTIONS, search_probes, network_layers]:
        table = builder().slice(0, 0) if builder in COLLECTIONS else builder()
        pq.write_table(table, output_dir / f"{builder.__name__}.parquet")
    return str(output_dir)


def shuffle_and_split(table, num_parts, seed=0):
    permutation = np.random.default_rng(seed).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, num_parts)]
