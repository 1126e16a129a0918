"""Tests for incremental and resumable embedding, and for merging changes into a compacted table."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from pixelfold.functions.paths import has_image_name
from pixelfold.operators.changes import upload_changes
from pixelfold.plans import image_pca, refresh, resumable
from pixelfold.plans.settings import Settings
from pixelfold.queries import updates
from pixelfold.runtime import bounded
from pixelfold.runtime.storage import SPARK_ERRORS
from pixelfold.sources import versioned
from pixelfold.sources.compaction import (
    compact_files,
    open_image_table,
    load_or_compact,
)
from pixelfold.sources.network import Network, onnx_forward
from pixelfold.sources.tables import read_table
from tests.support import brute_force, networks
from tests.support.brute_force import replay_upload_events
from tests.support.compare import assert_rows_equal, shuffled_columns, to_tuples


@pytest.fixture
def counted(spark, network):
    """Return the test network and an accumulator counting the images it has run inference on."""
    inference_count = spark.sparkContext.accumulator(0)

    def load(model):
        forward = onnx_forward(model)
        return lambda batch: inference_count.add(len(batch)) or forward(batch)

    return Network(network.model, load), inference_count


@pytest.fixture
def copy(spark, odd_dir, tmp_path):
    """Compact the images in ``image_files`` and return the compacted table's path."""
    files = read_table(spark, odd_dir, "image_files").filter(has_image_name())
    compact_files(files, str(tmp_path / "copy"))
    return str(tmp_path / "copy")


def expected_features(content):
    features = networks.embedded(content)
    return None if features is None else features.tolist()


def test_merge_handles_out_of_order_and_duplicate_batches(spark, odd_dir, copy):
    uploads = read_table(spark, odd_dir, "image_uploads")
    for predicate in ("kind = 'delete'", "upload_id > 200", "true", "kind = 'put'"):
        refresh.refresh_compacted_table(copy, uploads.filter(predicate))
    loaded = load_or_compact(spark, "/nowhere", copy)
    assert loaded.route == "compacted"
    assert_rows_equal(
        loaded.images.select("path", "content"), replay_upload_events(odd_dir).items()
    )


def test_upsert_replaces_all_duplicate_rows_for_path(
    spark, odd_dir, tmp_path, at_scale
):
    read_table(spark, odd_dir, "packed_images").write.mode("overwrite").parquet(
        str(tmp_path)
    )
    upload = read_table(spark, odd_dir, "image_uploads").filter("upload_id = 0")
    table = open_image_table(spark, str(tmp_path))
    changes = upload_changes(upload.withColumn("path", lit("Archive/hot/99.jpg")))
    refresh.merge_image_changes(table, changes)
    stored_df = table.read().filter("path = 'Archive/hot/99.jpg'")
    assert to_tuples(stored_df.select("content")) == [(upload.first().content,)]


def test_only_new_or_changed_images_are_embedded(
    spark, odd_dir, tmp_path, copy, counted
):
    (network, inference_count), output = counted, str(tmp_path / "features")
    resumable.embed_collection(spark, copy, output, network)
    initial = {
        file["path"]: file["content"] for file in brute_force.image_files(odd_dir)
    }
    current = replay_upload_events(odd_dir)
    changed = [
        content for path, content in current.items() if initial.get(path) != content
    ]
    expected = inference_count.value + sum(
        expected_features(content) is not None for content in changed
    )
    for _ in range(2):
        refresh.refresh_compacted_table(
            copy, read_table(spark, odd_dir, "image_uploads")
        )
        resumable.embed_collection(spark, copy, output, network)
        assert inference_count.value == expected
        stored_df = resumable.read_embeddings(spark, output).select("path", "features")
        assert_rows_equal(
            stored_df,
            [(p, expected_features(c)) for p, c in current.items()],
            tolerance=1e-3,
        )

    compact_files(
        read_table(spark, odd_dir, "image_files").filter(has_image_name()), copy
    )
    resumable.embed_collection(spark, copy, output, network)
    restored = [
        content for path, content in initial.items() if current.get(path) != content
    ]
    assert inference_count.value == expected + sum(
        expected_features(content) is not None for content in restored
    )
    stored_df = resumable.read_embeddings(spark, output).select("path", "features")
    assert_rows_equal(
        stored_df,
        [(p, expected_features(c)) for p, c in initial.items()],
        tolerance=1e-3,
    )


def test_images_and_vectors_are_not_shuffled_when_broadcast_is_disabled(
    spark, odd_dir, tmp_path, copy, network, at_scale, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(versioned, "FOLD_SHARE", float("inf"))
    output = str(tmp_path / "features")
    shuffled = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, location):
        shuffled.update(shuffled_columns(writer._df))
        original_write(writer, location)

    for _ in range(2):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_spy)
            resumable.embed_collection(spark, copy, output, network)
        refresh.refresh_compacted_table(
            copy, read_table(spark, odd_dir, "image_uploads")
        )
    assert "path" in shuffled and not shuffled & {"content", "image", "features"}
    paths = resumable.read_embeddings(spark, output).select("path")
    assert_rows_equal(paths, zip(replay_upload_events(odd_dir)))


def test_embedding_selects_one_row_per_path_from_large_file(spark, tmp_path, network):
    compacted = str(tmp_path / "compacted")
    output = str(tmp_path / "features")
    columns = (
        "string(id DIV 3) AS path",
        "string(id) AS label",
        "binary(NULL) AS content",
    )
    spark.range(0, 70_000, 1, 1).selectExpr(*columns).write.parquet(compacted)
    assert resumable.embed_collection(
        spark, compacted, output, network, files_per_chunk=2
    )
    expected = [(str(i // 3), str(i)) for i in range(0, 70_000, 3)]
    assert_rows_equal(
        resumable.read_embeddings(spark, output).select("path", "label"), expected
    )


def test_incremental_embedding_reports_change_type(spark, odd_dir):
    initial = {
        file["path"]: file["content"] for file in brute_force.image_files(odd_dir)
    }
    expected = []
    for path, content in replay_upload_events(odd_dir).items():
        change_type = {None: "added", content: "kept"}.get(
            initial.get(path), "replaced"
        )
        norm = expected_features(content) and np.linalg.norm(expected_features(content))
        expected.append((path, brute_force.get_parent_folder(path), change_type, norm))
    assert_rows_equal(
        updates.incremental_embed(spark, odd_dir), expected, tolerance=1e-3
    )


def test_embedding_resumes_after_partial_run_and_crash(
    spark, odd_dir, tmp_path, counted
):
    network, inference_count = counted
    compacted = str(tmp_path / "compacted")
    output = str(tmp_path / "features")
    images = read_table(spark, odd_dir, "packed_images")
    images.repartition(4).write.parquet(compacted)

    def embed(network, **options):
        return resumable.embed_collection(
            spark, compacted, output, network, files_per_chunk=1, **options
        )

    assert not embed(network, max_chunks=2)
    first_run_rows = [
        row[:4] for row in to_tuples(resumable.read_embeddings(spark, output))
    ]
    with pytest.raises(SPARK_ERRORS):
        embed(Network(b"not a model"))
    images.select("path").write.mode("overwrite").parquet(
        resumable.get_chunk_location(output, 2)
    )
    Path(resumable.get_chunk_location(output, 2), "_SUCCESS").unlink()
    assert not Path(output, "_SUCCESS").exists()
    assert embed(network) and embed(network) and Path(output, "_SUCCESS").exists()

    image_rows = brute_force.read_rows(odd_dir, "packed_images")
    contents = {row["path"]: row["content"] for row in image_rows}
    expected = [
        (path, expected_features(content)) for path, content in contents.items()
    ]
    stored_df = spark.read.parquet(output).select("path", "label", "features", "run_no")
    assert_rows_equal(stored_df.select("path", "features"), expected, tolerance=1e-3)
    assert_rows_equal(stored_df.filter("run_no = 1"), first_run_rows)
    assert 0 < len(first_run_rows) < len(expected)
    assert inference_count.value == sum(
        features is not None for _, features in expected
    )


def test_uncommitted_chunks_are_deleted_even_without_pending_work(
    spark, odd_dir, tmp_path, network
):
    compacted = str(tmp_path / "compacted")
    output = str(tmp_path / "features")
    images = read_table(spark, odd_dir, "packed_images").filter("label = 'pair'")
    images.write.parquet(compacted)
    assert resumable.embed_collection(spark, compacted, output, network)
    images.select("path").write.parquet(resumable.get_chunk_location(output, 1))
    Path(resumable.get_chunk_location(output, 1), "_SUCCESS").unlink()
    assert resumable.embed_collection(spark, compacted, output, network)
    assert_rows_equal(
        spark.read.parquet(output).select("path"), [("0.jpg",), ("1.jpg",)]
    )


def test_sample_embeddings_from_pca_run_are_reused(
    spark, odd_dir, tmp_path, counted, monkeypatch
):
    network, inference_count = counted
    monkeypatch.setattr(image_pca, "load_network", lambda *_: network)
    compacted, scores, output = (
        str(tmp_path / name) for name in ("copy", "scores", "features")
    )
    contents = {file["content"] for file in brute_force.image_files(odd_dir)}
    valid_contents = sorted(
        content for content in contents if expected_features(content)
    )[:9]
    rows = [
        (f"{i}.jpg", "ab"[i % 2], content)
        for i, content in enumerate([None, *valid_contents])
    ]
    images = spark.createDataFrame(
        [*rows, rows[1]], "path string, label string, content binary"
    )
    images.write.parquet(compacted)
    settings = Settings(
        "/nowhere", compacted, scores, "/network", 4, 2, features=output
    )

    image_pca.run_image_pca(spark, settings)
    assert inference_count.value == 7 and resumable.is_incomplete(spark, output)
    assert resumable.embed_collection(spark, compacted, output, network)
    # Only the three unsampled paths and the one duplicated path need further inference.
    assert inference_count.value == 7 + 3 + 1
    image_pca.run_image_pca(spark, settings)
    stored_df = resumable.read_embeddings(spark, output).select(
        "path", "label", "features"
    )
    assert_rows_equal(
        stored_df,
        [(*row[:2], expected_features(row[2])) for row in rows],
        tolerance=1e-3,
    )
