"""Tests for streaming jobs with out-of-order micro-batches, a restart after each, and batch replay."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pixelfold.operators.pca import fit_pca
from pixelfold.operators.scaling import InsufficientDataError
from pixelfold.plans.reduction import build_score_table
from pixelfold.queries import streams
from pixelfold.sources.compaction import open_image_table
from pixelfold.sources.tables import read_table, scan_parquet, stream_table
from pixelfold.sources.tree import is_image_file, stream_files
from pixelfold.sources.versioned import filter_deleted_rows
from pixelfold.streaming import features, images
from pixelfold.streaming.sinks import run_available_now, start
from tests.support import brute_force, networks, odd_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.support.pictures import decode_bmp, write_tree


class FileStreamHarness:
    """Feeds a table to a stream one file at a time and provides output and checkpoint paths."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def deliver(self, table_name, batch, job):
        """Write one input file, then restart ``job(stream)`` and process all available data."""
        input_dir = self.folder / f"{table_name}.parquet"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        run_available_now(
            self.spark, job(stream_table(self.spark, str(self.folder), table_name))
        )

    def run(self, table_name, job):
        """Stream a whole table, simulating one crash between a batch's write and its commit."""
        for batch_id, batch in enumerate(
            odd_tables.shuffle_and_split(getattr(odd_tables, table_name)(), 3, 1)
        ):
            self.deliver(table_name, batch, job)
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (self.folder / "checkpoint" / "commits" / commit_file).unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def read_uploaded_images(data_dir):
    events = {
        row["upload_id"]: row
        for row in brute_force.read_rows(data_dir, "image_uploads")
    }
    return [
        row
        for row in events.values()
        if row["kind"] == "put" and brute_force.is_image(row)
    ]


def test_compaction(spark, feed, odd_dir):
    def job(files):
        return images.compact_image_stream(
            files.filter(is_image_file()), feed.output, feed.checkpoint
        )

    feed.run("image_files", job)
    expected = [
        (f["path"], f["label"], f["content"]) for f in brute_force.image_files(odd_dir)
    ]
    assert_rows_equal(scan_parquet(spark, feed.output), expected)


def test_compaction_from_directory_tree(spark, feed, tmp_path):
    for files in (
        {"a b/1.jpg": b"one", "a b/_2.jpg": b"hidden"},
        {"c%20/deep/3.jpg": b"three"},
    ):
        source = write_tree(tmp_path / "tree[1]", files)
        stream_df = stream_files(spark, source, relative_to=source)
        run_available_now(
            spark, images.compact_image_stream(stream_df, feed.output, feed.checkpoint)
        )
    expected = [("a b/1.jpg", "a b", b"one"), ("c%20/deep/3.jpg", "deep", b"three")]
    assert_rows_equal(scan_parquet(spark, feed.output), expected)


def test_upsert_uploads(spark, feed, odd_dir):
    table = open_image_table(spark, feed.output)
    feed.run(
        "image_uploads", lambda df: images.upsert_uploads(df, table, feed.checkpoint)
    )
    current_df = filter_deleted_rows(table.read()).selectExpr(
        "path",
        "label",
        "upload_id",
        "changed_at event_time",
        "sha2(content, 256) content_sha256",
    )
    assert_matches_sql(current_df, streams.CURRENT_UPLOADS_SQL, odd_dir)


def test_maintain_sample(spark, feed, odd_dir):
    table = images.open_sample_table(spark, feed.output)
    feed.run(
        "packed_images", lambda df: images.maintain_sample(df, table, feed.checkpoint)
    )
    assert_matches_sql(table.read(), streams.SAMPLE_PLACES_SQL, odd_dir)


def test_maintain_sample_expires_old_revisions_and_keeps_lowest_paths(spark, feed):
    table = replace(images.open_sample_table(spark, feed.output), retain=1)
    for batch_id, path in enumerate("dfbfgae"):
        batch = pa.table({"path": [path, path + "0"], "label": ["x", None]})
        pq.write_to_dataset(
            batch, feed.folder / "arrivals", basename_template=f"{batch_id}-{{i}}"
        )
    reader = spark.readStream.schema("path string, label string").option(
        "maxFilesPerTrigger", 1
    )
    stream_df = reader.parquet(str(feed.folder / "arrivals"))
    run_available_now(
        spark, images.maintain_sample(stream_df, table, feed.checkpoint, per_label=2)
    )
    assert_rows_equal(
        table.read(), [("a", "x", 1), ("b", "x", 2), ("a0", None, 1), ("b0", None, 2)]
    )
    assert len(list(feed.folder.glob("output/_revisions/*"))) == 2


def test_embedding(spark, feed, odd_dir, network):
    locations = feed.output, feed.checkpoint
    feed.run("image_uploads", lambda df: images.embed_uploads(df, network, *locations))
    vectors = {
        row["upload_id"]: networks.embedded(row["content"])
        for row in read_uploaded_images(odd_dir)
    }
    expected = [
        (key, None if vector is None else list(vector))
        for key, vector in vectors.items()
    ]
    stored_df = scan_parquet(spark, feed.output).select("upload_id", "features")
    assert_rows_equal(stored_df, expected, tolerance=1e-3)
    norms = streams.stream_embed_uploads(spark, odd_dir).select(
        "upload_id", "feature_norm"
    )
    assert_rows_equal(
        norms, [(key, v and np.linalg.norm(v)) for key, v in expected], tolerance=1e-3
    )


def test_repeated_upload_events_are_deduplicated_before_shuffle(spark, feed, network):
    events = odd_tables.image_uploads().take([0] * 5000 + [1])
    pq.write_table(events, feed.folder / "image_uploads.parquet")
    uploads = stream_table(spark, str(feed.folder), "image_uploads")
    writer = images.embed_uploads(uploads, network, feed.output, feed.checkpoint)
    query = start(spark, writer.trigger(availableNow=True))
    query.awaitTermination()
    (post_shuffle_operator,) = query.recentProgress[0].stateOperators
    assert post_shuffle_operator.customMetrics["numDroppedDuplicateRows"] == 0
    assert_rows_equal(
        scan_parquet(spark, feed.output).select("upload_id"), [(0,), (10,)]
    )


def test_invalid_rates(spark, feed, odd_dir):
    table = images.open_invalid_rate_table(spark, feed.output)
    checkpoint = feed.checkpoint
    feed.run(
        "image_uploads", lambda df: images.monitor_invalid_rates(df, table, checkpoint)
    )
    invalid_flags = defaultdict(list)
    for row in read_uploaded_images(odd_dir):
        day_and_label = row["event_time"].date(), brute_force.get_parent_folder(
            row["path"]
        )
        invalid_flags[day_and_label].append(decode_bmp(row["content"]) is None)
    expected = [
        (*key, len(flags), sum(flags), np.mean(flags))
        for key, flags in invalid_flags.items()
    ]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(streams.stream_invalid_rates(spark, odd_dir), expected)


def test_maintain_scaler(spark, feed, odd_dir):
    table = features.open_scaler_table(spark, feed.output)
    feed.run(
        "image_features",
        lambda df: features.maintain_scaler(df, table, feed.checkpoint),
    )
    assert_matches_sql(table.read(), streams.SCALER_STATISTICS_SQL, odd_dir)


def test_maintain_pca(spark, feed, odd_dir):
    table = features.open_model_table(spark, feed.output)
    feed.run(
        "image_features", lambda df: features.maintain_pca(df, table, feed.checkpoint)
    )
    valid_rows = brute_force.filter_valid_rows(
        brute_force.read_rows(odd_dir, "image_features")
    )
    _, variances, axes = brute_force.pca(brute_force.to_matrix(valid_rows))
    model = features.load_latest_pca(table)
    assert model.scaler.row_count == len(valid_rows)
    np.testing.assert_allclose(model.components, axes, atol=1e-9)
    expected = [
        (i, len(valid_rows), v, v / variances.sum())
        for i, v in enumerate(variances[:128])
    ]
    assert_rows_equal(streams.stream_refit_pca(spark, odd_dir), expected)


def test_pca_model_requires_two_valid_rows(spark, feed):
    table = features.open_model_table(spark, feed.output)
    rows = odd_tables.image_features()

    def job(stream_df):
        return features.maintain_pca(stream_df, table, feed.checkpoint)

    for batch in (rows.slice(0, 3), rows.slice(3, 1)):
        feed.deliver("image_features", batch, job)
        with pytest.raises(InsufficientDataError):
            features.load_latest_pca(table)
    feed.deliver("image_features", rows.slice(4, 1), job)
    assert features.load_latest_pca(table).k == 1
    feed.checkpoint += "-new"
    with pytest.raises(ValueError, match="another checkpoint"):
        feed.deliver("image_features", rows.slice(5, 1), job)


def test_projection(spark, feed, odd_dir):
    features_df = read_table(spark, odd_dir, "image_features")
    locations = (feed.output, feed.checkpoint)
    model = fit_pca(features_df, k=5)
    feed.run(
        "image_features",
        lambda df: features.project_feature_stream(df, model, *locations),
    )
    assert_rows_equal(
        scan_parquet(spark, feed.output),
        to_tuples(build_score_table(features_df, model)),
    )


def test_held_out_rows_are_projected_but_not_fitted(spark, odd_dir):
    valid_rows = brute_force.filter_valid_rows(
        brute_force.read_rows(odd_dir, "image_features")
    )
    training_matrix = brute_force.to_matrix(
        [row for row in valid_rows if "/Test/" not in row["path"]]
    )
    scale_factors, _, axes = brute_force.pca(training_matrix)
    expected = [
        (row["path"], row["label"], (axes @ (row["features"] * scale_factors)).tolist())
        for row in valid_rows
        if "/Test/" in row["path"]
    ]
    assert_rows_equal(streams.stream_project_features(spark, odd_dir), expected)


def test_audit(spark, feed, odd_dir):
    table = features.open_audit_table(spark, feed.output)
    feed.run(
        "image_scores", lambda df: features.monitor_scores(df, table, feed.checkpoint)
    )
    assert_matches_sql(table.read(), streams.AUDIT_BY_LABEL_SQL, odd_dir)
