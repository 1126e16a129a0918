"""Tests for directory scans, compacted tables and exports."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from pixelfold.queries import exports
from pixelfold.runtime.partitioning import limit_partitions
from pixelfold.sources.compaction import compact_files, load_or_compact
from pixelfold.sources.export import FileLimit, parse_file_limit, write_features
from pixelfold.sources.inventory import read_listed_files
from pixelfold.sources.tables import read_table, scan_with_schema_check, scan_parquet
from pixelfold.sources.tree import label_from_path, scan_files, scan_tree
from tests.support.compare import assert_rows_equal, physical_plan, to_tuples
from tests.support.odd_tables import LABELS
from tests.support.pictures import write_tree

IMAGES = [(f"Test/{label}/1.jpg", label, label.encode()) for label in LABELS] + [
    ("Test/fig/deep/2.jpg", "deep", b"deep"),
    ("Test/3.jpg", "Test", b"loose"),
]
HIDDEN_PATHS = ["_c.jpg", ".d.jpg", "_e=1.jpg", "_metadata.jpg", "_f/1.jpg", ".g/1.jpg"]
SKIPPED_PATHS = ["A.JPG", "b.jpeg", *HIDDEN_PATHS]


@pytest.fixture
def root(tmp_path):
    """Create an image tree under a path with a hidden-style directory name and glob characters."""
    files = {path: content for path, _, content in IMAGES} | {"Test/fig/empty.jpg": b""}
    write_tree(
        tmp_path / "_site" / "[a] 100%",
        files | {f"Test/fig/{n}": b"x" for n in SKIPPED_PATHS},
    )
    return tmp_path / "_site" / "[a] 100%"


def load(spark, root, compacted=None, **options):
    location = compacted or str(root / "compacted")
    return load_or_compact(
        spark, str(root / "Test"), location, relative_to=str(root), **options
    )


def make_inventory(spark, source):
    files = [file for file in source.rglob("*") if file.is_file()]
    rows = [
        (file.relative_to(source).as_posix(), file.stat().st_size) for file in files
    ]
    return spark.createDataFrame(rows + rows[:3], "path string, length bigint")


def test_scan_reads_visible_matching_files_with_modification_times(spark, root):
    os.utime(root / "Test/3.jpg", (1_700_000_000, 1_700_000_000))
    files = label_from_path(
        scan_files(spark, str(root / "Test"), relative_to=str(root))
    )
    assert_rows_equal(files.select("path", "label", "content"), IMAGES)
    top_level_df = files.filter("label = 'Test'").select("modification_time", "length")
    assert to_tuples(top_level_df) == [(1_700_000_000_000_000, 5)]


def test_scan_accepts_custom_glob_and_returns_absolute_paths_by_default(spark, root):
    files = scan_files(spark, str(root), glob="*.{jpeg,JPG}")
    assert_rows_equal(
        files.select("path"),
        [(f"file:{root}/Test/fig/{name}",) for name in SKIPPED_PATHS[:2]],
    )


def test_scan_rejects_source_outside_base_directory(spark, root):
    with pytest.raises(ValueError, match="does not lie in"):
        scan_files(spark, str(root), relative_to=str(root / "Test"))


def test_compaction_merges_small_files_and_restores_spark_conf(spark, tmp_path):
    source = write_tree(
        tmp_path / "tree", {f"{i % 40}/{i}.jpg": b"x" for i in range(2000)}
    )
    compact_files(label_from_path(scan_files(spark, source)), str(tmp_path / "copy"))
    compacted_df = scan_parquet(spark, str(tmp_path / "copy"))
    assert compacted_df.count() == 2000 and compacted_df.columns == [
        "path",
        "label",
        "content",
    ]
    assert len(compacted_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.parametrize(
    "glob", ["*.jpg", "*", "*.{jp?g,JPG}", "[!1].*", "[2-3].jpg", "none"]
)
def test_inventory_read_matches_directory_scan(spark, root, glob):
    scanned_df = scan_tree(spark, str(root), glob)
    assert_rows_equal(
        read_listed_files(make_inventory(spark, root), str(root), glob),
        to_tuples(scanned_df),
    )


@pytest.mark.parametrize("order", [1, -1])
def test_missing_file_check_covers_all_inventory_rows(spark, root, caplog, order):
    paths = [f"gone/{i}.jpg" for i in range(3000)] + ["Test/3.jpg"]
    inventory = spark.createDataFrame(zip(paths[::order]), "path string")
    assert_rows_equal(
        read_listed_files(inventory, str(root)).select("content"), [(b"loose",)]
    )
    assert "3000 of the 3001 listed images" in caplog.text


def test_compaction_from_inventory_sorts_by_path_and_skips_missing_files(spark, root):
    make_inventory(spark, root / "Test").write.parquet(str(root / "inventory"))
    (root / "Test/3.jpg").unlink()
    loaded = load(spark, root, inventory=str(root / "inventory"))
    assert_rows_equal(loaded.images, IMAGES[:-1])
    files = [row.data_file for row in sorted(loaded.rows.collect())]
    assert files == sorted(files) and len(set(files)) > 1


def test_compaction_refuses_to_overwrite_source(spark, root):
    with pytest.raises(ValueError, match="would replace source"):
        load(spark, root, compacted=f"file://{root}/")
    assert (root / "Test/3.jpg").exists()


def test_committed_compacted_table_is_reused_until_refresh(spark, root):
    first = load(spark, root)
    assert first.route == "source"
    assert_rows_equal(first.images, IMAGES)
    write_tree(root, {"Test/new/1.jpg": b"new"})
    second = load(spark, root)
    assert second.route == "compacted"
    assert_rows_equal(second.images, IMAGES)
    refreshed = load(spark, root, refresh=True)
    assert_rows_equal(refreshed.images, [*IMAGES, ("Test/new/1.jpg", "new", b"new")])


def test_compacted_table_without_success_marker_is_rebuilt(spark, root, odd_dir):
    read_table(spark, odd_dir, "packed_images").write.parquet(str(root / "compacted"))
    (root / "compacted" / "_SUCCESS").unlink()
    loaded = load(spark, root)
    assert loaded.route == "source" and (root / "compacted" / "_SUCCESS").exists()
    assert_rows_equal(loaded.images, IMAGES)


@pytest.mark.parametrize(
    "location", ["{root}/Test/3.jpg/copy", "unknown://nowhere/copy"]
)
def test_unwritable_location_warns_and_falls_back_to_source(
    spark, root, caplog, location
):
    loaded = load(spark, root, location.format(root=root))
    assert loaded.route == "source" and "No compacted copy was written" in caplog.text
    assert_rows_equal(loaded.images, IMAGES)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [
        (None, None),
        ("", None),
        (" Auto ", None),
        (" 4 ", 4),
        (3, 3),
        ("0", 1),
        ("-2", 1),
    ],
)
def test_parse_file_limit(setting, limit):
    assert parse_file_limit(setting) == FileLimit(limit, malformed=False)


@pytest.mark.parametrize("setting", ["many", "2.5"])
def test_malformed_file_limit_logs_warning(setting, caplog):
    assert parse_file_limit(setting) == FileLimit(None, malformed=True)
    assert setting in caplog.text


def test_export_overwrites_previous_output_and_preserves_edge_case_values(
    spark, odd_dir, tmp_path
):
    scores = read_table(spark, odd_dir, "image_scores")
    for target_files, expected_files in [("auto", 6), ("2", 2), ("50", 6)]:
        write_features(scores.repartition(6), str(tmp_path), target_files)
        assert (
            len(list(tmp_path.glob("part-*"))) == expected_files
            and (tmp_path / "_SUCCESS").exists()
        )
    assert_rows_equal(
        scan_parquet(spark, str(tmp_path)), to_tuples(scores), tolerance=0
    )


def test_file_limit_preserves_upstream_parallelism_for_large_export(
    spark, tmp_path, at_scale
):
    df = spark.range(0, 60, numPartitions=6).select(spark_partition_id().alias("task"))
    write_features(df, str(tmp_path), 1)
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert scan_parquet(spark, str(tmp_path)).distinct().count() == 6
    assert "Coalesce" not in physical_plan(limit_partitions(df, 1))


@pytest.mark.parametrize("files", [1, 2])
def test_file_limit_avoids_shuffle_for_materialized_table(
    spark, tmp_path, at_scale, files
):
    spark.range(0, 60, numPartitions=6).write.parquet(str(tmp_path / "table"))
    df = scan_parquet(spark, str(tmp_path / "table"))
    assert "Exchange" not in physical_plan(limit_partitions(df, files))
    write_features(df, str(tmp_path / "export"), files)
    assert len(list(tmp_path.glob("export/part-*"))) == files
    assert_rows_equal(
        scan_parquet(spark, str(tmp_path / "export")), list(zip(range(60)))
    )


def test_every_file_count_setting_exports_the_whole_table(spark, odd_dir):
    expected = [("", None, False, 3), (" AUTO ", None, False, 3), ("4", 4, False, 3)]
    expected += [("0", 1, False, 1), ("many", None, True, 3)]
    for row, (*prefix, max_files) in zip(
        exports.write_features(spark, odd_dir).collect(), expected
    ):
        assert row[:5] == (*prefix, 240, 130) and 1 <= row.files <= max_files


def test_schema_check_allows_empty_table_and_reads_naive_timestamps_as_utc(
    spark, tmp_path
):
    assert scan_with_schema_check(spark, str(tmp_path), "at timestamp").isEmpty()
    pq.write_table(
        pa.table({"at": pa.array([10**15], pa.timestamp("us"))}), tmp_path / "0.parquet"
    )
    assert to_tuples(scan_with_schema_check(spark, str(tmp_path), "at timestamp")) == [
        (10**15,)
    ]
