"""Input tables in a data directory, each stored as ``<name>.parquet``.

Explicit schemas avoid a schema inference job on every read and are required for streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelfold.functions.vectors import COMPONENT_PREFIX
from pixelfold.runtime.jvm import estimate_source_bytes
from pixelfold.runtime.storage import child, escape_glob

FEATURE_DIM = 1280
SCORE_DIM = 128

# Metadata columns holding each row's source file and its row index within that file.
DATA_FILE = "data_file"
FILE_ROW = "file_row"

# By default, file streams ignore files more than a week older than the newest file seen.
UNLIMITED_FILE_AGE = "36500d"


def score_schema(k: int) -> str:
    """Return the schema of an export with ``k`` components."""
    components = [f"{COMPONENT_PREFIX}{i} double" for i in range(k)]
    return ", ".join(["path string", "label string", *components])


SCHEMAS = {
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "packed_images": "path string, label string, content binary",
    "image_uploads": (
        "upload_id bigint, path string, kind string, event_time timestamp,"
        " received_time timestamp, content binary"
    ),
    "image_rasters": (
        "path string, label string, image struct<height:int,width:int,channels:int,pixels:binary>"
    ),
    "image_features": "path string, label string, features array<float>",
    "image_scores": score_schema(SCORE_DIM),
    "dataset_files": "dataset string, file_name string, length bigint, modification_time timestamp",
    "image_inventory": "path string, length bigint, modification_time timestamp",
    "network_layers": (
        "layer_no bigint, layer_name string, stride int, padding int, group_count int,"
        " shape array<int>, weights array<float>, bias array<float>"
    ),
    "search_probes": "probe_id bigint, scores array<double>",
}


def get_table_location(data_dir: str, name: str) -> str:
    """Return a table's location, which may be a single file or a directory."""
    return child(data_dir, f"{name}.parquet")


def scan_parquet(
    spark: SparkSession, *locations: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet datasets, escaping any glob characters in their locations.

    Columns of ``schema`` missing from a dataset read as null; see :func:`scan_with_schema_check`.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, locations))


def scan_with_schema_check(
    spark: SparkSession, location: str, schema: str
) -> DataFrame:
    """Read an external dataset, raising ``ValueError`` if a column of ``schema`` is missing."""
    df = scan_parquet(spark, location, schema=schema)
    stored_cols = (
        scan_parquet(spark, location).columns
        if estimate_source_bytes(df)
        else df.columns
    )
    missing_cols = [name for name in df.columns if name not in stored_cols]
    if missing_cols:
        raise ValueError(
            f"The table at {location} lacks the columns {', '.join(missing_cols)}"
        )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return scan_parquet(spark, get_table_location(data_dir, name), schema=SCHEMAS[name])


def with_data_file(df: DataFrame) -> DataFrame:
    """Add ``data_file, file_row`` to a Parquet scan. Filtering on ``data_file`` prunes files."""
    metadata = {
        DATA_FILE: col("_metadata.file_path"),
        FILE_ROW: col("_metadata.row_index"),
    }
    return df.withColumns(metadata)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read one input table as a file stream, with at most ``batch_bytes`` per micro-batch."""
    # A streaming source cannot be a single file, but it can be a glob that matches one.
    pattern = child(escape_glob(data_dir), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(pattern)
