"""Export a score table and list its output files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pixelfold.runtime.partitioning import limit_partitions
from pixelfold.sources.tables import scan_parquet
from pixelfold.sources.tree import scan_files

log = logging.getLogger(__name__)

# Only labels repeat. Attempting to dictionary-encode the scores takes a quarter of the write time.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#label": "true",
}


class FileLimit(NamedTuple):
    """The maximum number of output files, and whether the setting was ignored as malformed."""

    files: int | None
    malformed: bool = False


def parse_file_limit(setting: str | int | None) -> FileLimit:
    """Parse a file limit: an integer, or empty or ``auto`` for no limit.

    Invalid values are ignored with a warning, to avoid losing a finished computation.
    """
    text = "" if setting is None else str(setting).strip().lower()
    if text in ("", "auto"):
        return FileLimit(None)
    try:
        return FileLimit(max(1, int(text)))
    except ValueError:
        log.warning(
            "Ignoring the file count %r, which is neither an integer nor 'auto'",
            setting,
        )
        return FileLimit(None, malformed=True)


def write_features(
    df: DataFrame, output: str, target_files: str | int | None = None
) -> FileLimit:
    """Overwrite ``output`` with ``df`` as unpartitioned Parquet, and return the limit applied.

    A file limit also caps write parallelism, so leave it unset for large exports.
    """
    limit = parse_file_limit(target_files)
    if limit.files is not None:
        df = limit_partitions(df, limit.files)
    df.write.options(**_WRITE_OPTIONS).mode("overwrite").parquet(output)
    log.info("Exported %d columns to %s", len(df.columns), output)
    return limit


def written_row_count(spark: SparkSession, output: str) -> DataFrame:
    """Count an export's rows as ``row_count``; only the Parquet footers are read."""
    return scan_parquet(spark, output, schema="path string").agg(
        count("*").alias("row_count")
    )


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """List a dataset's files as ``dataset, file_name, length``, without opening them."""
    files_df = scan_files(spark, location, glob="*", relative_to=location)
    return files_df.select(
        lit(location).alias("dataset"), files_df.path.alias("file_name"), "length"
    )
