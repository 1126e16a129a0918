"""Read the text tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pixelfold.sources.tables import scan_parquet, get_table_location

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")

# Parquet write options for tables with one shard per row. Small row groups limit a reader's memory
# use and let it skip the shards it does not need.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with all of its columns."""
    return scan_parquet(spark, get_table_location(data_dir, name))
