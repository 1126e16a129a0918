"""Reports on storage listings, which are DataFrames of ``dataset, file_name, length``.

A listing may contain the same file twice, so each report deduplicates it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from pixelfold.functions.paths import is_hidden
from pixelfold.runtime.storage import COMMIT_MARKER

MIB = 1 << 20

# Staging directory for task output until the job commits.
_UNFINISHED_PREFIX = "_temporary/"


def dataset_commit_status(listing: DataFrame) -> DataFrame:
    """Report each dataset's commit status and any temporary files left by an interrupted write."""
    file_name = col("file_name")
    is_temporary = file_name.startswith(_UNFINISHED_PREFIX)
    by_dataset = _distinct_files(listing).groupBy("dataset")
    return by_dataset.agg(
        bool_or(file_name == COMMIT_MARKER).alias("committed"),
        count_if(~is_hidden(file_name)).alias("data_files"),
        count_if(is_temporary).alias("leftover_files"),
        coalesce(F.sum(when(is_temporary, col("length"))), lit(0)).alias(
            "leftover_bytes"
        ),
    )


def file_size_report(listing: DataFrame) -> DataFrame:
    """Return ``files, total_mib, avg_mib, min_mib, max_mib`` for each dataset's data files.

    Files with a null length are counted but contribute no bytes. Datasets whose lengths are all
    null are excluded.
    """
    data_files = _distinct_files(listing).filter(~is_hidden(col("file_name")))
    total_mib = F.sum("length") / MIB
    report = data_files.groupBy("dataset").agg(
        count("*").alias("files"),
        total_mib.alias("total_mib"),
        (total_mib / count("*")).alias("avg_mib"),
        (F.min("length") / MIB).alias("min_mib"),
        (F.max("length") / MIB).alias("max_mib"),
    )
    return report.filter(col("total_mib").isNotNull())


def _distinct_files(listing: DataFrame) -> DataFrame:
    return listing.select("dataset", "file_name", "length").distinct()
