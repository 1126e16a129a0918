"""Wrappers for Spark internals that have no public PySpark API.

All access to PySpark's JVM handles is in this module, so review it when upgrading Spark.
"""

from __future__ import annotations

from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark reports at least this many bytes for a table of unknown size.
_UNKNOWN_BYTES = 1 << 62

# Filter the listing in the JVM; iterating over it from Python would take two Py4J calls per file.
_EMPTY_FILES = """
public class EmptyFiles {
    public String among(java.util.Collection files) {
        StringBuilder found = new StringBuilder();
        for (Object listed : files.toArray()) {
            org.apache.hadoop.fs.FileStatus file = (org.apache.hadoop.fs.FileStatus) listed;
            if (file.getLen() == 0) {
                found.append(file.getPath().toString()).append((char) 0);
                found.append(file.getModificationTime()).append((char) 0);
            }
        }
        return found.toString();
    }
}
"""
_empty_file_finders: dict[JavaGateway, JavaObject] = {}


def get_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location, using the session's config."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def input_bytes(df: DataFrame) -> int:
    """Return the size of the files that ``df`` reads, without triggering a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the sources of ``df``, for choosing a task count.

    Spark can overestimate a checkpoint by many orders of magnitude, so its size is capped at one
    full input split per partition.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size = int(leaf.stats().sizeInBytes())
        if leaf.nodeName() == "LogicalRDD":
            size = min(
                size,
                leaf.rdd().getNumPartitions()
                * get_max_partition_bytes(df.sparkSession),
            )
        total_bytes += size if size < _UNKNOWN_BYTES else 0
    return total_bytes


def get_cached_bytes(df: DataFrame) -> int:
    """Return the total size of the materialized cached tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaf.computeStats().sizeInBytes())
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "InMemoryRelation"
        and leaf.cacheBuilder().isCachedColumnBuffersLoaded()
    )


def list_empty_files(scan_df: DataFrame) -> list[tuple[str, int]]:
    """Return the path and modification time (ms) of each empty file that a scan lists but skips."""
    spark = scan_df.sparkSession
    listing = scan_df._jdf.queryExecution().analyzed().relation().location().allFiles()
    files = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(listing)
    if (gateway := spark.sparkContext._gateway) not in _empty_file_finders:
        _empty_file_finders[gateway] = CompiledJava(spark, _EMPTY_FILES).instance(
            "EmptyFiles"
        )
    fields = _empty_file_finders[gateway].among(files).split("\0")
    return list(zip(fields[0::2], map(int, fields[1::2])))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with only projections and filters applied."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` as a number."""
    return spark._jconf.autoBroadcastJoinThreshold()


class CompiledJava:
    """Java source compiled with Janino, which is bundled with Spark."""

    def __init__(self, spark: SparkSession, source: str) -> None:
        self._compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        self._compiler.cook(source)

    def class_files(self) -> dict[str, bytes]:
        """Return the bytecode that executors need to run the classes, keyed by JAR entry path."""
        classes = self._compiler.getBytecodes()
        return {
            name.replace(".", "/") + ".class": bytes(code)
            for name, code in classes.items()
        }

    def register_udf(
        self, spark: SparkSession, name: str, java_class: str, returns: str
    ) -> None:
        """Register a compiled class as a SQL UDF in the session.

        ``registerJavaFunction`` requires generic signatures, which Janino does not emit.
        """
        data_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(returns)
        spark._jsparkSession.udf().register(name, self.instance(java_class), data_type)

    def instance(self, java_class: str) -> JavaObject:
        """Instantiate a compiled class."""
        return self._compiler.getClassLoader().loadClass(java_class).newInstance()
