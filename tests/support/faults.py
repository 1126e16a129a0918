"""Fault injection helpers that approximate cluster failures within a single Spark session."""


def simulate_executor_loss(spark):
    """Drop executor-local state: cached blocks and shuffle output."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
