"""General-purpose Spark utilities for storage, scratch space, partitioning and data skew."""
