"""Turn large labelled image collections into compact feature tables with Spark."""
