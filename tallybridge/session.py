"""SparkSession factory with recommended settings. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Parsing and sorting are costly per compressed byte, so parallelism helps even small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let Spark clean up checkpoints that no DataFrame references any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and loops reuse plans whose generated code exceeds the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallybridge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
