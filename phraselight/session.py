"""SparkSession factory with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs generate more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap listing parallelism; otherwise Spark runs one task per new file in a watched folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    # Recording a Python call site for every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("phraselight")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
