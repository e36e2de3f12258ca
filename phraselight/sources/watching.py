"""Shared reader configuration for streaming file sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time.

    By default Spark skips files more than a week older than the newest one. Moved or copied files
    often retain their original modification time and could otherwise be missed.
    """
    return spark.readStream.option("maxFileAge", "365000d").options(**options)
