"""Base class for streaming jobs that commit each micro-batch as a table version, exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phraselight.storage.scratch import materialize, scratch_scope
from phraselight.storage.settings import save_or_validate_settings
from phraselight.storage.tables import BatchTable


class StreamJob(ABC):
    """A streaming job that maintains tables under `path`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Each table uses
    that ID as its version and skips versions it has already committed, so no data is lost or
    double-counted, wherever the job stopped. Restarting with different `settings` raises an error.
    """

    result_schema: str
    result_table: BatchTable

    def __init__(self, spark: SparkSession, path: str, **settings: object):
        save_or_validate_settings(spark, path, settings)
        self.spark = spark
        self.path = path

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = stream.writeStream.foreachBatch(self._handle)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the current result, or an empty DataFrame if nothing has been committed."""
        if self.result_table.exists():
            return self.result_table.read()
        return self.spark.createDataFrame([], self.result_schema)

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the tables and commit it as `version`."""

    def first_arrivals(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Deduplicate crawl feed fetches within and across batches, dropping those marked `gone`.

        Duplicates can arrive arbitrarily late, so no watermark could bound the `dropDuplicates`
        state. Seen IDs are stored in a table instead. A duplicate has the same `received_at` as
        the original, so only the partitions for the batch's `received_at` dates are read.
        """
        seen_table = BatchTable(self.spark, f"{self.path}/seen", by_date="received_on")
        received_on = F.to_date("received_at").alias("received_on")
        fetches = batch_df.filter(~F.col("gone")).distinct()
        if version > 0:
            seen_ids = seen_table.read(
                version - 1, collect_distinct_dates(batch_df.select(received_on))
            )
            fetches = fetches.join(seen_ids, "fetch_id", "anti")
        fetches = materialize(fetches)
        seen_table.append(fetches.select("fetch_id", received_on), version)
        return fetches

    def _handle(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, version)


def collect_distinct_dates(dates_df: DataFrame) -> set[date]:
    """Collect the distinct dates of a single-column DataFrame. A batch spans only a few dates."""
    return {day for (day,) in dates_df.distinct().collect()}
